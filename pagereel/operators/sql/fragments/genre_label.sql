-- The label of the row's genre_ids.
SELECT coalesce(nullif(string_agg(category, ', ' ORDER BY element.place), ''), 'empty')
FROM unnest(genre_ids) WITH ORDINALITY AS element(genre_id, place)
JOIN genres ON id_cat = element.genre_id
