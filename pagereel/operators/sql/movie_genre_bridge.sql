SELECT id, slot::INTEGER AS slot, genre_id, category
FROM catalog_movies
LEFT JOIN unnest(genre_ids) WITH ORDINALITY AS element(genre_id, slot) ON true
LEFT JOIN genres ON id_cat = genre_id
