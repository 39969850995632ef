SELECT listing_id,
       id,
       (SELECT coalesce(list(category ORDER BY place), [])
        FROM unnest(genre_ids) WITH ORDINALITY AS element(genre_id, place)
        JOIN genres ON id_cat = genre_id) AS genre_array,
       ${genre_label} AS genre,
       ${genre_id_text} AS genre_ids
FROM movie_listings
