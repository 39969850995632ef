-- Each catalogue movie once for each of its distinct known genres.
SELECT catalog_movies.*, ${release_day} AS release_day, id_cat AS genre_id, category
FROM catalog_movies
JOIN (SELECT DISTINCT id, unnest(genre_ids) AS id_cat FROM catalog_movies) USING (id)
JOIN genres USING (id_cat)
