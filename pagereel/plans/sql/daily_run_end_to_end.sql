WITH records AS (
    SELECT *, TIMESTAMP '2024-03-01 23:40:00' AS fetched_at FROM ${discover_pull_to_landing}
)
SELECT backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, vote_average, vote_count, genre, fetched_at
FROM (SELECT *, false AS is_new FROM published_movies
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM ${curated_records})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, is_new) = 1
