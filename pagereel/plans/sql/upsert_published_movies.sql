WITH records AS (
    SELECT * FROM movie_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, vote_average, vote_count, genre, fetched_at,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, false AS is_new FROM published_movies
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM ${curated_records})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, is_new) = 1
