WITH records AS (
    SELECT * FROM ${page_records}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_id DESC, slot DESC) = 1
)
SELECT backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, vote_average, vote_count, genre
FROM ${curated_records}
