WITH records AS (
    SELECT * FROM ${landed_records}
    WHERE kind = 'tv'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY stamp DESC, name_page DESC, slot DESC) = 1
)
SELECT backdrop_path, genre_ids, id, original_language, original_name AS original_title, overview, popularity,
       poster_path, first_air_date AS release_date, name AS title, vote_average, vote_count, genre
FROM ${curated_records}
