SELECT adult, backdrop_path, genre_ids, id, original_language, original_title, overview, popularity,
       poster_path, release_date, title, video, vote_average, vote_count, file_id, fetched_at,
       min(fetched_at) OVER (PARTITION BY id) AS first_seen
FROM ${page_records}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_id DESC, slot DESC) = 1
