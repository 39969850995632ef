SELECT id,
       nullif(title, '') AS title,
       nullif(nullif(overview, ''), 'empty') AS overview,
       nullif(nullif(poster_path, ''), 'empty') AS poster_path,
       nullif(nullif(backdrop_path, ''), 'empty') AS backdrop_path,
       [piece FOR piece IN string_split(genre_ids, ', ') IF try_cast(piece AS BIGINT)::VARCHAR = piece]::BIGINT[]
           AS genre_ids,
       CASE WHEN genre IN ('', 'empty') THEN [] ELSE string_split(genre, ', ') END AS genres,
       ${release_day} AS release_date,
       popularity, vote_average, vote_count
FROM published_movies
