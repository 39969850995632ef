WITH firsts AS (
    SELECT original_language, poster_path,
           (epoch_us(min(fetched_at) FILTER (poster_path <> '') OVER (PARTITION BY id)) - epoch_us(fetched_at))
               // 1000000 AS lag
    FROM movie_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, listing_id) = 1
)
SELECT original_language, count(*) AS movies, count(lag) AS filled,
       quantile_disc(lag, 0.5) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM firsts
WHERE coalesce(poster_path, '') = ''
GROUP BY original_language
