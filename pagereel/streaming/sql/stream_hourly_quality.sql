SELECT date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS deliveries,
       count(*) FILTER (id IS NULL) AS without_id,
       count(*) FILTER (coalesce(poster_path, '') = '') AS without_poster,
       count(*) FILTER (coalesce(overview, '') = '') AS without_overview,
       count(*) FILTER (coalesce(len(genre_ids), 0) = 0) AS without_genres,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late
FROM movie_listings
GROUP BY hour_start
