WITH daily AS (
    SELECT id, fetched_at::DATE AS fetch_day, popularity
    FROM movie_listings
    WHERE id IS NOT NULL AND isfinite(popularity)
    QUALIFY row_number() OVER (PARTITION BY id, fetch_day ORDER BY fetched_at DESC, listing_id DESC) = 1
),
gains AS (
    SELECT today.*, yesterday.popularity AS previous_popularity, today.popularity - yesterday.popularity AS gain
    FROM daily AS today
    JOIN daily AS yesterday ON yesterday.id = today.id AND yesterday.fetch_day = today.fetch_day - 1
)
SELECT fetch_day, row_number() OVER (PARTITION BY fetch_day ORDER BY gain DESC, id)::INTEGER AS place,
       id, popularity, previous_popularity, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 20
