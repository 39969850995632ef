WITH seen AS (
    SELECT id, fetched_at::DATE AS fetch_day, count(DISTINCT listing_id) AS listings
    FROM movie_listings
    WHERE id IS NOT NULL
    GROUP BY ALL
),
debuts AS (SELECT id, min(fetch_day) AS debut FROM seen GROUP BY id)
SELECT today.fetch_day,
       sum(today.listings)::BIGINT AS listings,
       count(*) AS movies,
       (SELECT count(*) FROM debuts WHERE debut = today.fetch_day) AS new_movies,
       count(yesterday.id) AS carried_over,
       (SELECT count(*) FROM debuts WHERE debut <= today.fetch_day) AS known_movies
FROM seen AS today
LEFT JOIN seen AS yesterday ON yesterday.id = today.id AND yesterday.fetch_day = today.fetch_day - 1
GROUP BY today.fetch_day
