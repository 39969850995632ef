WITH moments AS (
    SELECT id, fetched_at, count(*) AS deliveries,
           fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) + INTERVAL 48 HOURS AS opens
    FROM movie_listings
    WHERE id IS NOT NULL
    GROUP BY id, fetched_at
)
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, sum(deliveries)::BIGINT AS deliveries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY fetched_at) AS spell FROM moments)
GROUP BY id, spell
