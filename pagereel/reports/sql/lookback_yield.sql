WITH first_listings AS (
    SELECT (fetched_at::DATE - ${release_day})::INTEGER AS delay_days
    FROM movie_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, listing_id) = 1
)
SELECT delay_days, count(*) AS movies,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS caught_share
FROM first_listings
WHERE delay_days >= 0
GROUP BY delay_days
