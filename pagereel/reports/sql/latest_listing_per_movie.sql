SELECT * EXCLUDE (pull_id, landed_at, page, total_pages, total_results),
       count(DISTINCT listing_id) OVER (PARTITION BY id) AS times_listed,
       min(fetched_at) OVER (PARTITION BY id) AS first_seen
FROM movie_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC) = 1
