WITH arrivals AS (
    SELECT pull_id, page, min(landed_at) AS landed_at,
           max(max(total_pages)) OVER (PARTITION BY pull_id) AS expected_pages
    FROM movie_pages
    GROUP BY pull_id, page
)
SELECT pull_id, expected_pages,
       count(*) FILTER (page BETWEEN 1 AND expected_pages) AS arrived_pages,
       coalesce(expected_pages >= 1 AND expected_pages = arrived_pages, false) AS complete,
       CASE WHEN complete THEN max(landed_at) FILTER (page BETWEEN 1 AND expected_pages) END AS completed_at
FROM arrivals
GROUP BY pull_id, expected_pages
