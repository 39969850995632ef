SELECT pull.pull_id, started_at, count(DISTINCT file_id) AS timely_files, min(landed_at) AS first_landed_at,
       timely_files = 0 AS overdue
FROM pull_runs AS pull
LEFT JOIN movie_pages AS page
       ON page.pull_id = pull.pull_id AND landed_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
WHERE container = 'bronze'
GROUP BY pull.pull_id, started_at
