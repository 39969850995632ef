WITH states AS (
    SELECT *
    FROM movie_listings
    JOIN (VALUES ('old', TIMESTAMP '2024-02-01'), ('new', TIMESTAMP '2024-03-01')) AS moments(side, moment)
      ON fetched_at < moment
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT later.id, CASE WHEN earlier.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       earlier.title AS old_title, later.title AS new_title,
       earlier.release_date AS old_release_date, later.release_date AS new_release_date,
       earlier.poster_path AS old_poster_path, later.poster_path AS new_poster_path
FROM states AS later
LEFT JOIN states AS earlier ON earlier.id = later.id AND earlier.side = 'old'
WHERE later.side = 'new'
  AND (earlier.id IS NULL
       OR earlier.title IS DISTINCT FROM later.title
       OR earlier.release_date IS DISTINCT FROM later.release_date
       OR earlier.poster_path IS DISTINCT FROM later.poster_path)
