WITH expected AS (
    SELECT pull_id, unnest(generate_series(1, max(total_pages))) AS page FROM movie_pages GROUP BY pull_id
),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY pull_id ORDER BY page) AS run
    FROM expected
    ANTI JOIN (SELECT * FROM movie_pages WHERE len(results) > 0) USING (pull_id, page)
)
SELECT pull_id, min(page) AS first_page, max(page) AS last_page, count(*) AS pages
FROM missing
GROUP BY pull_id, run
