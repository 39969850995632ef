WITH ranked AS (
    SELECT id,
           row_number() OVER (ORDER BY nullif(popularity, 'NaN'::DOUBLE) DESC NULLS LAST, id) AS place,
           count(*) OVER () AS total_results
    FROM catalog_movies
)
SELECT (place + 19) // 20 AS page, list(id ORDER BY place) AS ids, (total_results + 19) // 20 AS total_pages,
       total_results
FROM ranked
GROUP BY page, total_results
