WITH releases AS (
    SELECT original_language, ${release_day} AS release_day, count(*) AS movies
    FROM catalog_movies
    WHERE NOT adult AND NOT video
    GROUP BY ALL
)
SELECT pull_id,
       coalesce(sum(movies) FILTER (started_at::DATE - release_day BETWEEN 0 AND delay_days), 0)::BIGINT
           AS total_results,
       (total_results + 19) // 20 AS total_pages,
       total_pages + 1 AS requests
FROM pull_runs
LEFT JOIN releases USING (original_language)
WHERE kind = 'movie'
GROUP BY pull_id
