WITH pulls AS (SELECT * FROM pull_runs WHERE kind = 'movie'),
uncovered AS (
    SELECT original_language, day
    FROM pulls, (SELECT DATE '2024-01-01' + number::INTEGER AS day FROM range(91) AS days(number))
    GROUP BY ALL
    HAVING NOT bool_or(started_at::DATE - day BETWEEN 0 AND delay_days)
),
gaps AS (
    SELECT original_language, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY original_language ORDER BY day)::INTEGER AS run
          FROM uncovered)
    GROUP BY original_language, run
)
SELECT *,
       (SELECT count(*) FROM catalog_movies AS movie
        WHERE movie.original_language = gaps.original_language AND NOT adult AND NOT video
          AND ${release_day} BETWEEN first_day AND last_day) AS movies
FROM gaps
