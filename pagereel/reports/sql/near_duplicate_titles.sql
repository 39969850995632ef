WITH titles AS MATERIALIZED (
    SELECT release_date, plain, count(*) AS movies, min(id) AS id
    FROM (SELECT *, regexp_replace(trim(lower(original_title), ' '), ' +', ' ', 'g') AS plain FROM catalog_movies)
    WHERE release_date <> '' AND length(plain) >= 6
    GROUP BY release_date, plain
)
SELECT a.release_date, a.plain AS title_a, b.plain AS title_b, a.movies AS movies_a, b.movies AS movies_b,
       a.id AS id_a, b.id AS id_b
FROM titles AS a
JOIN titles AS b ON a.release_date = b.release_date AND a.plain < b.plain
-- DuckDB measures edits in bytes, of which a code point has up to four; close pairs are then tested exactly.
WHERE CASE WHEN abs(length(a.plain) - length(b.plain)) <= 1 AND levenshtein(a.plain, b.plain) <= 4
           THEN list_bool_or([a.plain[:kept] = b.plain[:kept]
                              AND (a.plain[kept + 2:] IN (b.plain[kept + 2:], b.plain[kept + 1:])
                                   OR a.plain[kept + 1:] = b.plain[kept + 2:])
                              FOR kept IN generate_series(0, length(a.plain))]) END
