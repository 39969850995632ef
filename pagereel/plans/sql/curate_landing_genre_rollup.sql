SELECT genre, count(*) AS count
FROM ${curate_landing_to_table}
GROUP BY ROLLUP (genre)
HAVING count(*) > 1
ORDER BY count DESC, genre NULLS FIRST
