WITH cells AS (
    SELECT column_name,
           CASE WHEN value IS NULL THEN 'null'
                WHEN lower(trim(value, ' ')) = 'nan' THEN 'nan'
                WHEN value = '' THEN 'blank'
                WHEN value = 'empty' THEN 'placeholder'
                WHEN contains(value, 'None') OR contains(value, 'NULL') THEN 'null word'
                ELSE 'present' END AS reason
    FROM (SELECT COLUMNS(* EXCLUDE (fetched_at))::VARCHAR FROM published_movies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (reason = 'null') AS nulls,
       count(*) FILTER (reason = 'nan') AS nans,
       count(*) FILTER (reason = 'blank') AS blanks,
       count(*) FILTER (reason = 'placeholder') AS placeholders,
       count(*) FILTER (reason = 'null word') AS null_words,
       count(*) FILTER (reason = 'present') AS present
FROM (DESCRIBE SELECT * EXCLUDE (fetched_at) FROM published_movies)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
