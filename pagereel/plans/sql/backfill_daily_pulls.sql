SELECT run_day, id, release_date,
       (row_number() OVER (PARTITION BY run_day ORDER BY id) + 19) // 20 AS page,
       (count(*) OVER (PARTITION BY run_day) + 19) // 20 AS total_pages,
       count(*) OVER (PARTITION BY run_day) AS total_results
FROM catalog_movies
JOIN (SELECT DATE '2024-03-25' + number::INTEGER AS run_day FROM range(7) AS days(number))
  ON ${release_day} BETWEEN run_day - 1 AND run_day
WHERE NOT adult AND NOT video AND original_language = 'en'
