SELECT pull_id,
       count(*) AS files,
       count(DISTINCT page) AS pages,
       max(total_pages) AS announced_pages,
       max(total_results) AS announced_results,
       count(DISTINCT total_results) > 1 AS totals_changed,
       coalesce(sum(len(results)), 0)::BIGINT AS records,
       len(list_distinct(flatten(list([record.id FOR record IN results])))) AS movies,
       announced_results - movies AS shortfall
FROM (SELECT DISTINCT ON (file_id) * FROM movie_pages)
GROUP BY pull_id
