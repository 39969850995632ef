WITH pages AS (
    SELECT file_path, stamp,
           unnest(from_json(document, '{"page": "BIGINT", "total_pages": "BIGINT", "total_results": "BIGINT",
                                        "results": [{"id": "BIGINT", "vote_average": "DOUBLE"}]}'))
    FROM ${judged_files}
    WHERE kind = 'movie' AND status = 'ok'
)
SELECT file_path, stamp AS fetched_at, stamp::DATE AS fetch_day, page, total_pages, total_results,
       [record.id FOR record IN results] AS ids,
       [record.vote_average FOR record IN results] AS vote_averages
FROM pages
