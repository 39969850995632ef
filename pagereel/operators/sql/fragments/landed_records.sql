-- One row per record of each usable landed file, and one for a file without records.
SELECT file_path, kind, stamp, name_page, slot::INTEGER AS slot,
       (document ->> 'page')::BIGINT AS page,
       (document ->> 'total_pages')::BIGINT AS total_pages,
       (document ->> 'total_results')::BIGINT AS total_results,
       unnest(from_json(record, '{
           "adult": "BOOLEAN", "backdrop_path": "VARCHAR", "genre_ids": ["BIGINT"], "id": "BIGINT",
           "original_language": "VARCHAR", "original_title": "VARCHAR", "overview": "VARCHAR",
           "popularity": "DOUBLE", "poster_path": "VARCHAR", "release_date": "VARCHAR", "title": "VARCHAR",
           "video": "BOOLEAN", "vote_average": "DOUBLE", "vote_count": "BIGINT",
           "name": "VARCHAR", "original_name": "VARCHAR", "first_air_date": "VARCHAR"}'))
FROM ${judged_files}
LEFT JOIN unnest(json_extract(document, '$.results[*]')) WITH ORDINALITY AS element(record, slot) ON true
WHERE status = 'ok'
