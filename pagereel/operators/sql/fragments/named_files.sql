-- The landed files with what their names say.
SELECT *,
       split_part(file_path, '/', 2) AS kind,
       split_part(file_path, '/', 3) AS base_name,
       strptime(base_name[:15], '%Y%m%d_%H%M%S') AS stamp,
       regexp_extract(base_name, '_(\d+)\.json', 1)::BIGINT AS name_page
FROM landing_files
