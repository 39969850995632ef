WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY base_name ORDER BY kind) > 1 AS source_left FROM ${named_files}
)
SELECT file_path, base_name AS blob_name, CASE WHEN source_left THEN 'name_taken' ELSE 'moved' END AS status,
       strlen(body) AS bytes, sha256(body) AS sha256, source_left
FROM files
