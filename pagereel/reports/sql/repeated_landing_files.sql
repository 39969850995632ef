SELECT file_path,
       first_value(file_path) OVER (PARTITION BY kind, body ORDER BY landed_at, file_path) AS original_path,
       strlen(body) AS bytes
FROM ${named_files}
QUALIFY file_path <> original_path
