SELECT base_name AS blob_name, strlen(body) AS bytes, sha256(body) AS sha256
FROM ${named_files}
WHERE kind = 'movie'
