SELECT file_path, status,
       CASE WHEN status = 'ok' THEN coalesce(json_array_length(document, '$.results'), 0)::INTEGER END AS records
FROM ${judged_files}
