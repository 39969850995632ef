-- The landed files with their status and, for JSON objects, their document.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND ltrim(body, E' \t\r\n') LIKE '{%' THEN body::JSON END AS document
    FROM ${named_files}
),
allowed(path, types) AS (VALUES
    ('$.page', ['BIGINT', 'UBIGINT']),
    ('$.total_pages', ['BIGINT', 'UBIGINT']),
    ('$.total_results', ['BIGINT', 'UBIGINT']),
    ('$.results', ['ARRAY'])
),
mistyped AS (
    SELECT file_path FROM documents, allowed
    WHERE NOT list_contains(types || ['NULL'], json_type(document, path))
    UNION
    SELECT file_path FROM documents
    WHERE NOT (list_has_all(['OBJECT', 'NULL'], json_type(document, '$.results[*]'))
        AND list_has_all(['ARRAY', 'NULL'], json_type(document, '$.results[*].genre_ids'))
        AND list_has_all(['BOOLEAN', 'NULL'],
                         json_type(document, '$.results[*].adult') || json_type(document, '$.results[*].video'))
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                         json_type(document, '$.results[*].id')
                         || json_type(document, '$.results[*].vote_count')
                         || json_type(document, '$.results[*].genre_ids[*]'))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                         json_type(document, '$.results[*].popularity')
                         || json_type(document, '$.results[*].vote_average')))
)
SELECT *,
       CASE WHEN trim(body, E' \t\r\n') = '' THEN 'blank'
            WHEN document IS NULL THEN 'not_json'
            WHEN file_path IN (SELECT file_path FROM mistyped) THEN 'wrong_type'
            WHEN (document ->> 'page') IS NULL THEN 'no_page'
            ELSE 'ok' END AS status
FROM documents
