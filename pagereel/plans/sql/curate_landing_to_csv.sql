SELECT * REPLACE (
           nullif(original_language, '') AS original_language,
           nullif(original_title, '') AS original_title,
           nullif(release_date, '') AS release_date,
           nullif(title, '') AS title)
FROM ${curate_landing_to_table}
