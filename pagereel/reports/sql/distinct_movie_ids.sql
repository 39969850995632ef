SELECT DISTINCT id AS unique_id FROM ${page_records}
