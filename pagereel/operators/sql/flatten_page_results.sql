SELECT * EXCLUDE (pull_id, fetched_at, landed_at)
FROM ${page_records}
