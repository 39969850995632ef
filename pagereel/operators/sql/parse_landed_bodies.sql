SELECT * EXCLUDE (kind, stamp, name_page, name, original_name, first_air_date)
FROM ${landed_records}
