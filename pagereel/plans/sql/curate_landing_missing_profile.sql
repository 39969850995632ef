SELECT count(CASE WHEN regexp_matches(coalesce(COLUMNS(*)::VARCHAR, ''), 'None|NULL|\A( *(?i:nan) *)?\z') THEN 1 END)
FROM ${curate_landing_to_table}
