-- The row's release_date as a date, if it is a real one written exactly YYYY-MM-DD.
CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND release_date >= '0001'
     THEN try_cast(release_date AS DATE) END
