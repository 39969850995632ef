-- One row per record of each delivered page, and one for a page without records.
SELECT * EXCLUDE (results), unnest(results[slot])
FROM (SELECT *,
             unnest(CASE WHEN len(results) > 0 THEN generate_series(1, len(results)) ELSE [NULL] END)::INTEGER AS slot
      FROM movie_pages)
