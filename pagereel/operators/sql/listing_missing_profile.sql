SELECT count(CASE WHEN regexp_matches(coalesce(COLUMNS(*)::VARCHAR, ''), 'None|NULL|\A( *(?i:nan) *)?\z') THEN 1 END)
FROM (SELECT * EXCLUDE (listing_id, pull_id, fetched_at, landed_at, page, total_pages, total_results)
               REPLACE (len(genre_ids) AS genre_ids)
      FROM movie_listings)
