SELECT kind, id,
       CASE kind WHEN 'tv' THEN name ELSE title END AS title,
       CASE kind WHEN 'tv' THEN original_name ELSE original_title END AS original_title,
       CASE kind WHEN 'tv' THEN first_air_date ELSE release_date END AS release_date,
       original_language, genre_ids, popularity, vote_count, stamp AS fetched_at
FROM ${landed_records}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY stamp DESC, name_page DESC, slot DESC) = 1
