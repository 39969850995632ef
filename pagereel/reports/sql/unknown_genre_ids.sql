SELECT genre_id, count(DISTINCT listing_id) AS listings, count(DISTINCT id) AS movies,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(genre_ids) AS genre_id FROM movie_listings)
ANTI JOIN genres ON id_cat = genre_id
WHERE genre_id IS NOT NULL
GROUP BY genre_id
