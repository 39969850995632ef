WITH fresh AS (
    SELECT *, 'fresh' AS origin FROM catalog_movies
    WHERE NOT adult AND NOT video AND release_date IN ('2024-02-29', '2024-03-01')
),
remaining AS (
    SELECT * EXCLUDE (genre_ids), 'stored' AS origin FROM published_movies ANTI JOIN fresh USING (id)
    WHERE coalesce(release_date, '') NOT IN ('2024-02-29', '2024-03-01')
)
SELECT id, release_date, title, popularity, vote_count,
       coalesce(strftime(${release_day}, '%Y-%m'), 'unknown') AS release_month, origin
FROM (SELECT * FROM remaining UNION ALL BY NAME SELECT * FROM fresh)
