WITH RECURSIVE traits AS (
    SELECT id, [poster_path] AS trait FROM catalog_movies WHERE poster_path <> ''
    UNION ALL
    SELECT id, [regexp_replace(trim(lower(original_title), ' '), ' +', ' ', 'g'), release_date]
    FROM catalog_movies
    WHERE trim(original_title, ' ') <> '' AND release_date <> ''
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY trait) AS hub FROM traits),
links(one, other) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM catalog_movies
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
