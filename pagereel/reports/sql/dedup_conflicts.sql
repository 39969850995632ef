WITH records AS (
    SELECT * EXCLUDE (listing_id, pull_id, fetched_at, landed_at, page, total_pages, total_results)
    FROM movie_listings
    WHERE id IS NOT NULL
),
counts AS (
    UNPIVOT (SELECT count(DISTINCT [COLUMNS(* EXCLUDE (id))]) FROM records GROUP BY id)
    ON COLUMNS(*) INTO NAME field VALUE variants
)
SELECT column_name AS field,
       count(*) FILTER (variants > 1) AS conflicting_movies,
       coalesce(sum(variants - 1), 0)::BIGINT AS discarded_values,
       coalesce(max(variants), 0) AS most_values
FROM (DESCRIBE SELECT * EXCLUDE (id) FROM catalog_movies)
LEFT JOIN counts ON counts.field = column_name
GROUP BY column_name
