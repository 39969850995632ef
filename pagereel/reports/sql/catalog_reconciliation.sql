WITH compared AS (
    SELECT id,
           CASE WHEN stored.id IS NULL THEN 'unpublished' WHEN source.id IS NULL THEN 'withdrawn'
                ELSE 'stale' END AS status,
           [CASE WHEN source.original_title IS DISTINCT FROM stored.original_title THEN 'original_title' END,
            CASE WHEN source.release_date IS DISTINCT FROM stored.release_date THEN 'release_date' END,
            CASE WHEN source.title IS DISTINCT FROM stored.title THEN 'title' END,
            CASE WHEN source.vote_average IS DISTINCT FROM stored.vote_average THEN 'vote_average' END,
            CASE WHEN source.vote_count IS DISTINCT FROM stored.vote_count THEN 'vote_count' END] AS fields
    FROM catalog_movies AS source
    FULL JOIN published_movies AS stored USING (id)
)
SELECT id, status, [field FOR field IN fields IF field IS NOT NULL AND status = 'stale'] AS differing
FROM compared
WHERE status <> 'stale' OR list_count(fields) > 0
