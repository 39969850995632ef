SELECT stored.id, stored.title,
       CASE WHEN source.id IS NULL THEN 'withdrawn' WHEN adult THEN 'adult' WHEN video THEN 'video'
            ELSE 'kept' END AS outcome
FROM published_movies AS stored
LEFT JOIN catalog_movies AS source ON source.id = stored.id
