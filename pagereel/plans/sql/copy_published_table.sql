SELECT unnest(['from_query', 'declared', 'external']) AS variant, count(*) AS movies, count(title) AS titled,
       min(id) AS min_id, max(id) AS max_id, max(fetched_at) AS last_fetched_at
FROM published_movies
