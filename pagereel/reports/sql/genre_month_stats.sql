SELECT genre_id, strftime(release_day, '%Y-%m') AS release_month, category,
       count(*) AS movies,
       avg(popularity) FILTER (isfinite(popularity) AND popularity >= 0) AS mean_popularity,
       coalesce(sum(vote_count) FILTER (is_rated), 0)::BIGINT AS votes,
       sum(vote_average * vote_count) FILTER (is_rated) / votes AS rating
FROM (SELECT *, vote_count > 0 AND vote_average BETWEEN 0 AND 10 AS is_rated FROM ${movie_genres})
WHERE release_day IS NOT NULL
GROUP BY genre_id, release_month, category
