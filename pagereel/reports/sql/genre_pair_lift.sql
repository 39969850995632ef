WITH tagged AS (SELECT id, genre_id, category, count(*) OVER (PARTITION BY genre_id) AS own FROM ${movie_genres})
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, a.category AS category_a, b.category AS category_b,
       count(*) AS movies,
       count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.own * b.own) AS lift
FROM tagged AS a
JOIN tagged AS b ON a.id = b.id AND a.genre_id < b.genre_id
GROUP BY genre_a, genre_b, category_a, category_b, a.own, b.own
