WITH RECURSIVE tagged AS (SELECT id, genre_id FROM ${movie_genres}),
subsets AS (
    SELECT id, [genre_id] AS members FROM tagged
    UNION ALL
    SELECT id, list_append(members, genre_id) FROM subsets JOIN tagged USING (id) WHERE genre_id > members[-1]
),
total AS (SELECT count(DISTINCT id) AS all_movies FROM tagged)
SELECT array_to_string(members, ', ') AS genre_ids, len(members)::INTEGER AS size, count(*) AS movies,
       count(*) / all_movies AS share
FROM subsets, total
GROUP BY members, all_movies
HAVING count(*) * 1000 >= all_movies
