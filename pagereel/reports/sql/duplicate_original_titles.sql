SELECT original_title, count(*) AS movies
FROM published_movies
GROUP BY original_title
HAVING count(*) > 1
