SELECT CASE WHEN grouping(original_language) = 0 AND grouping(genre) = 0 THEN 'both'
            WHEN grouping(original_language) = 0 THEN 'language'
            WHEN grouping(genre) = 0 THEN 'genre'
            ELSE 'total' END AS level,
       original_language, genre,
       count(*) AS movies,
       count(*) FILTER (poster_path = 'empty') AS without_poster,
       count(DISTINCT original_title) AS titles
FROM published_movies
GROUP BY CUBE (original_language, genre)
HAVING count(*) > 1
