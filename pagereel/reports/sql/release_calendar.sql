WITH releases AS (SELECT genre_id, release_day AS released FROM ${movie_genres})
SELECT id_cat AS genre_id, release_day, category,
       (SELECT count(*) FROM releases WHERE genre_id = id_cat AND released = release_day) AS releases,
       (SELECT count(*) FROM releases WHERE genre_id = id_cat AND released BETWEEN release_day - 6 AND release_day)
           AS releases_7d
FROM genres, (SELECT DATE '2024-01-01' + number::INTEGER AS release_day FROM range(91) AS days(number))
