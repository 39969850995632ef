SELECT 'www.example.org/t/p/w600_and_h900_bestv2' || path AS link,
       bool_or(is_poster) AS as_poster,
       bool_or(NOT is_poster) AS as_backdrop,
       count(DISTINCT id) AS movies,
       min(fetched_at) AS first_seen
FROM (SELECT id, fetched_at, poster_path AS path, true AS is_poster FROM movie_listings
      UNION ALL
      SELECT id, fetched_at, backdrop_path, false FROM movie_listings)
WHERE path <> ''
GROUP BY path
