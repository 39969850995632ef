SELECT movie.id, release_day, fetched_at AS seen_at, listing.vote_count AS opening_votes,
       movie.vote_count AS current_votes, movie.vote_count - listing.vote_count AS votes_since
FROM (SELECT *, ${release_day} AS release_day FROM catalog_movies) AS movie
LEFT JOIN (SELECT * FROM movie_listings WHERE vote_count IS NOT NULL) AS listing
       ON listing.id = movie.id AND fetched_at::DATE BETWEEN release_day AND release_day + 6
WHERE release_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie.id ORDER BY fetched_at DESC, listing_id DESC) = 1
