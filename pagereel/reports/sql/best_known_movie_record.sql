SELECT id,
       arg_max(title, place) FILTER (title <> '') AS title,
       arg_max(overview, place) FILTER (overview <> '') AS overview,
       arg_max(release_date, place) FILTER (release_date <> '') AS release_date,
       arg_max(poster_path, place) FILTER (poster_path <> '') AS poster_path,
       arg_max(backdrop_path, place) FILTER (backdrop_path <> '') AS backdrop_path,
       arg_max(genre_ids, place) FILTER (len(genre_ids) > 0) AS genre_ids,
       arg_max(popularity, place) FILTER (NOT isnan(popularity)) AS popularity,
       arg_max(vote_average, place) FILTER (NOT isnan(vote_average)) AS vote_average,
       arg_max(vote_count, place) FILTER (vote_count IS NOT NULL) AS vote_count
FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, listing_id) AS place FROM movie_listings)
WHERE id IS NOT NULL
GROUP BY id
