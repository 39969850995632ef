WITH records AS (SELECT * FROM movie_listings)
SELECT backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, vote_average, vote_count, genre, listing_id
FROM ${curated_records}
