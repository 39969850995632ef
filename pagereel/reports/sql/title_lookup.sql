SELECT backdrop_path, genre_ids, id, original_language, original_title, overview, popularity, poster_path,
       release_date, title, vote_average, vote_count, genre
FROM published_movies
WHERE original_title = 'Untitled'
