SELECT adult, backdrop_path, genre_ids, id, original_language, original_title, overview, popularity,
       poster_path, release_date, title, video, vote_average, vote_count
FROM catalog_movies
WHERE NOT adult AND NOT video AND original_language = 'en'
  AND ${release_day} BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
ORDER BY nullif(popularity, 'NaN'::DOUBLE) DESC NULLS LAST, id
