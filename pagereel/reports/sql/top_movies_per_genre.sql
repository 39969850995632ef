SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY popularity DESC, id)::INTEGER AS place,
       category, id, title, popularity
FROM ${movie_genres}
WHERE NOT adult AND NOT video AND isfinite(popularity)
QUALIFY place <= 20
