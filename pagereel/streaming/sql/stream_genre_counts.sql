WITH newest AS (
    SELECT genre_ids FROM movie_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT genre, count(*) AS movies
FROM (SELECT ${genre_label} AS genre FROM newest)
GROUP BY ROLLUP (genre)
HAVING count(*) > 1
