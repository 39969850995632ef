WITH sightings AS (
    SELECT DISTINCT id, fetched_at, listing_id, struct_pack(title, release_date, poster_path, genre_ids) AS state
    FROM movie_listings
    WHERE id IS NOT NULL
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, listing_id) AS changed
    FROM sightings
),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY id ORDER BY fetched_at, listing_id)::INTEGER AS version
    FROM marked
)
SELECT id, version, state.title, state.release_date, state.poster_path, state.genre_ids,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS listings
FROM numbered
GROUP BY id, version, state
