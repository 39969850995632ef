WITH versions AS (
    SELECT *, lag(state) OVER movie AS undone, lag(state, 2) OVER movie AS restored
    FROM (SELECT *, struct_pack(title, release_date, poster_path, genre_ids) AS state FROM ${movie_change_history})
    WINDOW movie AS (PARTITION BY id ORDER BY version)
)
SELECT id, version, valid_from AS reverted_at,
       list_filter([
           CASE WHEN title IS DISTINCT FROM undone.title THEN 'title' END,
           CASE WHEN release_date IS DISTINCT FROM undone.release_date THEN 'release_date' END,
           CASE WHEN poster_path IS DISTINCT FROM undone.poster_path THEN 'poster_path' END,
           CASE WHEN genre_ids IS DISTINCT FROM undone.genre_ids THEN 'genre_ids' END
       ], lambda field: field IS NOT NULL) AS fields_reverted,
       valid_to IS NULL AS is_current
FROM versions
WHERE version > 2 AND state IS NOT DISTINCT FROM restored
