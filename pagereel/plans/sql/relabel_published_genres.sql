WITH labelled AS (
    SELECT id, genre_ids, genre AS old_genre,
           (SELECT coalesce(nullif(string_agg(category, ', ' ORDER BY place), ''), 'empty')
            FROM unnest(string_split(genre_ids, ', ')) WITH ORDINALITY AS element(piece, place)
            JOIN genres ON id_cat::VARCHAR = piece) AS genre
    FROM published_movies
)
SELECT *, genre <> old_genre AS changed FROM labelled
