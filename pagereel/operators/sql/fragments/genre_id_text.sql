-- The row's non-null genre_ids as one text.
coalesce(nullif(array_to_string(genre_ids, ', '), ''), 'empty')
