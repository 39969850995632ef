-- The rows of the enclosing statement's `records`, curated, with their other columns.
SELECT * REPLACE (
           coalesce('www.example.org/t/p/w600_and_h900_bestv2' || backdrop_path, 'empty') AS backdrop_path,
           coalesce('www.example.org/t/p/w600_and_h900_bestv2' || poster_path, 'empty') AS poster_path,
           ${genre_id_text} AS genre_ids,
           CASE WHEN overview = '' THEN 'empty' ELSE overview END AS overview)
FROM (SELECT *, ${genre_label} AS genre FROM records)
