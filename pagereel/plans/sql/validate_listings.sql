WITH checked AS (
    SELECT DISTINCT listing_id, id,
           list_filter([
               CASE WHEN id IS NULL THEN 'no_id' END,
               CASE WHEN coalesce(title, '') = '' THEN 'no_title' END,
               CASE WHEN ${release_day} IS NULL THEN 'bad_date' END,
               CASE WHEN popularity IS NULL OR NOT isfinite(popularity) OR popularity < 0 THEN 'bad_popularity' END,
               CASE WHEN vote_average IS NULL OR vote_average NOT BETWEEN 0 AND 10 THEN 'bad_vote_average' END,
               CASE WHEN vote_count IS NULL OR vote_count < 0 THEN 'bad_vote_count' END,
               CASE WHEN has_bad_genre THEN 'bad_genre' END
           ], lambda fault: fault IS NOT NULL) AS faults
    FROM (SELECT *, EXISTS (FROM unnest(genre_ids) AS element(id_cat) ANTI JOIN genres USING (id_cat)) AS has_bad_genre
          FROM movie_listings)
)
SELECT * FROM checked WHERE len(faults) > 0
