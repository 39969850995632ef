WITH judged AS (
    SELECT DISTINCT listing_id, pull_id,
           coalesce(adult OR video, false) AS has_flag,
           listing.original_language IS DISTINCT FROM pull.original_language AS is_foreign,
           ${release_day} AS release_day,
           started_at::DATE - release_day NOT BETWEEN 0 AND delay_days AS is_outside
    FROM movie_listings AS listing
    JOIN pull_runs AS pull USING (pull_id)
    WHERE id IS NOT NULL
)
SELECT pull_id,
       count(*) AS listings,
       count(*) FILTER (has_flag) AS flagged,
       count(*) FILTER (is_foreign) AS wrong_language,
       count(*) FILTER (release_day IS NULL) AS undated,
       count(*) FILTER (is_outside) AS outside_window,
       count(*) FILTER (has_flag OR is_foreign OR release_day IS NULL OR is_outside) AS violating
FROM judged
GROUP BY pull_id
