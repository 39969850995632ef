WITH pulled AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS before, count(*) OVER () AS total_results
    FROM catalog_movies
    WHERE NOT adult AND NOT video AND original_language = 'en' AND release_date IN ('2024-02-29', '2024-03-01')
)
SELECT 'raw/movie/20240301_234000_' || (before // 20 + 1) || '.json' AS file_path,
       before // 20 + 1 AS page,
       (before % 20 + 1)::INTEGER AS slot,
       (total_results + 19) // 20 AS total_pages,
       total_results, adult, backdrop_path, genre_ids, id, original_language, original_title, overview,
       CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
       poster_path, release_date, title, video,
       CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average,
       vote_count
FROM pulled
