SELECT original_language, year(${release_day})::INTEGER AS release_year,
       count(*) AS movies,
       count(*) FILTER (title <> '' AND original_title <> '' AND title <> original_title) AS translated_titles,
       count(*) FILTER (overview <> '') AS with_overview,
       count(*) FILTER (poster_path <> '') AS with_poster,
       count(*) FILTER (backdrop_path <> '') AS with_backdrop,
       count(*) FILTER (overview <> '' AND poster_path <> '' AND backdrop_path <> '') / count(*) AS complete_share
FROM catalog_movies
GROUP BY ALL
