SELECT pull_id, id,
       count(DISTINCT page) AS pages,
       min(page) AS first_page,
       max(page) AS last_page,
       count(DISTINCT listing_id) AS listings,
       list_has_any(list(page), list(page + 1)) AS neighbouring
FROM movie_listings
WHERE id IS NOT NULL
GROUP BY pull_id, id
HAVING pages > 1
