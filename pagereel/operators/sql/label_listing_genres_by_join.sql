SELECT * FROM ${label_listing_genres}
