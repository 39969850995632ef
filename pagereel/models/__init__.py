"""Models trained on the catalogue: genres, ratings, audience segments and similar movies."""
