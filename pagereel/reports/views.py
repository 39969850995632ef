"""Parameterized SQL queries over a named view or table of curated movies."""

from pyspark.sql import DataFrame, SparkSession

GENRE_ROLLUP_SQL = """
    SELECT genre, count(*) AS count
    FROM IDENTIFIER(:movies)
    GROUP BY ROLLUP (genre)
    HAVING count > 1
    ORDER BY count DESC, genre
"""
DUPLICATE_TITLES_SQL = """
    SELECT original_title, count(*) AS movies
    FROM IDENTIFIER(:movies)
    GROUP BY original_title
    HAVING movies > 1
"""
MOVIES_WITH_TITLE_SQL = (
    "SELECT * FROM IDENTIFIER(:movies) WHERE original_title = :title"
)


def register_temp_view(movies: DataFrame, name: str = "curated_movies") -> str:
    """Register the movies as a session-scoped temporary view and return its name."""
    movies.createOrReplaceTempView(name)
    return name


def genre_rollup(spark: SparkSession, table_name: str) -> DataFrame:
    """Count movies per full genre label, descending, with a null label for the total. Counts of 1 are excluded."""
    return spark.sql(GENRE_ROLLUP_SQL, {"movies": table_name})


def duplicate_titles(spark: SparkSession, table_name: str) -> DataFrame:
    """Find original titles shared by more than one movie, using exact matching."""
    return spark.sql(DUPLICATE_TITLES_SQL, {"movies": table_name})


def movies_with_title(spark: SparkSession, table_name: str, title: str) -> DataFrame:
    """Return movies with exactly this original title. Quotes and wildcards are matched literally."""
    return spark.sql(MOVIES_WITH_TITLE_SQL, {"movies": table_name, "title": title})
