"""The built-in genre lookup, for deployments without a ``genres`` table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagereel.schemas import GENRES

# The catalog service's standard movie genres, keyed by ID.
STANDARD_GENRES = {
    28: "Action",
    12: "Adventure",
    16: "Animation",
    35: "Comedy",
    80: "Crime",
    99: "Documentary",
    18: "Drama",
    10751: "Family",
    14: "Fantasy",
    36: "History",
    27: "Horror",
    10402: "Music",
    9648: "Mystery",
    10749: "Romance",
    878: "Science Fiction",
    10770: "TV Movie",
    53: "Thriller",
    10752: "War",
    37: "Western",
}


def standard_genres(spark: SparkSession) -> DataFrame:
    """Return the standard genres as a lookup table with ``id_cat`` and ``category`` columns."""
    columns = {
        "id_cat": list(STANDARD_GENRES),
        "category": list(STANDARD_GENRES.values()),
    }
    return spark.createDataFrame(pa.table(columns), GENRES)
