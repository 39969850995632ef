"""Validation rules for flat records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import parse_date
from pagereel.functions.numbers import is_valid_popularity, is_valid_rating
from pagereel.functions.text import is_non_empty, names_where
from pagereel.operators.genres import GenreLookup


def _validation_rules() -> dict[str, Column]:
    """Map each violation name to the condition that a valid record meets. A null result counts as a violation."""
    return {
        "no_id": F.col("id").isNotNull(),
        "no_title": is_non_empty(F.col("title")),
        "bad_date": parse_date(F.col("release_date")).isNotNull(),
        "bad_popularity": is_valid_popularity(F.col("popularity")),
        "bad_vote_average": is_valid_rating(F.col("vote_average")),
        "bad_vote_count": F.col("vote_count") >= 0,
        "bad_genre": F.col("genre_ids").isNull()
        | (F.size(F.array_except("genre_ids", "genres")) == 0),
    }


def with_faults(records: DataFrame, lookup: GenreLookup) -> DataFrame:
    """Add ``faults``, an array naming every rule that the record violates; it is empty for a valid record."""
    violations = names_where(
        {
            name: ~is_valid.eqNullSafe(True)
            for name, is_valid in _validation_rules().items()
        }
    )
    return lookup.with_genres(records).select(
        *records.columns, violations.alias("faults")
    )
