"""A narrow table of movies partitioned by release month, refreshed one date window at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import is_date_between, parse_year_month
from pagereel.operators.joins import salted_join_groups
from pagereel.operators.search import Search
from pagereel.scratch import materialize
from pagereel.sinks.parquet import (
    read_parquet_folder,
    replace_partitions,
    write_partitions,
)
from pagereel.storage import AnyPath

MONTH = "release_month"


def _select_release_rows(movies: DataFrame, origin: str) -> DataFrame:
    month = F.coalesce(parse_year_month(F.col("release_date")), F.lit("unknown"))
    return movies.select(
        "id",
        "release_date",
        "title",
        "popularity",
        "vote_count",
        month.alias(MONTH),
        F.lit(origin).alias("origin"),
    )


def store_by_month(movies: DataFrame, table_path: AnyPath) -> None:
    """Write the table to a new folder. Movies without a valid release date go to the ``unknown`` partition."""
    write_partitions(
        _select_release_rows(movies, "stored"), table_path, MONTH, spread_by="id"
    )


def refresh_window(
    catalog: DataFrame, table_path: AnyPath, first_day: date, last_day: date
) -> DataFrame:
    """Replace the movies in a release date window with those from the catalogue, and return the table.

    A movie whose date has moved into the window is also removed from its old partition. Only partitions that
    lose or gain rows are rewritten; from the others, only the id and date columns are read.
    """
    spark = catalog.sparkSession
    incoming = _select_release_rows(
        Search(delay_days=0, language=None).matches(catalog, first_day, last_day),
        "fresh",
    )
    incoming_ids = salted_join_groups(
        incoming.select("id", F.lit(True).alias("refreshed"))
    )
    existing = read_parquet_folder(spark, table_path, incoming.schema).join(
        incoming_ids, "id", "left"
    )
    is_stale = F.col("refreshed").isNotNull() | is_date_between(
        F.col("release_date"), first_day, last_day
    )

    affected_partitions = (
        existing.filter(is_stale).select(MONTH).union(incoming.select(MONTH)).distinct()
    )
    months = [month for (month,) in affected_partitions.collect()]
    retained = existing.filter(F.col(MONTH).isin(months) & ~is_stale).drop("refreshed")
    # Materialize the new rows before overwriting the files they are read from.
    replace_partitions(
        materialize(retained.unionByName(incoming)),
        table_path,
        MONTH,
        spread_by="id",
        values=months,
    )
    return read_parquet_folder(spark, table_path, incoming.schema).select(
        incoming.columns
    )
