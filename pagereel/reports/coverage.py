"""Coverage of the current catalogue by the pulls' date windows.

Pulls are never joined directly to movies. The catalogue is first aggregated to one count per language and
day, so the join input is bounded by the number of calendar days per language.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.dates import is_date_between, parse_date
from pagereel.functions.numbers import ceil_div
from pagereel.operators.joins import salted_join_groups
from pagereel.operators.search import is_listed
from pagereel.schemas import PAGE_SIZE

LANGUAGE = "original_language"


def _count_daily_releases(catalog: DataFrame) -> DataFrame:
    """Count listed ``movies`` per language and release ``day`` (days since the Unix epoch)."""
    date_counts = (
        catalog.filter(is_listed())
        .groupBy(LANGUAGE, "release_date")
        .agg(F.count("*").alias("movies"))
    )
    epoch_day = F.unix_date(parse_date(F.col("release_date"))).cast("bigint")
    return date_counts.select(LANGUAGE, epoch_day.alias("day"), "movies").dropna()


def _pull_windows(runs: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` day of each movie pull. An empty window has ``first == last + 1``."""
    last = F.unix_date(F.to_date("started_at")).cast("bigint")
    first = last - F.greatest("delay_days", F.lit(-1))
    return runs.filter(F.col("kind") == "movie").select(
        "pull_id", LANGUAGE, first.alias("first"), last.alias("last")
    )


def expected_totals(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the expected movie, page and request counts for replaying each movie pull.

    A window's movie count is the running total on its last day minus the total on the day before it starts,
    so it takes two lookups regardless of window length. A pull requests one extra page past the end.
    """
    windows = _pull_windows(runs).withColumn("eve", F.col("first") - 1)
    boundary_days = windows.select(
        LANGUAGE,
        F.explode(F.array("eve", "last")).alias("day"),
        F.lit(0).alias("movies"),
    )
    running_totals = salted_join_groups(
        _count_daily_releases(catalog)
        .unionByName(boundary_days)
        .groupBy(LANGUAGE, "day")
        .agg(F.sum("movies").alias("movies"))
        .select(
            LANGUAGE,
            "day",
            F.sum("movies").over(Window.partitionBy(LANGUAGE).orderBy("day")),
        )
    )
    return (
        windows.join(
            running_totals.toDF(LANGUAGE, "eve", "until_eve"), [LANGUAGE, "eve"]
        )
        .join(running_totals.toDF(LANGUAGE, "last", "until_last"), [LANGUAGE, "last"])
        .select(
            "pull_id", (F.col("until_last") - F.col("until_eve")).alias("total_results")
        )
        .withColumn("total_pages", ceil_div(F.col("total_results"), PAGE_SIZE))
        .withColumn("requests", F.col("total_pages") + 1)
    )


def coverage_gaps(
    runs: DataFrame, catalog: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find the date ranges in the period that no pull covered, with their movie counts, per pulled language."""
    period = F.sequence(F.unix_date(F.lit(first_day)), F.unix_date(F.lit(last_day)))
    # Only the longest window per start day matters, which leaves at most one row per language and day.
    window_start = F.least(
        F.greatest("first", F.array_min(period)), F.array_max(period) + 1
    )
    longest_windows = (
        _pull_windows(runs)
        .groupBy(LANGUAGE, window_start.alias("first"))
        .agg(F.max("last").alias("last"))
    )
    language_windows = longest_windows.groupBy(LANGUAGE).agg(
        F.collect_list(F.struct("first", "last")).alias("windows")
    )

    def is_uncovered(day: Column) -> Column:
        return ~F.exists(
            "windows", lambda window: day.between(window["first"], window["last"])
        )

    daily_releases = _count_daily_releases(
        catalog.filter(is_date_between(F.col("release_date"), first_day, last_day))
    )
    return (
        language_windows.select(
            LANGUAGE,
            F.posexplode(F.filter(period, is_uncovered)).alias("number", "day"),
        )
        .join(daily_releases, [LANGUAGE, "day"], "left")
        .groupBy(LANGUAGE, (F.col("day") - F.col("number")).alias("run"))
        .agg(
            F.date_from_unix_date(F.min("day")).alias("first_day"),
            F.date_from_unix_date(F.max("day")).alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.coalesce(F.sum("movies"), F.lit(0)).alias("movies"),
        )
        .drop("run")
    )
