"""Data quality audits for pulls: completeness, missing pages, pagination drift and filter violations.

One pull may hold a third of all rows, so to avoid skew no window or collected array spans all pages of a pull.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.dates import parse_date

_GAP_BLOCK_BITS = 12
_MASK_BLOCK_BITS = 5


def delivered_ids(pages: DataFrame) -> DataFrame:
    """Return the distinct ids in the pages as ``unique_id``, including null if any page or record has no id."""
    return pages.select(F.explode_outer("results.id").alias("unique_id")).distinct()


def completeness(pages: DataFrame) -> DataFrame:
    """Compare each pull's received file, page, record and movie counts with the totals its pages report."""
    files = pages.select(
        "pull_id",
        "file_id",
        "page",
        "total_pages",
        "total_results",
        F.array_size("results.id").alias("records"),
    ).distinct()
    totals = files.groupBy("pull_id").agg(
        F.count("*").alias("files"),
        F.count_distinct("page").alias("pages"),
        F.max("total_pages").alias("announced_pages"),
        F.max("total_results").alias("announced_results"),
        (~F.min("total_results").eqNullSafe(F.max("total_results"))).alias(
            "totals_changed"
        ),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
    )
    ids = pages.select("pull_id", F.explode_outer("results.id").alias("id"))
    movie_counts = ids.groupBy("pull_id").agg(F.count_distinct("id").alias("movies"))
    return totals.join(movie_counts, "pull_id").withColumn(
        "shortfall", F.col("announced_results") - F.col("movies")
    )


def missing_page_ranges(pages: DataFrame) -> DataFrame:
    """Return the ranges of expected pages that are missing or empty in each pull.

    Gaps are derived from the pages present, so an inflated ``total_pages`` adds no cost. Pages are
    grouped into blocks of 4096 page numbers, so the per-pull window processes only one small row per block.
    """
    by_block = pages.select(
        "pull_id",
        F.shiftright("page", _GAP_BLOCK_BITS).alias("block"),
        F.when(
            (F.col("page") >= 1) & (F.array_size("results.id") > 0), F.col("page")
        ).alias("present"),
        "total_pages",
    ).groupBy("pull_id", "block")

    pull_window = Window.partitionBy("pull_id")
    preceding_window = pull_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = by_block.agg(
        F.max("present").alias("highest"), F.max("total_pages").alias("announced")
    ).select(
        "pull_id",
        "block",
        F.max("announced").over(pull_window).alias("expected"),
        F.coalesce(F.max("highest").over(preceding_window), F.lit(0)).alias("previous"),
        (F.col("block") == F.max("block").over(pull_window)).alias("is_last"),
    )
    blocks = by_block.agg(F.sort_array(F.collect_set("present")).alias("present")).join(
        bounds, ["pull_id", "block"]
    )

    # The first array is one element longer, so each block's last pair has a null upper bound.
    page_pairs = F.arrays_zip(
        F.concat(F.array("previous"), "present").alias("below"),
        F.col("present").alias("above"),
    )
    return (
        blocks.select("pull_id", "expected", "is_last", F.inline(page_pairs))
        .filter(
            F.col("expected").isNotNull()
            & (F.col("above").isNotNull() | F.col("is_last"))
        )
        .withColumn("last_page", F.least(F.col("above") - 1, "expected"))
        .filter(F.col("below") < F.col("last_page"))
        .select(
            "pull_id",
            (F.col("below") + 1).alias("first_page"),
            "last_page",
            (F.col("last_page") - F.col("below")).alias("pages"),
        )
    )


def pagination_drift(listings: DataFrame) -> DataFrame:
    """Find movies that appear on multiple pages of one pull, and flag whether any of those pages are adjacent.

    A movie's pages are encoded as one bitmask per block of 32 page numbers. The first page of a block also
    sets a 33rd bit in the previous block, so any two adjacent pages share a mask.
    """
    block_size = 1 << _MASK_BLOCK_BITS
    occurrences = (
        listings.filter(F.col("id").isNotNull())
        .select("listing_id", "pull_id", "id", "page")
        .distinct()
    )
    offset = F.pmod("page", block_size).cast("int")
    block = F.shiftright("page", _MASK_BLOCK_BITS)
    bit_positions = F.when((offset == 0), F.array(offset, F.lit(block_size))).otherwise(
        F.array(offset)
    )
    is_in_block = F.col("bit") < block_size
    mask = F.col("mask")
    masks = (
        occurrences.withColumn("bit", F.explode(bit_positions))
        .groupBy("pull_id", "id", F.when(is_in_block, block).otherwise(block - 1))
        .agg(
            F.bit_or(_single_bit(F.col("bit"))).alias("mask"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            F.count_if(is_in_block).alias("listings"),
        )
    )
    return (
        masks.groupBy("pull_id", "id")
        .agg(
            F.sum(F.bit_count(mask.bitwiseAND((1 << block_size) - 1))).alias("pages"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
            F.sum("listings").alias("listings"),
            F.bool_or(mask.bitwiseAND(F.shiftright(mask, 1)) != 0).alias(
                "neighbouring"
            ),
        )
        .filter(F.col("pages") > 1)
    )


def _single_bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def count_filter_violations(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the listings in each pull that violate its content flag, language or date range filters.

    Listings are pre-aggregated by the filtered attributes before the join to the pull runs.
    """
    listing_counts = (
        listings.filter(F.col("id").isNotNull())
        .groupBy(
            "pull_id",
            F.col("original_language").alias("language"),
            parse_date(F.col("release_date")).alias("release_day"),
            (F.col("adult") | F.col("video")).eqNullSafe(True).alias("has_flag"),
        )
        .agg(F.count_distinct("listing_id").alias("count"))
    )
    age_days = F.datediff(F.to_date("started_at"), "release_day")
    violations = {
        "flagged": F.col("has_flag"),
        "wrong_language": ~F.col("language").eqNullSafe(F.col("original_language")),
        "undated": F.col("release_day").isNull(),
        "outside_window": ~age_days.between(0, F.col("delay_days")),
    }
    violations["violating"] = reduce(or_, violations.values())
    agg_exprs = [
        F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
        for name, cond in violations.items()
    ]
    return (
        listing_counts.join(runs, "pull_id")
        .groupBy("pull_id")
        .agg(F.sum("count").alias("listings"), *agg_exprs)
    )
