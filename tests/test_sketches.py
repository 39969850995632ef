"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from pagereel.reports import queries, sketches
from tests.compare import run_sql


def test_distinct_movie_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """
        WITH seen AS (SELECT id, fetched_at::DATE AS day FROM movie_listings WHERE id IS NOT NULL)
        SELECT 'day', day, count(DISTINCT id) FROM seen GROUP BY ALL
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT id) FROM seen GROUP BY ALL
        UNION ALL SELECT 'all', min(day), count(DISTINCT id) FROM seen HAVING count(*) > 0
        """,
        data_dir,
    ).fetchall()
    estimates = queries.approx_distinct_movies(spark, str(data_dir)).collect()
    assert sorted(estimates) == [
        (*period, pytest.approx(count, rel=0.05, abs=2))
        for *period, count in sorted(exact_counts)
    ]


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    listings_df = spark.range(3_000_000).withColumn(
        "fetched_at", F.lit("2024-03-01").cast("timestamp_ntz")
    )
    daily_sketches_df = sketches.build_daily_sketches(listings_df)
    assert len(daily_sketches_df.first().sketch) < 20_000
    assert sketches.estimate_distinct_movies(
        daily_sketches_df
    ).first().movies == pytest.approx(3_000_000, rel=0.05)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    sql = """
        SELECT original_language, list(popularity ORDER BY popularity)
        FROM movie_listings WHERE isfinite(popularity) GROUP BY ALL
    """
    values_by_language = dict(run_sql(sql, data_dir).fetchall())
    estimates = queries.approx_popularity_quantiles(spark, str(data_dir)).collect()

    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 3 * len(values_by_language)
    )
    for language, percentile, listing_count, popularity in estimates:
        values = values_by_language[language]
        tolerance = 0.005 * listing_count + 1
        min_rank = bisect_left(values, popularity) + 1
        max_rank = bisect_right(values, popularity)
        assert listing_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= listing_count * percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitters_found(estimates_df, exact_counts, row_count):
    estimated_counts = {
        (field, value): count for field, value, count in estimates_df.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimated_counts.keys()
    for key, count in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * row_count
        assert count == pytest.approx(exact_counts[key], abs=0.001 * row_count)


def test_finds_heavy_hitters(spark, data_dir):
    unpivot_sql = "UNPIVOT (SELECT id::VARCHAR AS id, original_title, release_date FROM movie_listings) ON COLUMNS(*)"
    value_counts = run_sql(
        f"SELECT name, value, count(*) FROM ({unpivot_sql}) GROUP BY ALL", data_dir
    ).fetchall()
    [(row_count,)] = run_sql("SELECT count(*) FROM movie_listings", data_dir).fetchall()
    exact_counts = {(field, value): count for field, value, count in value_counts}
    assert_heavy_hitters_found(
        queries.approx_most_repeated_values(spark, str(data_dir)),
        exact_counts,
        row_count,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 1_000_000
    bucket = F.col("id") % 10_000
    title = (
        F.when(bucket < 50, "flood")
        .when(bucket < 89, "just below")
        .when(bucket < 3000, None)
    )
    listings_df = spark.range(row_count).select(
        "id",
        title.otherwise(F.col("id").cast("string")).alias("original_title"),
        (bucket % 200).alias("release_date"),
    )
    exact_counts = {("original_title", "flood"): 5000} | {
        ("release_date", str(day)): 5000 for day in range(200)
    }
    assert_heavy_hitters_found(
        sketches.find_heavy_hitters(listings_df), exact_counts, row_count
    )
