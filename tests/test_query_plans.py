"""Tests for the physical plan properties that the jobs rely on to scale."""

import io
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest

from pagereel.operators.joins import salted_join_groups
from pagereel.operators.ranking import drop_exact_duplicates
from pagereel.registry import all_queries
from pagereel.session import using_settings
from pagereel.sources.tables import read_table_parallel, read_table
from tests.rows import make_arrow_table, movie

QUERIES = all_queries()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture(autouse=True)
def as_for_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name: get_query_plan(QUERIES[name](spark, str(odd_dir)))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_landed_bodies", 0),
        ("flatten_page_results", 0),
        ("movie_genre_bridge", 0),
        ("label_listing_genres", 0),
        ("curate_listings", 0),
        ("title_lookup", 0),
        ("predict_vote_average", 0),
        ("movie_segments", 0),
        ("curate_delivered_pages", 1),
        ("listing_missing_profile", 1),
        ("best_known_movie_record", 1),
        ("snapshot_diff", 1),
        ("top_movies_per_genre", 1),
        ("latest_listing_per_movie", 3),
    ],
)
def test_query_has_expected_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


@pytest.mark.parametrize(
    "name, condition",
    [
        ("discover_movies", "GreaterThanOrEqual(release_date,2024-01-31)"),
        ("discover_movies", "EqualTo(original_language,en)"),
        ("title_lookup", "EqualTo(original_title,Untitled)"),
        ("snapshot_diff", "LessThan(fetched_at,2024-03-01T00:00)"),
        ("release_calendar", "LessThanOrEqual(release_date,2024-03-31)"),
    ],
)
def test_predicate_is_pushed_down_to_scan(plan, name, condition):
    assert any(
        condition in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: \[.*?\]", plan(name))
    )


@pytest.mark.parametrize(
    "name", ["distinct_movie_ids", "pull_completeness", "missing_page_ranges"]
)
def test_nested_schema_is_pruned_to_id(plan, name):
    assert set(re.findall(r"results:array<struct<(.*?)>>", plan(name))) == {"id:bigint"}


def test_valid_page_is_parsed_once(plan):
    assert (
        len(re.findall(r"from_json\(\S*total_pages", plan("parse_landed_bodies"))) == 1
    )


@pytest.mark.parametrize(
    "name",
    ["curate_delivered_pages", "best_known_movie_record", "top_movies_per_genre"],
)
def test_hot_key_is_reduced_before_shuffle(plan, name):
    assert re.search(
        r"Exchange .*\n.*(partial_|WindowGroupLimit .* Partial)", plan(name)
    )


def test_duplicates_are_dropped_before_shuffle(spark, odd_dir):
    listings = read_table(spark, str(odd_dir), "movie_listings")
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_query_plan(drop_exact_duplicates(listings, "listing_id")),
    )


def test_clustered_dedup_sorts_before_single_shuffle(spark, odd_dir):
    listings = read_table(spark, str(odd_dir), "movie_listings")
    physical_plan = get_query_plan(
        drop_exact_duplicates(listings, "listing_id", cluster_by="id")
    )
    assert re.search(r"Exchange .*\n.*Sort \[id#", physical_plan)
    assert (physical_plan.count("Exchange "), physical_plan.count("FileScan ")) == (
        1,
        1,
    )


def test_clustered_dedup_reduces_hot_key_duplicates_before_shuffle(spark):
    df = (
        spark.range(9000)
        .selectExpr("greatest(id, 3000) AS key")
        .selectExpr("key", "key div 5 AS movie")
    )
    deduped_df = drop_exact_duplicates(df, "key", cluster_by="movie")
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial", get_query_plan(deduped_df)
    )
    assert deduped_df.count() == 6000


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (11, False)])
def test_join_side_is_broadcast_only_within_row_limit(spark, rows, is_broadcast):
    joined_df = spark.range(100).join(
        salted_join_groups(spark.range(rows), max_rows=10), "id"
    )
    assert ("Broadcast" in get_query_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        rows,
    )


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (1000, False)])
def test_join_side_is_broadcast_only_within_byte_limit(spark, length, is_broadcast):
    arrays_df = spark.range(3).selectExpr("id", f"sequence(1, {length}) AS items")
    joined_df = spark.range(100).join(
        salted_join_groups(arrays_df, max_bytes=1000), "id"
    )
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("row_groups, is_shuffled", [(1, True), (8, False)])
def test_parallel_read_repartitions_only_unsplittable_files(
    spark, tmp_path, row_groups, is_shuffled
):
    movies = make_arrow_table(
        "catalog_movies", [movie(movie_id) for movie_id in range(80)]
    )
    pq.write_table(
        movies, tmp_path / "catalog_movies.parquet", row_group_size=80 // row_groups
    )
    df = read_table_parallel(spark, str(tmp_path), "catalog_movies")
    assert ("Exchange" in get_query_plan(df), df.count()) == (is_shuffled, 80)
