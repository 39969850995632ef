"""Compare the distributed algorithms with brute-force results, forcing their large-data code paths on small inputs."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagereel.operators import ordering
from pagereel.operators.components import connected_components
from pagereel.operators.crowds import hot_key_conditions
from pagereel.operators.flatten import flatten_pages
from pagereel.operators.genres import GenreLookup
from pagereel.operators.history import change_history
from pagereel.operators.joins import join_groups
from pagereel.operators.median import lower_median
from pagereel.operators.ordering import RangeBucketizer, add_row_numbers
from pagereel.operators.paging import paginate
from pagereel.operators.ranking import drop_exact_duplicates
from pagereel.operators.typos import find_one_edit_pairs
from pagereel.operators.validate import with_faults
from pagereel.reports import genres as genre_reports
from pagereel.reports.pulls import missing_page_ranges
from pagereel.session import using_settings
from pagereel.sources.tables import read_table
from tests.compare import normalize_rows
from tests.rows import at, make_listing, movie, page, table

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_rows_are_numbered_in_order_within_groups(spark):
    choice = random.Random(1).choice
    rows = [
        (choice("aaab"), choice([-1e300, 0.1, 0.1, 0.1, 2.0, float("inf")]), i)
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "group string, score double, id bigint")

    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        expected += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, start=1)
        ]
    assert normalize_rows(
        add_row_numbers(df, [F.col("score"), F.col("id")], ["group"])
    ) == normalize_rows(expected)


def test_range_buckets_are_balanced_with_skewed_key(spark):
    df = spark.range(80_000).withColumn(
        "key", F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id"))
    )
    bucket_sizes = (
        RangeBucketizer(df, [F.col("key"), F.col("id")])
        .with_slice(df)
        .groupBy("slice")
        .count()
        .collect()
    )
    assert len(bucket_sizes) == 8
    assert max(size for _, size in bucket_sizes) < 15_000


def test_range_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 100)
    df = spark.range(3700)
    assert (
        RangeBucketizer(df, [F.col("id")])
        .with_slice(df)
        .select("slice")
        .distinct()
        .count()
        == 37
    )
    assert (
        add_row_numbers(df, [-F.col("id")]).filter("position = total - id").count()
        == 3700
    )


def test_hot_keys_are_detected_per_column(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -id END AS movie"
    )
    is_hot_id, is_hot_movie = hot_key_conditions(df, "id", "movie")
    assert df.filter(~is_hot_id).count() == 30_000
    assert dict(df.filter(is_hot_movie).groupBy("movie").count().collect()) == {
        7: 10_000,
        None: 10_000,
    }
    assert df.filter(~is_hot_movie).count() == 10_000


@pytest.mark.parametrize("copies", [0, 2, 3000])
def test_clustered_dedup_removes_exact_duplicates(spark, copies):
    rows = [(1, 7), (2, 7), (3, None), (None, 7)] * copies + [(4, None), (7, 1)] * min(
        copies, 2
    )
    df = spark.createDataFrame(rows, "key bigint, movie bigint")
    deduped_df = drop_exact_duplicates(df, "key", cluster_by="movie")
    assert (deduped_df.dtypes, normalize_rows(deduped_df)) == (
        df.dtypes,
        normalize_rows(set(rows)),
    )


@pytest.mark.parametrize("key, other_movie", list(product([1, None], [8, None])))
def test_key_spanning_two_clusters_is_deduplicated(spark, key, other_movie):
    df = spark.createDataFrame(
        [(key, 7), (key, other_movie), (2, 7)], "key bigint, movie bigint"
    )
    assert normalize_rows(
        drop_exact_duplicates(df, "key", cluster_by="movie").select("key")
    ) == normalize_rows([(key,), (2,)])


@pytest.mark.parametrize("crowded", ["7", "NULL"])
def test_skewed_cluster_is_distributed_across_partitions(spark, crowded):
    df = spark.range(24_000).selectExpr(
        "id", f"if(id % 3 = 0, {crowded}, id div 10) AS movie"
    )
    deduped_df = drop_exact_duplicates(df.union(df), "id", cluster_by="movie")
    partition_sizes = [
        size for _, size in deduped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 4000


def test_paginate_and_flatten_round_trip(spark):
    catalog = table(
        spark, "catalog_movies", [movie(i, genre_ids=[i, None]) for i in range(50)]
    )
    records = flatten_pages(paginate(catalog, [-F.col("id")], page_size=7))
    assert (
        records.orderBy("page", "slot").select(catalog.columns).collect()
        == catalog.collect()[::-1]
    )
    assert records.select("total_pages", "total_results").distinct().collect() == [
        (8, 50)
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2), st.sampled_from([None, "", "a"]), st.integers(1, 30)
        ),
        min_size=3,
    )
)
def test_change_history_merges_runs_across_range_buckets(spark, run_specs):
    observations = [
        (movie_id, title)
        for movie_id, title, length in run_specs
        for _ in range(length)
    ]
    rows = [
        make_listing(i, key, at(hours=i // 3), title=title)
        for i, (key, title) in enumerate(observations)
    ]

    expected = []
    for movie_id in (1, 2):
        movie_rows = [row for row in rows if row["id"] == movie_id]
        runs = [
            list(run) for _, run in groupby(movie_rows, key=lambda row: row["title"])
        ]
        for version, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [{}]]), start=1
        ):
            validity = run[0]["fetched_at"], next_run[0].get("fetched_at")
            expected.append((movie_id, version, run[0]["title"], *validity, len(run)))
    assert normalize_rows(
        change_history(table(spark, "movie_listings", rows[::-1]), ["title"])
    ) == normalize_rows(expected)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "en"]), st.integers(-2, 9).map(lambda n: n**6)
        ),
        min_size=1,
    )
)
def test_lower_median_is_exact(spark, values):
    histogram = [
        (*pair, count) for pair, count in Counter([*values, ("en", None)]).items()
    ]
    medians = lower_median(
        spark.createDataFrame(histogram, "key string, value bigint, n bigint"),
        "key",
        "value",
        "n",
    )
    assert dict(medians.collect()) == {
        key: statistics.median_low(value for row_key, value in values if row_key == key)
        for key, _ in values
    }


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 8000, -1).otherwise(F.col("id") % 400)
    )
    groups = df.groupBy("key").count().filter("key != 5")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, shuffle_join_conf):
        joined_df = join_groups(df, groups, ["key"], "count", "id", rows_per_salt=50)
        assert normalize_rows(joined_df) == normalize_rows(df.join(groups, "key"))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 2500
        )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 200)
    chain = nodes[:100]
    star = nodes[100:190]
    ring = nodes[190:198]
    pair = nodes[198:]
    edges = [
        *zip(chain, chain[1:]),
        *product(star[:1], star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        pair,
        pair[::-1],
    ]

    members = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, ring, pair])
    )
    assert all(component in group for component, group in members.items())


def test_each_pair_at_edit_distance_one_is_found_once(spark):
    alphabet = "aé😀"
    texts = [
        "".join(letters)
        for size in range(6)
        for letters in product(alphabet, repeat=size)
    ]
    long_text = "ab" * 50_000
    texts += [long_text, long_text + "a", "a" + long_text]
    texts += [long_text[:-1] + "é", long_text[:3000] + "😀" + long_text[3001:]]

    def is_one_edit(left, right):
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(left, right)) if x != y),
            min(len(left), len(right)),
        )
        return (
            left[prefix_len + 1 :] in (right[prefix_len + 1 :], right[prefix_len:])
            or left[prefix_len:] == right[prefix_len + 1 :]
        )

    rows = [("x", text, i) for i, text in enumerate(texts)] + [("y", "aa", -1)]
    pairs = find_one_edit_pairs(
        spark.createDataFrame(rows, "group string, text string, id bigint"),
        "group",
        "text",
        "id",
    )
    expected = [pair for pair in combinations(sorted(texts), 2) if is_one_edit(*pair)]
    assert normalize_rows(pairs.select("a.text", "b.text")) == normalize_rows(expected)


def test_missing_page_ranges_scales_to_extreme_page_numbers(spark):
    max_long = 2**63 - 1
    pages = [
        page(1, [movie(1)], page=5, total_pages=max_long),
        page(2, [None], page=max_long),
        page(3, [], page=-max_long - 1),
    ]
    assert normalize_rows(missing_page_ranges(table(spark, "movie_pages", pages))) == [
        (1, 1, 4, 4),
        (1, 6, max_long - 1, max_long - 6),
    ]


@pytest.mark.parametrize(
    "apply",
    [
        lambda catalog, lookup: lookup.with_label(catalog),
        lambda catalog, lookup: lookup.with_genres(catalog),
        lambda catalog, lookup: lookup.bridge(catalog),
        with_faults,
        genre_reports.pair_lift,
        genre_reports.top_movies,
    ],
)
def test_joined_lookup_matches_inlined_lookup(spark, odd_dir, genres, lookup, apply):
    catalog = read_table(spark, str(odd_dir), "catalog_movies")
    joined_df = apply(catalog, GenreLookup(genres, max_inline=2))
    inlined_df = apply(catalog, lookup)
    assert joined_df.dtypes == inlined_df.dtypes
    assert normalize_rows(joined_df) == normalize_rows(inlined_df)


def test_empty_lookup_assigns_no_genres(spark, genres):
    empty_lookup = GenreLookup(genres.limit(0))
    labelled_df = empty_lookup.with_genres(
        empty_lookup.with_label(table(spark, "catalog_movies", [movie(1)]))
    )
    assert labelled_df.select("genre", "genres").collect() == [("empty", [])]


def test_frequent_itemsets_scales_to_movie_with_many_genres(spark):
    lookup = GenreLookup(
        table(
            spark,
            "genres",
            [{"id_cat": genre_id, "category": "any"} for genre_id in range(60)],
        )
    )
    movies = [movie(1, genre_ids=list(range(60))), movie(2, genre_ids=[2, 1]), movie(3)]
    itemsets = genre_reports.find_frequent_itemsets(
        table(spark, "catalog_movies", movies), lookup, one_in=2
    )
    assert normalize_rows(itemsets.select("genre_ids", "movies")) == normalize_rows(
        [("1", 3), ("2", 2), ("1, 2", 2)]
    )
