"""Tests for the versioned table and the jobs that maintain the published movies."""

import re
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from pagereel.plans import publish, releases
from pagereel.plans.listings import split_by_validity
from pagereel.sinks import versioned
from pagereel.sinks.named import create_database
from pagereel.sinks.parquet import write_partitions
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import Location
from tests.compare import normalize_rows
from tests.rows import START, at, make_listing, movie, table


def make_published_df(spark, *movies):
    published_fields = {
        "genre_ids": "2, 1",
        "genre": "Farce, Heist",
        "fetched_at": START,
    }
    return table(
        spark, "published_movies", [record | published_fields for record in movies]
    )


@pytest.fixture
def published(spark, tmp_path):
    target = VersionedTable(spark, tmp_path / "published")
    target.replace(
        make_published_df(
            spark, *[movie(movie_id, title="stored") for movie_id in (1, 2, 3, 4)]
        )
    )
    return target


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEYS_PER_RANGE", 3)
    target, expected, history = VersionedTable(spark, tmp_path, ["key"]), {}, []
    for batch in [
        {1: "ab", 2: "c", 9: "z"},
        {1: "d"},
        {1: "ef", 3: "g"},
        {2: "hi"},
        {},
        {3: "j"},
    ]:
        rows = [(value, key) for key, values in batch.items() for value in values]
        target.upsert(spark.createDataFrame(rows, "value string, key int"))
        expected |= batch
        history.append(
            normalize_rows(
                [(value, key) for key, values in expected.items() for value in values]
            )
        )

    assert [
        normalize_rows(target.read(version)) for version in range(target.version + 1)
    ] == history
    assert [re.sub(r".*/(v\d)-.*=", r"\1:", folder) for folder in target.folders()] == [
        "v0:3",
        "v3:0",
        "v5:1",
    ]
    keys_df = spark.createDataFrame([(3,), (9,), (404,)], "key int")
    assert normalize_rows(target.read(2, near=keys_df)) == [("g", 3), ("z", 9)]
    assert [
        folder.parent.name[:2] for folder in target.obsolete_folders(keep_versions=3)
    ] == ["v0", "v1", "v2"]
    assert target.obsolete_folders(keep_versions=6) == []


def test_adopted_table_is_copied_and_partitioned_on_first_upsert(spark, tmp_path):
    source_path = str(tmp_path / "source")
    target = VersionedTable(spark, tmp_path / "table", ["id"])
    spark.range(10).write.parquet(source_path)
    target.adopt(source_path, spark.range(0).schema)
    spark.range(3).write.mode("append").parquet(source_path)
    target.upsert(spark.range(9, 12))

    assert (target.read(0).count(), normalize_rows(target.read())) == (
        10,
        normalize_rows(spark.range(12)),
    )
    with pytest.raises(FileExistsError):
        target.adopt(source_path, spark.range(0).schema)


def test_note_columns_are_returned_but_excluded_from_table(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    written_df = target.replace_with_notes(
        spark.createDataFrame([(1, "new")], "id int, note string"), "note"
    )
    assert (written_df.collect(), target.read().collect()) == ([(1, "new")], [(1,)])


def test_rewriting_committed_version_is_noop(spark, tmp_path):
    target = VersionedTable(spark, tmp_path, ["id"])
    target.upsert(spark.range(2), version=0)
    target.upsert(spark.range(5), version=0)
    target.replace(spark.range(9), version=0)
    assert (target.version, target.read().count()) == (0, 2)


def test_upsert_listings_is_atomic_and_idempotent(
    spark, published, genres, tmp_path, stop_at
):
    incoming_rows = [
        make_listing(1, 1, at(days=1), title=None),
        make_listing(2, 2),
        make_listing(3, 3, at(days=-1)),
        make_listing(4, 5),
    ]
    listings = table(
        spark,
        "movie_listings",
        [*incoming_rows, make_listing(5, None), make_listing(5, None)],
    )
    rows_before = normalize_rows(published.read())

    def upsert():
        return publish.upsert_listings(published, listings, genres, tmp_path / "aside")

    with stop_at(published, "_commit"):
        upsert()
    assert normalize_rows(published.read()) == rows_before

    merged_df = upsert()
    unchanged_rows = [(movie_id, "stored", "kept") for movie_id in (2, 3, 4)]
    assert normalize_rows(merged_df.select("id", "title", "action")) == [
        (1, None, "updated"),
        *unchanged_rows,
        (5, "Filme 5", "inserted"),
    ]
    assert normalize_rows(
        upsert().filter("action = 'kept'").drop("action")
    ) == normalize_rows(merged_df.drop("action"))
    assert normalize_rows(
        VersionedTable(spark, tmp_path / "aside").read().select("listing_id")
    ) == [(5,)]


def test_purge_archives_each_movie_once_across_failures_and_reruns(
    spark, published, tmp_path, stop_at
):
    catalog_rows = [
        movie(1, adult=None),
        movie(2, adult=True, video=True),
        movie(3, video=True),
        movie(9),
    ]
    retained_rows = normalize_rows(published.read().filter("id = 1"))

    def purge():
        return publish.purge_withdrawn(
            published,
            table(spark, "catalog_movies", catalog_rows),
            tmp_path / "archive",
        )

    with stop_at(published, "replace"):
        purge()
    for _ in range(2):
        assert normalize_rows(purge().select("id", "reason")) == [
            (2, "adult"),
            (3, "video"),
            (4, "withdrawn"),
        ]
        assert normalize_rows(published.read()) == retained_rows


def test_relabel_changes_only_genre_and_is_idempotent(published, genres):
    rows_without_genre = normalize_rows(published.read().drop("genre"))
    for changed in (True, False):
        report = publish.relabel_genres(published, genres)
        assert report.select("genre", "changed").distinct().collect() == [
            ("Heist, Farce", changed)
        ]
    assert normalize_rows(published.read().drop("genre")) == rows_without_genre


def test_publish_table_copies_uses_external_location_and_rejects_existing_names(
    spark, published, tmp_path
):
    database = create_database(spark, Location(tmp_path).new_folder("shared"))
    copies = publish.publish_table_copies(
        published.read(), database, tmp_path / "chosen"
    )

    assert [normalize_rows(copy) for copy in copies.values()] == [
        normalize_rows(published.read())
    ] * 3
    assert all(
        f"{tmp_path}/chosen/" in file for file in copies["external"].inputFiles()
    )
    with pytest.raises(FileExistsError):
        publish.publish_table_copies(published.read(), database, tmp_path / "elsewhere")


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    release_dates = {
        1: "2023-05-05",
        2: "2024-01-10",
        3: "2024-02-29",
        4: "2024-03-20",
        5: None,
    }
    existing_df = make_published_df(
        spark,
        *[movie(movie_id, release_date=day) for movie_id, day in release_dates.items()],
    )
    table_path = tmp_path / "by-month"
    releases.store_by_month(existing_df, table_path)
    catalog = table(
        spark,
        "catalog_movies",
        [movie(2), movie(6, original_language="pt"), movie(7, adult=True)],
    )

    def list_unaffected_files():
        return sorted(
            file
            for month in ("2023-05", "unknown")
            for file in table_path.glob(f"*={month}/*")
        )

    files_before = list_unaffected_files()
    for _ in range(2):
        refreshed_df = releases.refresh_window(
            catalog, table_path, date(2024, 2, 29), date(2024, 3, 1)
        )
        assert normalize_rows(refreshed_df.select("id", "release_month", "origin")) == [
            (1, "2023-05", "stored"),
            (2, "2024-03", "fresh"),
            (4, "2024-03", "stored"),
            (5, "unknown", "stored"),
            (6, "2024-03", "fresh"),
        ]
    assert list_unaffected_files() == files_before != []


def test_write_splits_skewed_partition_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    df = spark.range(9000).selectExpr(
        "id", "if(id < 8000, 'crowded', concat('quiet', id % 10)) AS month"
    )
    assert len(write_partitions(df, tmp_path / "table", "month", spread_by="id")) == 11

    skewed_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("table/month=crowded/part-*")
    ]
    assert sum(skewed_row_counts) == 8000 and max(skewed_row_counts) < 2500
    assert len(list(tmp_path.glob("table/month=quiet*/part-*"))) == 10


def test_split_routes_each_listing_unchanged_to_exactly_one_output(
    spark, genres, tmp_path
):
    valid_row = make_listing(1, 1, genre_ids=None)
    invalid_row = make_listing(2, None, genre_ids=[1, None], vote_count=-1)
    listings = table(
        spark, "movie_listings", [valid_row, invalid_row, valid_row, invalid_row]
    )

    valid_df, quarantined_df = split_by_validity(
        listings, genres, tmp_path / "validated"
    )

    assert [
        row.asDict() for row in valid_df.drop("total_pages", "total_results").collect()
    ] == [valid_row]
    assert [
        row.asDict()
        for row in quarantined_df.drop("total_pages", "total_results").collect()
    ] == [invalid_row | {"faults": ["no_id", "bad_vote_count", "bad_genre"]}]


def test_validated_listings_are_clustered_by_movie(spark, genres, tmp_path):
    listings = table(
        spark, "movie_listings", [make_listing(i, i % 30) for i in range(300)] * 2
    )

    valid_df, _ = split_by_validity(listings, genres, tmp_path / "validated")

    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("validated/outcome=accepted/part-*")
    ]
    assert sorted(
        movie_id for ids in ids_per_file for movie_id, _ in groupby(ids)
    ) == list(range(30))
    assert sorted(row.listing_id for row in valid_df.collect()) == list(range(300))
