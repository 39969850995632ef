"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from pagereel.operators.curate import curate_records
from pagereel.operators.flatten import flatten_pages
from pagereel.sinks.versioned import KEYS_PER_RANGE, VersionedTable
from pagereel.sources.tables import read_table
from pagereel.storage import Location
from pagereel.streaming import ingest, queries
from pagereel.streaming.jobs import STREAMS, start_stream
from tests.compare import normalize_rows, assert_matches_reference_sql
from tests.odd_tables import make_edge_case_tables, write_part
from tests.rows import (
    GENRES,
    at,
    make_listing,
    movie,
    page,
    make_page_body,
    read_folder,
    write_folder,
)

UPDATING_JOBS = [
    "upsert_latest",
    "genre_counts",
    "listing_spells",
    "hourly_quality",
    "pull_progress",
    "overdue_pulls",
]


class StreamHarness:
    """Writes input rows for a streaming job and runs it until all available data is processed."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        _, self.inputs = STREAMS[job]
        self.output = folder / "output"
        self.progress = folder / "progress"
        self.deliveries = 0
        write_part(folder, "genres", GENRES, 0)

    def deliver(self, **rows):
        self.deliveries += 1
        for table_name, table_rows in rows.items():
            write_part(self.folder, table_name, table_rows, self.deliveries)

    def start(self, **options):
        return start_stream(
            self.spark,
            self.job,
            str(self.folder),
            self.output,
            self.progress,
            **options,
        )

    def run(self, **rows):
        self.deliver(**rows)
        self.start().awaitTermination()

    def thirds(self):
        tables = make_edge_case_tables()
        return [
            {name: tables[name][offset::3] for name in self.inputs if name != "genres"}
            for offset in range(3)
        ]

    def table(self):
        return VersionedTable(self.spark, self.output).read()

    def files_per_part(self):
        """Return the distinct per-partition file counts across the job's tables."""
        return {
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in self.folder.rglob("key_range=*")
        }


@pytest.mark.parametrize("name", UPDATING_JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_crashes_around_commit(
    spark, tmp_path, stop_at, name
):
    harness = StreamHarness(spark, tmp_path, name)
    first_batch, second_batch, third_batch = harness.thirds()
    harness.run(**first_batch)
    with stop_at(VersionedTable, "_commit"):
        harness.run(**second_batch)
    with stop_at(VersionedTable, "_commit", after=True):
        harness.run()
    assert VersionedTable(spark, harness.output).version == 1
    harness.run(**third_batch)

    assert VersionedTable(spark, harness.output).version == 2
    assert_matches_reference_sql(harness.table(), f"stream_{name}", tmp_path)


@pytest.mark.parametrize(
    "name", ["genre_counts", "listing_spells", "pull_progress", "overdue_pulls"]
)
def test_rows_read_per_batch_do_not_grow_with_state_size(
    spark, tmp_path, monkeypatch, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    harness = StreamHarness(session, tmp_path, name)
    stored_rows_read = []
    read_parquet = DataFrameReader.parquet

    def spy_read_parquet(reader, *paths):
        files = [
            file
            for path in paths
            for file in Path(Location(path).path).glob("*.parquet")
        ]
        stored_rows_read[-1] += sum(pq.read_metadata(file).num_rows for file in files)
        return read_parquet(reader, *paths)

    def make_fixed_size_batch(batch_id):
        """Build a batch with five new movie or pull IDs plus the five introduced by the previous batch."""
        ids = [
            key_range * KEYS_PER_RANGE + offset
            for key_range in (batch_id, batch_id + 1)
            for offset in range(5)
        ]
        indexed_keys = list(enumerate(ids, start=10 * batch_id))
        return {
            "movie_listings": [
                make_listing(row_id, key, at(hours=batch_id))
                for row_id, key in indexed_keys
            ],
            "pull_runs": [
                {"pull_id": key, "started_at": at(), "container": "bronze"}
                for _, key in indexed_keys[5:]
            ],
            "movie_pages": [
                page(row_id, None, pull_id=key) for row_id, key in indexed_keys
            ],
        }

    harness.deliver(**make_fixed_size_batch(0))
    query = harness.start(every="10 milliseconds")
    try:
        query.processAllAvailable()
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", spy_read_parquet)
            for batch_id in range(1, 21):
                stored_rows_read.append(0)
                for table in set(harness.inputs) - {"genres"}:
                    harness.deliver(**{table: make_fixed_size_batch(batch_id)[table]})
                    query.processAllAvailable()
    finally:
        query.stop()

    assert max(stored_rows_read) <= 15
    assert (
        max(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 10
    )
    assert_matches_reference_sql(harness.table(), f"stream_{name}", tmp_path)


def test_genre_counts_update_when_movie_genres_change(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "genre_counts")
    harness.run(
        movie_listings=[
            make_listing(1, 1),
            make_listing(2, 2, genre_ids=[1, 99]),
            make_listing(3, 3, genre_ids=None),
        ]
    )
    assert normalize_rows(harness.table()) == [("Farce", 2), (None, 3)]
    harness.run(
        movie_listings=[
            make_listing(4, 1, at(days=1), genre_ids=[]),
            make_listing(5, 3, at(days=-1)),
        ]
    )
    assert normalize_rows(harness.table()) == [("empty", 2), (None, 3)]


def run_and_get_state_operators(harness, **rows):
    """Process the rows and return the stateful operator names. Aggregations appear as ``stateStoreSave``."""
    harness.deliver(**rows)
    query = harness.start()
    query.awaitTermination()
    return {
        state.operatorName
        for batch in query.recentProgress
        for state in batch.stateOperators
    }


def test_genre_counts_use_aggregation_and_apply_partially_committed_update_once(
    spark, tmp_path, stop_at
):
    harness = StreamHarness(spark, tmp_path, "genre_counts")
    assert run_and_get_state_operators(
        harness, movie_listings=[make_listing(i, i) for i in range(6)]
    ) == {"stateStoreSave"}
    with stop_at(VersionedTable, "upsert"):
        harness.run(
            movie_listings=[
                make_listing(10, 0, genre_ids=None),
                make_listing(11, 1, genre_ids=[None, 2]),
            ]
        )
    harness.run(movie_listings=[make_listing(12, 0, genre_ids=[2])])
    assert normalize_rows(harness.table()) == [("Farce", 4), ("Heist", 2), (None, 6)]


@pytest.mark.parametrize("name", ["curate_movies", "genre_counts"])
def test_stream_resolves_genre_labels_from_large_lookup_table(spark, tmp_path, name):
    harness = StreamHarness(spark, tmp_path, name)
    movies = [movie(movie_id, genre_ids=[399, 1]) for movie_id in (1, 2)]
    harness.run(
        genres=[
            {"id_cat": genre_id, "category": f"Genre {genre_id}"}
            for genre_id in range(100, 400)
        ],
        movie_pages=[page(1, movies)],
        movie_listings=[
            make_listing(record["id"], None, **record) for record in movies
        ],
    )
    assert normalize_rows(harness.table().select("genre").dropna().distinct()) == [
        ("Genre 399, Farce",)
    ]


def test_late_listing_merges_two_session_windows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "listing_spells")
    harness.run(
        movie_listings=[
            make_listing(1, 1, at(hours=0)),
            make_listing(2, 1, at(hours=96)),
        ]
    )
    assert harness.table().count() == 2
    harness.run(movie_listings=[make_listing(3, 1, at(hours=48))])
    assert harness.table().collect() == [(1, at(hours=0), at(hours=96), 3)]


def test_session_windows_use_aggregation_and_split_only_when_gap_is_exceeded(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "listing_spells")
    # The Spark session time zone has a DST transition between the first two timestamps.
    timestamps = [at(days=8), at(days=10), at(days=10), at(days=12, microseconds=1)]
    listings = [
        make_listing(listing_id, 1, fetched_at)
        for listing_id, fetched_at in enumerate(timestamps)
    ]
    assert run_and_get_state_operators(
        harness, movie_listings=[*listings, make_listing(9, None)]
    ) == {"stateStoreSave"}
    assert sorted(harness.table().collect()) == [
        (1, timestamps[0], timestamps[2], 3),
        (1, timestamps[3], timestamps[3], 1),
    ]


def test_running_stream_marks_pull_incomplete_when_total_pages_increases(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "pull_progress")
    harness.deliver(movie_pages=[page(1, None)])
    query = harness.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert harness.table().collect() == [(1, 1, 1, True, at())]
        harness.deliver(movie_pages=[page(2, None, page=3, total_pages=3)])
        query.processAllAvailable()
        assert harness.table().collect() == [(1, 3, 2, False, None)]
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["pull_progress", "overdue_pulls"])
def test_large_pull_spans_state_partitions_and_aggregates_correctly(
    spark, tmp_path, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    harness = StreamHarness(session, tmp_path, name)
    pages = [
        page(i, None, at(minutes=i), page=i, total_pages=100) for i in range(1, 401)
    ]
    harness.run(
        movie_pages=pages,
        pull_runs=[{"pull_id": 2, "started_at": at(), "container": "bronze"}],
    )

    # One row raises total_pages for all buckets, the start event arrives after the pages, and shuffle partitions change.
    session.conf.set("spark.sql.shuffle.partitions", "2")
    huge_total_page = page(402, None, pull_id=3, page=2**40, total_pages=2**62)
    harness.run(
        movie_pages=[
            *pages[:9],
            page(401, None, page=400, total_pages=400),
            huge_total_page,
        ],
        pull_runs=[{"pull_id": 1, "started_at": at(), "container": "bronze"}],
    )

    assert_matches_reference_sql(harness.table(), f"stream_{name}", tmp_path)
    state_df = session.read.load(str(harness.progress / "stream"), "statestore").filter(
        "key.pull_id = 1"
    )
    assert state_df.count() >= 4
    assert state_df.select("partition_id").distinct().count() > 1


def test_overdue_pulls_stores_start_event_once_and_writes_one_file_per_partition(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "overdue_pulls")
    pull_ids = range(0, 3000, 50)
    runs = [
        {"pull_id": pull_id, "started_at": at(), "container": "bronze"}
        for pull_id in pull_ids
    ]
    pages = [
        page(pull_id, None, at(minutes=pull_id / 10), pull_id=pull_id)
        for pull_id in pull_ids[::2]
    ]
    harness.run(pull_runs=runs[::3], movie_pages=pages[::2])
    harness.run(pull_runs=runs[1::3] + runs[2::3], movie_pages=pages)

    assert_matches_reference_sql(harness.table(), "stream_overdue_pulls", tmp_path)
    assert spark.read.load(
        str(harness.progress / "stream"), "statestore"
    ).count() <= len(runs) + len(pages)
    assert harness.files_per_part() == {1}


def test_pull_progress_writes_one_file_per_partition_in_parallel(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "pull_progress")
    harness.run(
        movie_pages=[
            page(pull_id, None, pull_id=pull_id) for pull_id in range(0, 16_000, 100)
        ]
    )

    assert_matches_reference_sql(harness.table(), "stream_pull_progress", tmp_path)
    assert harness.files_per_part() == {1}
    writer_task_ids = {
        file.name.split("-")[1] for file in harness.output.rglob("*.parquet")
    }
    assert len(writer_task_ids) > 1


def test_stream_rejects_existing_table_without_matching_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "upsert_latest")
    VersionedTable(spark, harness.output).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        harness.run(movie_pages=[page(1, [movie(1)])])


def assert_one_whole_row_per_key(result_df, candidates_df, key_cols):
    assert result_df.dtypes == candidates_df.dtypes
    assert normalize_rows(result_df.select(key_cols)) == normalize_rows(
        candidates_df.select(key_cols).distinct()
    )
    assert set(normalize_rows(result_df)) <= set(normalize_rows(candidates_df))


def curated_candidates(spark, data_dir, lookup_df):
    return curate_records(
        flatten_pages(read_table(spark, str(data_dir), "movie_pages")), lookup_df
    )


def listing_candidates(spark, data_dir):
    listings_df = read_table(spark, str(data_dir), "movie_listings").dropna(subset="id")
    return listings_df.select(
        "pull_id", "id", "listing_id", "fetched_at", "page", "popularity"
    )


def test_each_movie_is_published_once_across_restarts(spark, tmp_path, lookup):
    harness = StreamHarness(spark, tmp_path, "curate_movies")
    for batch in harness.thirds():
        harness.run(**batch)
    assert_one_whole_row_per_key(
        harness.table(), curated_candidates(spark, tmp_path, lookup), ["id"]
    )


def test_movies_are_deduplicated_per_pull_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "drop_repeats")
    for batch in harness.thirds():
        harness.run(**batch)
    deduplicated_df = spark.read.parquet(str(harness.output))
    assert_one_whole_row_per_key(
        deduplicated_df, listing_candidates(spark, tmp_path), ["pull_id", "id"]
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_deduplication_queries_process_data_directory(spark, request, lookup, tables):
    data_dir = str(request.getfixturevalue(tables))
    curated_df = queries.stream_curate_movies(spark, data_dir)
    deduplicated_df = queries.stream_drop_repeats(spark, data_dir)
    assert_one_whole_row_per_key(
        curated_df, curated_candidates(spark, data_dir, lookup), ["id"]
    )
    assert_one_whole_row_per_key(
        deduplicated_df, listing_candidates(spark, data_dir), ["pull_id", "id"]
    )


def test_landing_files_are_ingested_exactly_once_before_archiving(
    spark, tmp_path, stop_at
):
    landing_dir = tmp_path / "raw/movie"
    output_dir = tmp_path / "output"
    archive_dir = tmp_path / "archive"
    # The invalid files are synthetic test data.
    files = {
        "1.json": make_page_body(movie(1), movie(2)),
        "2.json": make_page_body(),
        "3.json": "<html>",
        "4.json": "",
    }
    write_folder(landing_dir, files)

    def run_ingest():
        records_df = ingest.ingest_landing(
            spark,
            landing_dir,
            output_dir,
            tmp_path / "progress",
            archive_dir,
            files_per_batch=2,
        )
        return normalize_rows(records_df.select("file_path", "slot", "id"))

    with stop_at(ingest, "unusable_files", call=2):
        run_ingest()
    assert read_folder(landing_dir).keys() == files.keys()
    with stop_at(ingest, "move_named_files"):
        run_ingest()

    expected = [
        ("raw/movie/1.json", 1, 1),
        ("raw/movie/1.json", 2, 2),
        ("raw/movie/2.json", None, None),
    ]
    assert run_ingest() == run_ingest() == expected

    write_folder(landing_dir, {"5.json": make_page_body(movie(1))})
    os.utime(landing_dir / "5.json", (86_400, 86_400))
    assert run_ingest() == [*expected, ("raw/movie/5.json", 1, 1)]
    assert (read_folder(landing_dir), len(read_folder(archive_dir))) == ({}, 5)
    assert normalize_rows(ingest.read_quarantine(spark, output_dir)) == [
        ("raw/movie/3.json", "not_json", b"<html>"),
        ("raw/movie/4.json", "blank", b""),
    ]


def test_ingest_rejects_existing_output_without_matching_checkpoint(spark, tmp_path):
    landing_dir = write_folder(
        tmp_path / "raw/movie", {"1.json": make_page_body(movie(1))}
    )
    existing_batch_dir = write_folder(
        tmp_path / "output/records/batch=0", {"part-0.parquet": "earlier records"}
    )
    with pytest.raises(FileExistsError):
        ingest.ingest_landing(
            spark,
            landing_dir,
            tmp_path / "output",
            tmp_path / "progress",
            tmp_path / "archive",
        )
    assert read_folder(existing_batch_dir) == {"part-0.parquet": b"earlier records"}
