"""Tests for pulls, backfills and the daily run."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from pagereel.operators.search import Search, discover
from pagereel.plans import daily, ingest
from pagereel.schemas import PUBLISHED, RECORD, TV_FIELD_NAMES
from pagereel.sinks import versioned
from pagereel.sources.csv import read_csv
from pagereel.sources.files import FileListing
from pagereel.storage import Location
from tests.compare import normalize_rows
from tests.rows import movie, read_folder, table, write_folder

RUN_TIME = datetime(2024, 3, 1, 23, 40)


def make_movie_catalog(spark, ids, **fields):
    return table(
        spark, "catalog_movies", [movie(movie_id, **fields) for movie_id in ids]
    )


def make_show_catalog(spark, ids):
    return (
        make_movie_catalog(spark, ids).withColumnsRenamed(TV_FIELD_NAMES).drop("video")
    )


def read_landed_ids(folder) -> dict[str, list[int]]:
    pages = {name: json.loads(body) for name, body in read_folder(folder).items()}
    return {
        name: [record["id"] for record in page["results"]]
        for name, page in pages.items()
    }


def test_pull_writes_strict_json_pages_of_twenty_records(spark, tmp_path):
    ingest.pull(
        spark,
        make_movie_catalog(spark, range(41), title="Ação 😀", popularity=math.nan),
        tmp_path,
        RUN_TIME,
    )

    files = read_folder(tmp_path / "raw/movie")
    assert sorted(files) == [f"20240301_234000_{page}.json" for page in (1, 2, 3)]
    last_page = files["20240301_234000_3.json"]
    assert "Ação 😀".encode() in last_page
    assert list(json.loads(last_page)["results"][0]) == RECORD.names
    assert json.loads(last_page) == {
        "page": 3,
        "results": [movie(40, title="Ação 😀", popularity=None)],
        "total_pages": 3,
        "total_results": 41,
    }


@pytest.mark.parametrize("delay, files", [(-1, 0), (0, 0), (1, 0), (2, 1), (10**9, 1)])
def test_pull_writes_files_only_if_lookback_window_has_movies(
    spark, tmp_path, delay, files
):
    ingest.pull(
        spark,
        make_movie_catalog(spark, [1], release_date="2024-02-28"),
        tmp_path,
        RUN_TIME,
        delay,
    )
    assert len(read_folder(tmp_path / "raw/movie")) == files


def test_search_options_relax_default_filters(spark):
    movies = [
        movie(1),
        movie(2, adult=True),
        movie(3, video=None),
        movie(4, original_language="pt"),
    ]
    catalog = table(spark, "catalog_movies", movies)

    def search_ids(**options):
        return [
            row.id
            for row in discover(catalog, date(2024, 3, 1), Search(**options)).collect()
        ]

    assert search_ids() == [1]
    assert search_ids(include_adult=True) == [1, 2]
    assert search_ids(include_video=True) == [1, 3]
    assert search_ids(language=None) == [1, 4]


def test_restarted_backfill_skips_completed_days_and_retries_incomplete_day(
    spark, tmp_path, stop_at
):
    date_range = date(2024, 3, 1), date(2024, 3, 3)
    with stop_at(ingest, "_write_receipts", call=2):
        ingest.backfill(
            spark,
            make_movie_catalog(spark, range(21)),
            tmp_path,
            *date_range,
            days_per_pass=1,
        )
    first_day_pages = {
        "20240301_234000_1.json": list(range(20)),
        "20240301_234000_2.json": [20],
    }
    assert read_landed_ids(tmp_path / "raw/movie") == first_day_pages

    ingest.backfill(spark, make_movie_catalog(spark, [99]), tmp_path, *date_range)

    assert read_landed_ids(tmp_path / "raw/movie") == first_day_pages | {
        "20240302_234000_1.json": [99]
    }


def test_pull_interrupted_after_commit_lands_staged_pages_on_retry(
    spark, tmp_path, stop_at
):
    with stop_at(ingest, "hand_over"):
        ingest.pull(spark, make_movie_catalog(spark, [1]), tmp_path, RUN_TIME)
    ingest.pull(spark, make_movie_catalog(spark, [2]), tmp_path, RUN_TIME)
    assert read_landed_ids(tmp_path / "raw/movie") == {"20240301_234000_1.json": [1]}


def test_daily_run_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, tmp_path, genres, stop_at
):
    def run(base_dir):
        published = daily.daily_run(
            spark,
            make_movie_catalog(spark, range(25)),
            base_dir,
            RUN_TIME,
            genres=genres,
        )
        exported = read_csv(spark, daily.latest_export(base_dir), PUBLISHED)
        return (
            normalize_rows(published),
            normalize_rows(exported),
            read_folder(base_dir / "data"),
            read_folder(base_dir / "raw/movie"),
        )

    published, exported, container_files, landing_files = baseline = run(
        tmp_path / "unbroken"
    )
    assert (len(published), len(container_files), landing_files) == (25, 2, {})
    assert exported == published

    for stage in ("hand_over", "triage_files", "merge_increment", "export_csv_folder"):
        with stop_at(daily, stage):
            run(tmp_path / "stopped")
    assert run(tmp_path / "stopped") == baseline


def test_daily_run_scans_catalog_once_without_listing_page_directories(
    spark, tmp_path, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    listed_paths = []
    original_names = Location.names

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    catalog = make_movie_catalog(spark, range(45))
    monkeypatch.delattr(FileListing, "__init__")
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    published = daily.daily_run(
        spark, catalog.mapInArrow(count_rows, catalog.schema), tmp_path, RUN_TIME
    )

    assert published.count() == rows_scanned.value == 45
    assert all("/published/" in folder for folder in listed_paths)


def test_daily_run_writes_to_remote_container(spark, tmp_path, remote_store):
    for _ in range(2):
        published = daily.daily_run(
            spark,
            make_movie_catalog(spark, [1]),
            tmp_path,
            RUN_TIME,
            container="remote://store/box",
        )
        assert normalize_rows(published.select("id")) == [(1,)]
    assert read_landed_ids(remote_store / "box") == {"20240301_234000_1.json": [1]}


def test_late_daily_run_writes_only_changes_and_preserves_newer_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEYS_PER_RANGE", 1)

    def run(ids, title, minutes):
        run_time = RUN_TIME + timedelta(minutes=minutes)
        return daily.daily_run(
            spark, make_movie_catalog(spark, ids, title=title), tmp_path, run_time
        )

    run([1, 2, 3], "first", minutes=0)
    run([3, 4], "newest", minutes=10)
    published = run([2, 3], "late", minutes=5)

    assert normalize_rows(published.select("id", "title")) == [
        (1, "first"),
        (2, "late"),
        (3, "newest"),
        (4, "newest"),
    ]
    (latest_version_dir,) = tmp_path.glob("published/movie/v2-*")
    assert normalize_rows(spark.read.parquet(str(latest_version_dir)).select("id")) == [
        (2,)
    ]


def test_local_only_run_stops_after_landing(spark, tmp_path):
    assert (
        daily.daily_run(
            spark, make_movie_catalog(spark, [1]), tmp_path, RUN_TIME, local_only=True
        )
        is None
    )
    assert read_landed_ids(tmp_path / "raw/movie") == {"20240301_234000_1.json": [1]}
    assert not (tmp_path / "data").exists()


def test_shows_are_pulled_by_air_date_and_published_separately(spark, tmp_path):
    published = daily.daily_run(
        spark,
        make_show_catalog(spark, [1]),
        tmp_path,
        RUN_TIME,
        kind="tv",
        container="shows",
    )
    shows = published.select("id", "title", "release_date", "fetched_at")
    assert normalize_rows(shows) == [(1, "Filme 1", "2024-03-01", RUN_TIME)]
    assert (
        b'"first_air_date"' in read_folder(tmp_path / "shows")["20240301_234000_1.json"]
    )
    assert not (tmp_path / "published/movie").exists()


def test_daily_run_raises_on_file_name_collision(spark, tmp_path):
    write_folder(tmp_path / "data", {"20240301_234000_1.json": "{}"})
    with pytest.raises(FileExistsError, match="20240301_234000_1.json"):
        daily.daily_run(spark, make_movie_catalog(spark, [1]), tmp_path, RUN_TIME)


def test_tv_run_rejects_pages_from_movie_run(spark, tmp_path):
    daily.daily_run(spark, make_movie_catalog(spark, [1]), tmp_path, RUN_TIME)
    with pytest.raises(FileExistsError, match="container per kind"):
        daily.daily_run(
            spark, make_show_catalog(spark, []), tmp_path, RUN_TIME, kind="tv"
        )
