"""Tests for the curation job, from landing files to table and CSV output, using manually verified data."""

import csv

import pytest

from pagereel.plans.curate import (
    curate_landing,
    curate_to_csv,
    curate_to_table,
    import_csv,
)
from pagereel.reports import views
from pagereel.sinks.named import create_database
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import Location
from tests.compare import normalize_rows
from tests.rows import movie, make_page_body, table, write_folder


@pytest.fixture
def landed(tmp_path):
    indented_body = make_page_body(
        movie(1, genre_ids=[3, 99, 1, None, 1], poster_path="", overview=None),
        movie(2, title="from page 2"),
        movie(3, genre_ids=None),
        indent=4,
    )
    latest_record = movie(2, genre_ids=[], vote_average=0, title='a "b",\nc')
    files = {
        "20240301_100000_2.json": indented_body,
        "20240229_100000_99.json": indented_body,
        "20240301_100000_10.json": make_page_body(movie(2), latest_record, page=0),
        "20240301_110000_1.json": make_page_body(),
        # Simulate a file truncated in transit.
        "20240301_120000_1.json": make_page_body(movie(4))[:-9],
    }
    return write_folder(tmp_path / "raw/movie", files)


def test_curation_keeps_and_cleans_latest_record_per_movie(spark, landed, genres):
    curated_df = curate_landing(spark, landed, "img", genres)
    assert normalize_rows(
        curated_df.select(
            "id",
            "genre",
            "genre_ids",
            "poster_path",
            "backdrop_path",
            "overview",
            "title",
        )
    ) == [
        (
            1,
            "Space Opera, Farce, Farce",
            "3, 99, 1, 1",
            "img",
            "empty",
            None,
            "Filme 1",
        ),
        (2, "empty", "empty", "img/2.jpg", "empty", "empty", 'a "b",\nc'),
        (3, "empty", "empty", "img/3.jpg", "empty", "empty", "Filme 3"),
        (None, "empty", "empty", "empty", "empty", None, None),
    ]
    assert views.genre_rollup(
        spark, views.register_temp_view(curated_df)
    ).collect() == [(None, 4), ("empty", 3)]


def test_uses_default_genres_without_lookup(spark, tmp_path):
    landing_dir = write_folder(
        tmp_path,
        {
            "20240301_100000_1.json": make_page_body(
                movie(1, genre_ids=[18, 878, 10749])
            )
        },
    )
    assert (
        curate_landing(spark, landing_dir).first().genre
        == "Drama, Science Fiction, Romance"
    )


def test_deduplication_prefers_timestamped_files_then_last_file_name(spark, tmp_path):
    files = {
        "a.json": make_page_body(movie(1, title="a"), movie(2, title="a")),
        "b.json": make_page_body(movie(2, title="b"), movie(1, title="b")),
        "20000101_000000_1.json": make_page_body(movie(1, title="stamped")),
    }
    curated_df = curate_landing(spark, write_folder(tmp_path, files))
    assert normalize_rows(curated_df.select("id", "title")) == [
        (1, "stamped"),
        (2, "b"),
    ]


def test_overwriting_existing_table_requires_replace_flag(
    spark, landed, genres, tmp_path
):
    table_name = (
        f"{create_database(spark, Location(tmp_path).new_folder('curated'))}.movies"
    )
    curate_to_table(spark, landed, table_name, genres=genres)
    write_folder(landed, {"20240302_100000_1.json": make_page_body(movie(5))})

    with pytest.raises(FileExistsError):
        curate_to_table(spark, landed, table_name, genres=genres)
    assert spark.table(table_name).count() == 4
    assert (
        curate_to_table(spark, landed, table_name, genres=genres, replace=True).count()
        == 5
    )


def test_interrupted_replace_preserves_existing_table(
    spark, landed, genres, tmp_path, stop_at
):
    table_name = f"{create_database(spark, Location(tmp_path / 'with space').new_folder('curated'))}.movies"
    original_rows = normalize_rows(
        curate_to_table(spark, landed, table_name, genres=genres)
    )
    with stop_at(VersionedTable, "_commit"):
        curate_to_table(spark, landed, table_name, "other prefix", genres, replace=True)
    assert normalize_rows(spark.table(table_name)) == original_rows != []


def test_replace_does_not_drop_and_recreate_table(
    spark, landed, genres, tmp_path, monkeypatch
):
    table_name = f"{create_database(spark, Location(tmp_path / 'with space').new_folder('curated'))}.movies"
    curate_to_table(spark, landed, table_name, "old", genres).collect()
    monkeypatch.delattr(type(spark.catalog), "createTable")
    replaced_df = curate_to_table(
        spark, landed, table_name, "new", genres, replace=True
    )
    assert replaced_df.filter("id = 1").first().poster_path == "new"


def test_table_existence_is_checked_in_spark_catalog(spark, landed, genres, tmp_path):
    table_name = (
        f"{create_database(spark, Location(tmp_path).new_folder('curated'))}.movies"
    )
    curate_to_table(spark, landed, table_name, genres=genres)
    spark.sql(f"DROP TABLE {table_name}")
    assert curate_to_table(spark, landed, table_name, genres=genres).count() == 4


def test_quarantine_is_written_next_to_output_by_default(
    spark, landed, genres, tmp_path
):
    curate_to_csv(spark, landed, tmp_path / "movies.csv", genres=genres)
    database = create_database(spark, Location(tmp_path).new_folder("db"))
    curate_to_table(spark, landed, f"{database}.movies", genres=genres)
    for intake_pattern in ("movies.csv.intake", "db-*/movies.versions.intake"):
        (quarantine_dir,) = tmp_path.glob(
            f"{intake_pattern}/*/files/outcome=quarantined"
        )
        assert (
            spark.read.parquet(str(quarantine_dir)).first().file_path
            == "raw/movie/20240301_120000_1.json"
        )


def test_export_overwrites_previous_output_with_single_standard_csv(
    spark, landed, genres, tmp_path
):
    export_dir = write_folder(
        tmp_path / "exports", {"movies.csv": "earlier export\n" * 999}
    )
    exported_df = curate_to_csv(
        spark,
        landed,
        export_dir / "movies.csv",
        genres=genres,
        intake=tmp_path / "intake",
    )

    assert [file.name for file in export_dir.iterdir()] == ["movies.csv"]
    with open(export_dir / "movies.csv", newline="", encoding="utf-8") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert list(rows[0]) == exported_df.columns
    assert {row["id"]: row["title"] for row in rows} == {
        "": "",
        "1": "Filme 1",
        "2": 'a "b",\nc',
        "3": "Filme 3",
    }

    typed_df = import_csv(
        spark, export_dir / "movies.csv", tmp_path / "typed", published=False
    )
    assert normalize_rows(
        typed_df.filter("id = 1").select("genre_ids", "backdrop_path")
    ) == [((3, 99, 1, 1), None)]


@pytest.mark.parametrize(
    "title", ["it's", "' OR '1' = '1", "%", "${spark.app.name}", "\\"]
)
def test_title_lookup_treats_input_as_literal(spark, title):
    published_df = table(
        spark,
        "published_movies",
        [{"id": 1, "original_title": title}, {"id": 2, "original_title": "x"}],
    )
    assert [
        row.id
        for row in views.movies_with_title(
            spark, views.register_temp_view(published_df), title
        ).collect()
    ] == [1]
