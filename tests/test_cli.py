"""End-to-end tests that invoke the CLI as a scheduler would."""

import csv
from datetime import date

import pytest

from pagereel.cli import main
from pagereel.plans import ingest
from pagereel.sinks.named import create_database
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import Location
from tests.compare import normalize_rows
from tests.odd_tables import write_tables
from tests.rows import (
    GENRES,
    START,
    at,
    make_listing,
    movie,
    make_page_body,
    read_folder,
    write_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing a small catalog."""
    movies = [
        movie(1),
        movie(2, release_date="2024-02-20", popularity=9),
        movie(3, adult=True),
    ]
    tables = {
        "catalog_movies": movies,
        "genres": GENRES,
        "movie_listings": [
            make_listing(1, 1),
            make_listing(2, 1, at(days=1), title=""),
            make_listing(3, 3),
        ],
        "published_movies": [
            movie(
                2,
                genre_ids="2",
                genre="Caper",
                release_date="2023-01-01",
                fetched_at=START,
            )
        ],
    }
    write_tables(tmp_path, tables, parts=1)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_output_rows(spark, output_dir, *columns):
    return normalize_rows(spark.read.parquet(str(output_dir)).select(*columns))


def test_pull_upload_curate_and_export_step_by_step(spark, run, tmp_path):
    table_name = (
        f"{create_database(spark, Location(tmp_path).new_folder('cli'))}.movies"
    )
    run("pull ~/catalog_movies.parquet ~ --run-time 2024-03-01T06:00 --delay 10")
    run("copy ~/raw/movie --new-container ~/backup")
    run("upload ~/raw/movie --container ~/data")
    run(f"curate ~/data {table_name} --genres ~/genres.parquet --intake ~/intake")
    run("export ~/data ~/movies.csv --image-prefix img")

    assert read_folder(tmp_path / "raw/movie") == {}
    assert read_folder(tmp_path / "backup") == read_folder(tmp_path / "data")
    assert sorted(spark.table(table_name).select("id", "genre").collect()) == [
        (1, "Farce"),
        (2, "Farce"),
    ]
    with open(tmp_path / "movies.csv", newline="") as csv_file:
        assert sorted(row["poster_path"] for row in csv.DictReader(csv_file)) == [
            "img/1.jpg",
            "img/2.jpg",
        ]


def test_backfill_and_ingest(spark, run, tmp_path):
    run("backfill ~/catalog_movies.parquet ~ 2024-02-29 2024-03-02")
    run("ingest ~/raw/movie ~/output ~/progress ~/archive")
    assert sorted(read_folder(tmp_path / "archive")) == [
        "20240301_234000_1.json",
        "20240302_234000_1.json",
    ]
    assert spark.read.parquet(str(tmp_path / "output/records")).count() == 2


def test_rerun_completes_local_only_daily_run(run, tmp_path):
    run("daily ~/catalog_movies.parquet ~ --run-time 2024-03-01T06:00 --local-only")
    assert not (tmp_path / "exports").exists()
    run("daily ~/catalog_movies.parquet ~ --run-time 2024-03-01T06:00 --container box")
    assert list(read_folder(tmp_path / "box")) == ["20240301_060000_1.json"]
    assert (tmp_path / "exports/movie/LATEST").read_text() == "v0"
    assert [
        part.read_text().count("\n") for part in tmp_path.glob("exports/movie/v0/*.csv")
    ] == [2]


def test_discover_saves_result(spark, run, tmp_path):
    run(
        "discover ~/catalog_movies.parquet --as-of 2024-03-02 --include-adult --save ~/found"
    )
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "found")).collect()
    ) == [1, 3]


def test_queries_are_listed_and_run_by_name(run, capsys):
    run("queries")
    assert "top_movies_per_genre" in capsys.readouterr().out
    run("query top_movies_per_genre ~")
    assert "Filme 2" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query no_such_query ~")


def test_query_parses_string_parameters(spark, run, tmp_path):
    run(
        "query discover_movies ~ --set as_of 2024-02-25 --set delay_days 5 --save ~/found"
    )
    assert read_output_rows(spark, tmp_path / "found", "id") == [(2,)]
    with pytest.raises(ValueError, match="colour"):
        run("query discover_movies ~ --set colour red")


def test_adopt_merge_purge_relabel_and_share_published_table(
    spark, run, tmp_path, capsys
):
    database = create_database(spark, Location(tmp_path).new_folder("cli"))
    run("adopt ~/published_movies.parquet ~/published")
    run("merge ~/movie_listings.parquet ~/published ~/aside --genres ~/genres.parquet")
    run("purge ~/catalog_movies.parquet ~/published ~/purged")
    run("relabel ~/published --genres ~/genres.parquet")
    run(f"share ~/published {database} ~/external")
    run("by-month ~/published ~/months")
    run("refresh ~/catalog_movies.parquet ~/months 2024-02-01 2024-02-28")
    views = [
        "--view",
        "kept",
        f"{tmp_path}/published",
        "--view",
        "purged",
        f"{tmp_path}/purged",
    ]
    main(
        [
            "sql",
            "SELECT id, genre FROM kept UNION SELECT id, reason FROM purged",
            *views,
            "--save",
            f"{tmp_path}/all",
        ]
    )

    assert read_output_rows(spark, tmp_path / "all", "id", "genre") == [
        (1, "Farce"),
        (2, "Heist"),
        (3, "adult"),
    ]
    assert read_output_rows(spark, tmp_path / "external", "id") == [(1,), (2,)]
    assert read_output_rows(spark, tmp_path / "months", "id", "release_month") == [
        (1, "2024-03"),
        (2, "2024-02"),
    ]

    capsys.readouterr()
    run("obsolete ~/published")
    assert capsys.readouterr().out.split() == [
        folder.as_uri() for folder in sorted(tmp_path.glob("published/v[01]-*"))
    ]


def test_triage_compact_unify_and_round_trip_landing_files(
    spark, run, tmp_path, capsys
):
    write_folder(
        tmp_path / "raw/movie",
        {
            "20240301_100000_1.json": make_page_body(movie(1)),
            "20240301_100000_2.json": "",
        },
    )
    run("triage ~/raw/movie ~/intake")
    run("compact ~/raw/movie ~/pages --day 2024-03-01")
    run("unify ~ ~/titles")
    run("export ~/raw/movie ~/movies.csv")
    run("import ~/movies.csv ~/typed")

    assert "blank" in capsys.readouterr().out
    assert read_output_rows(spark, tmp_path / "pages", "fetch_day", "results.id") == [
        (date(2024, 3, 1), (1,))
    ]
    assert read_output_rows(spark, tmp_path / "titles", "kind", "id") == [("movie", 1)]
    assert read_output_rows(spark, tmp_path / "typed", "release_date", "genre_ids") == [
        (date(2024, 3, 1), (1,))
    ]


def test_derives_tables_from_listings_and_catalog(spark, run, tmp_path):
    run("validate ~/movie_listings.parquet ~/checked --genres ~/genres.parquet")
    run("history ~/movie_listings.parquet ~/history")
    run("stream listing_spells ~ ~/spells ~/progress")
    run("paginate ~/catalog_movies.parquet ~/pages")

    assert read_output_rows(
        spark, tmp_path / "checked/outcome=quarantined", "listing_id", "faults"
    ) == [(2, ("no_title",))]
    assert read_output_rows(spark, tmp_path / "history", "id", "version") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    assert normalize_rows(
        VersionedTable(spark, tmp_path / "spells").read().select("id", "deliveries")
    ) == [(1, 2), (3, 1)]
    assert spark.read.json(str(tmp_path / "pages")).select("results.id").first()[0] == [
        2,
        1,
        3,
    ]


def test_pull_uses_http_service_for_url_source(run, tmp_path, monkeypatch):
    captured_services = []
    monkeypatch.setattr(
        ingest, "pull", lambda spark, service, *_: captured_services.append(service)
    )
    # Dummy token used only by this test.
    (tmp_path / "token").write_text("made-up\n")
    run("pull https://catalogue.invalid/list ~ --token-file ~/token --connections 2")
    (service,) = captured_services
    assert (service.url, service.token, service.connections) == (
        "https://catalogue.invalid/list",
        "made-up",
        2,
    )


def test_invalid_input_exits_with_one_line_error(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("upload ~/nowhere --container ~/data")
    assert capsys.readouterr().err.startswith("pagereel upload: There is no folder")
