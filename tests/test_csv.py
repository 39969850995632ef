"""Round-trip tests for single-file and folder CSV exports."""

import csv
import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType

from pagereel.sinks import csv as csv_sink
from pagereel.sinks.csv import export_csv_file, export_csv_folder
from pagereel.sources.csv import read_csv
from pagereel.sources.files import map_files
from tests.compare import normalize_rows

SCHEMA = "first string, id bigint, score double, seen timestamp_ntz, last string"
SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "a",
    "😀",
    "\ufeff",
    "\u2028",
    "\0",
]
TEXTS = [
    None,
    "",
    *(
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ),
]
SCORES = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, 7.0]
ROWS = [
    (
        text,
        row_id,
        SCORES[row_id % len(SCORES)],
        datetime(2024, 3, 10, 2, 30, 0, row_id),
        text,
    )
    for row_id, text in enumerate([*TEXTS, 'long "line"\n' * 30_000])
]
EXPECTED_ROUND_TRIP_ROWS = normalize_rows(
    [(first or None, *middle, last or None) for first, *middle, last in ROWS]
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def exported(rows, tmp_path_factory):
    csv_path = tmp_path_factory.mktemp("export") / "all.csv"
    export_csv_file(rows, csv_path)
    return csv_path


def test_single_file_export_round_trips(spark, rows, exported):
    assert (
        normalize_rows(read_csv(spark, exported, rows.schema))
        == EXPECTED_ROUND_TRIP_ROWS
    )


def test_single_file_export_writes_once(rows, tmp_path, monkeypatch):
    write_count = rows.sparkSession.sparkContext.accumulator(0)

    def map_files_and_count(files, action, schema):
        return map_files(files, lambda *row: write_count.add(1) or action(*row), schema)

    monkeypatch.setattr(csv_sink, "map_files", map_files_and_count)
    export_csv_file(rows, tmp_path / "all.csv")
    assert write_count.value == 1


def test_export_is_readable_by_standard_csv_parser(exported):
    csv.field_size_limit(10**6)
    with open(exported, newline="", encoding="utf-8") as file:
        assert {int(row["id"]): row["last"] for row in csv.DictReader(file)} == {
            row[1]: row[4] or "" for row in ROWS
        }


def test_folder_export_round_trips(spark, rows, tmp_path):
    export_csv_folder(rows, tmp_path / "export")
    assert (
        normalize_rows(read_csv(spark, tmp_path / "export", rows.schema))
        == EXPECTED_ROUND_TRIP_ROWS
    )


def test_remote_export_matches_local_export(rows, exported, remote_store):
    export_csv_file(rows, "remote://store/all.csv")
    assert (remote_store / "all.csv").read_bytes() == exported.read_bytes()


@pytest.mark.parametrize("repeats", [1, 5_000])
def test_external_csv_parses_consistently_across_file_sizes(spark, tmp_path, repeats):
    records = f'1,"\n"\n2,""""\n3,12" single\n4,{"x" * 1000}\n' * repeats
    (tmp_path / "foreign.csv").write_text(
        f'\ufeff"a","b"\n{records}5,no final break', encoding="utf-8"
    )
    counts_df = (
        read_csv(spark, tmp_path / "foreign.csv", StructType.fromDDL("a int, b string"))
        .groupBy("a", "b")
        .count()
    )
    repeated_rows = [
        (row_id, text, repeats)
        for row_id, text in enumerate(["\n", '"', '12" single', "x" * 1000], 1)
    ]
    assert normalize_rows(counts_df) == [*repeated_rows, (5, "no final break", 1)]


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_schema_mismatch_fails_job(spark, tmp_path, text):
    (tmp_path / "wrong.csv").write_text(text)
    with pytest.raises(Exception, match="header|MALFORMED"):
        read_csv(
            spark, tmp_path / "wrong.csv", StructType.fromDDL("a int, b int")
        ).collect()
