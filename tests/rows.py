"""Helpers for building small test tables. All movies in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pagereel.schemas import TABLES

GENRES = [
    {"id_cat": 1, "category": "Farce"},
    {"id_cat": 2, "category": "Heist"},
    {"id_cat": 3, "category": "Space Opera"},
    {"id_cat": 40, "category": "Quest"},
    {"id_cat": 5_000_000_000, "category": "Unused"},
]
START = datetime(2024, 3, 1)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def movie(movie_id: int | None, **fields) -> dict:
    """Build a valid movie record, with ``fields`` overriding the defaults."""
    defaults = {
        "adult": False,
        "backdrop_path": None,
        "genre_ids": [1],
        "id": movie_id,
        "original_language": "en",
        "original_title": f"Film {movie_id}",
        "overview": "",
        "popularity": 1.5,
        "poster_path": f"/{movie_id}.jpg",
        "release_date": "2024-03-01",
        "title": f"Filme {movie_id}",
        "video": False,
        "vote_average": 7.0,
        "vote_count": 10,
    }
    return defaults | fields


def make_listing(
    listing_id: int, movie_id: int | None, fetched_at: datetime = START, **fields
) -> dict:
    metadata = {
        "listing_id": listing_id,
        "pull_id": 1,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "page": 1,
    }
    return metadata | movie(movie_id) | fields


def page(
    file_id: int, results: list | None, fetched_at: datetime = START, **fields
) -> dict:
    metadata = {
        "file_id": file_id,
        "pull_id": 1,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    }
    return (
        metadata
        | {"page": 1, "results": results, "total_pages": 1, "total_results": 1}
        | fields
    )


def make_page_body(*records: dict | None, indent: int | None = None, **fields) -> str:
    document = {
        "page": 1,
        "results": records,
        "total_pages": 1,
        "total_results": len(records),
    } | fields
    return json.dumps(document, indent=indent)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_folder(folder: Path, files: dict[str, str | bytes]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (folder / name).write_bytes(body.encode() if isinstance(body, str) else body)
    return folder


def read_folder(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.iterdir() if file.is_file()}
