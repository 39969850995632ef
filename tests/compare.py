"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pagereel.statements import statement

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: Path) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, loading each referenced table from a Parquet file or directory in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        if path.stem in sql:
            connection.sql(
                f"CREATE TABLE {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql)


def _spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_spark_type(sql_type[:-2])}>"
    return _SQL_TYPES.get(sql_type, sql_type.lower())


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value + 0.0:.11g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def normalize_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to sorted tuples, with floats rounded and NaNs comparing equal."""
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: Path
) -> None:
    expected = run_sql(statement(query_name), data_dir)
    assert actual.dtypes == [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert normalize_rows(actual) == normalize_rows(expected.fetchall())
