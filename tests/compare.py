"""Helpers for comparing Spark results against DuckDB results on the same tables."""

import math
import os
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from placelex.definitions import definition, expand_sql_template

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def supplied(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_query(sql: str, tables_dir: str) -> list[tuple]:
    """Expand ``{{name}}`` placeholders to SQL definitions and return the rows from DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(expand_sql_template(sql)).fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql_definition(
    actual: DataFrame, name: str, tables_dir: str
) -> None:
    """Assert that ``actual`` has the same schema and rows as the SQL definition ``name``."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(definition(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types)), actual.dtypes
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on ``df`` it shows the final adaptive plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
