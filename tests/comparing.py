"""Assertion helpers that ignore row order and tolerate floating-point error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillworth.queries.inputs import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_row_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of `sql` on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, result.fetchall())
