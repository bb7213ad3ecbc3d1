"""Helpers for comparing result sets regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query on the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = conn.sql(query)
        types = [str(name).lower() for name in result.types]
        expected = [
            (name, DUCKDB_TYPES.get(t, t)) for name, t in zip(result.columns, types)
        ]
        assert actual.dtypes == expected, f"{actual.dtypes} instead of {expected}"
        assert_same_rows(actual, result.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
