"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if type(value) is float else value)
        for value in row
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. Doubles use a tolerance because summation order can vary."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or (
            len(row) == len(other) and all(map(_values_match, row, other))
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert sorted(expected.columns) == sorted(actual.columns)
        column_indices = [expected.columns.index(name) for name in actual.columns]
        assert_rows_equal(
            actual, ([row[i] for i in column_indices] for row in expected.fetchall())
        )
