"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame


def _normalize_value(value):
    """Recursively convert structs to tuples and timezone-aware datetimes to naive UTC."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return (list if isinstance(value, list) else tuple)(
            map(_normalize_value, value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> str:
    if isinstance(value, list | tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return (
        f"{round(value, 5) + 0.0:.5f}"
        if isinstance(value, int | float)
        else repr(value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, optionally selecting only the given columns."""
    return [
        _normalize_value(row)
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def collect_values(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column in row order."""
    return [value for (value,) in collect_rows(df.select(column))]


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_normalize_value, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    diffs = [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, first differing in {diffs[:1]}"
    assert not diffs, f"{len(diffs)} rows differ, such as {diffs[:2]}"


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())
