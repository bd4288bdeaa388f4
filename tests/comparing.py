"""Helpers for collecting DataFrames as Python rows and comparing them with SQL results."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.building import TABLES


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(df)),
        key=_sort_key,
    )


def explain_plans(*dfs: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        for df in dfs:
            df.explain()
    return output.getvalue()


def sql_rows(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [
            dict(zip(columns, map(_normalize_value, row))) for row in result.fetchall()
        ]


def _sort_key(values: tuple) -> list:
    floats_last = sorted(values, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, including duplicates, ignoring row and column order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(
        expected[0]
    ), f"{columns} instead of {list(expected[0])}"
    left, right = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}:\n{actual_row} instead of\n{expected_row}"
