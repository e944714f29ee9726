"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from chartlake import schemas

Rows = DataFrame | Iterable[tuple]

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for name in schemas.INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        result = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected_rows)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs are equal as multisets of rows, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_rows(rows: Rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
