"""Shared test helpers for small tables, DuckDB views and approximate row comparison."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

NAN, INF = math.nan, math.inf

_DUCKDB_TO_SPARK_TYPE = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(entry) for entry in value])
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 9))
    return (1, value)


def same(actual, expected) -> bool:
    """Compare values recursively, treating NaNs as equal and tolerating float rounding error."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair of finite scores."""
    valid_samples = [
        (y, s) for y, s in zip(labels, scores) if s is not None and math.isfinite(s)
    ]
    positives = [score for label, score in valid_samples if label == 1]
    negatives = [score for label, score in valid_samples if label == 0]
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
