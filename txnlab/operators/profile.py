"""Column profiling and rules for pruning uninformative columns.

In all value comparisons, null and NaN are two distinct values, -0.0 equals 0.0 and strings must
match exactly. NaN and empty strings are never counted as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txnlab.functions.numeric import safe_divide
from txnlab.functions.sql_text import is_finite_sql, is_infinite_sql
from txnlab.operators.cells import (
    IS_NULL_VALUE,
    VALUE_PLACEHOLDER,
    column_stats,
    fill_missing_column_stats,
    find_heavy_hitters,
    value_counts,
)
from txnlab.operators.tables import drop_columns, float_columns
from txnlab.runtime import literal_table, map_concurrently

# A column is uninformative when strictly more than this fraction of its rows have the same value.
MAX_SHARE = 0.9

_PROFILE_AGGREGATES = {
    "n_rows": "sum(n)",
    "n_null": f"sum(if({IS_NULL_VALUE}, n, 0))",
    "n_distinct": "count(*)",
    "top_count": "max(n)",
    "n_nan": "sum(if(isnan(double_value), n, 0))",
    "n_nonfinite": f"sum(if(NOT {is_finite_sql('double_value')}, n, 0))",
    "n_chars": "sum(n * length(text_value))",
}


def profile_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the ``value_counts`` of ``columns`` into their ``profile``."""
    aggregates = [expr(f"{sql} AS {name}") for name, sql in _PROFILE_AGGREGATES.items()]
    stats = counts.groupBy("column_name").agg(*aggregates)
    return fill_missing_column_stats(stats, columns, zero=list(_PROFILE_AGGREGATES))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact statistics for each of ``columns``, or for all columns by default.

    Returns ``n_rows``, ``n_null``, ``n_distinct`` (including null), ``top_count`` (rows with the
    most frequent value), ``n_nan``, ``n_nonfinite`` and ``n_chars`` (total string length in code
    points). All are 0 for an empty table.
    """
    columns = df.columns if columns is None else columns
    return profile_from_counts(value_counts(df, columns), columns)


def null_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``null_share`` per column without shuffling values."""
    aggregates = {
        "n_rows": "count(*)",
        "n_null": f"count_if({VALUE_PLACEHOLDER} IS NULL)",
    }
    stats = fill_missing_column_stats(
        column_stats(df, df.columns, aggregates), df.columns, zero=list(aggregates)
    )
    return stats.withColumn("null_share", safe_divide("n_null", "n_rows"))


def find_constant_columns(df: DataFrame) -> DataFrame:
    """Return the columns with at most one distinct value, with an ``all_null`` flag.

    Null counts, minimums and maximums are computed in one pass. Values are compared by 64-bit
    hash, because min and max on strings would force a sort-based aggregation over all values.
    """
    aggregates = {
        "n_filled": f"count({VALUE_PLACEHOLDER})",
        "n_null": f"count_if({VALUE_PLACEHOLDER} IS NULL)",
        "is_level": f"min(xxhash64({VALUE_PLACEHOLDER})) = max(xxhash64({VALUE_PLACEHOLDER}))",
    }
    stats = fill_missing_column_stats(
        column_stats(df, df.columns, aggregates), df.columns, ["n_filled"]
    )
    constant = stats.filter("n_filled = 0 OR (n_null = 0 AND is_level)")
    return constant.selectExpr("column_name", "n_filled = 0 AS all_null")


def find_sparse_columns(df: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Return the columns whose null fraction exceeds ``max_share``."""
    sparse = null_counts(df).filter(col("null_share") > max_share)
    return sparse.select("column_name", "n_null", "null_share")


def find_near_constant_columns(
    df: DataFrame, max_share: float = MAX_SHARE
) -> DataFrame:
    """Return the columns whose most frequent value covers more than ``max_share`` of the rows."""
    heavy_hitters = find_heavy_hitters(df, df.columns, max_share)
    return heavy_hitters.groupBy("column_name").agg(
        expr("max(n) AS top_count"),
        expr("max(share) AS top_share"),
        expr(f"max(if({IS_NULL_VALUE}, n, 0)) = max(n) AS top_is_null"),
    )


def infinity_report(df: DataFrame) -> DataFrame:
    """Report the effect of ``replace_infinities_with_null`` on each floating-point column.

    ``n_replaced`` counts the infinities; ``n_null``, ``n_nan`` and ``n_finite`` describe the
    column after replacement.
    """
    aggregates = {
        "n_replaced": f"count_if({is_infinite_sql(VALUE_PLACEHOLDER)})",
        "n_null": f"count_if({VALUE_PLACEHOLDER} IS NULL OR {is_infinite_sql(VALUE_PLACEHOLDER)})",
        "n_nan": f"count_if(isnan({VALUE_PLACEHOLDER}))",
        "n_finite": f"count_if({is_finite_sql(VALUE_PLACEHOLDER)})",
    }
    columns = float_columns(df)
    return fill_missing_column_stats(
        column_stats(df, columns, aggregates), columns, zero=list(aggregates)
    )


@dataclass(frozen=True)
class PruningResult:
    """The result of ``prune_columns``."""

    tables: Mapping[str, DataFrame]
    dropped: Sequence[str]
    decisions: DataFrame


def prune_columns(
    tables: Mapping[str, DataFrame],
    protected: Sequence[str],
    max_share: float = MAX_SHARE,
    column_groups: Mapping[str, Sequence[DataFrame]] | None = None,
) -> PruningResult:
    """Drop unprotected columns from all tables if they are sparse or near-constant in any table.

    ``decisions`` records the reasons in ``column_name``, ``sparse_<table>``, ``dominated_<table>``
    and ``dropped``. The output schemas depend on the data, so the tables are scanned eagerly and
    the flagged column names are collected. ``column_groups`` optionally provides each table's
    columns as DataFrames that are cheaper to scan.
    """
    spark = next(iter(tables.values())).sparkSession

    def collect_heavy_hitters(group: DataFrame) -> list:
        heavy_hitters = find_heavy_hitters(group, group.columns, max_share)
        return heavy_hitters.selectExpr("column_name", IS_NULL_VALUE).collect()

    def collect_table_heavy_hitters(name: str) -> list:
        groups = (
            [group for group in column_groups[name] if group.columns]
            if column_groups
            else [tables[name]]
        )
        return sum(map_concurrently(spark, collect_heavy_hitters, groups).values(), [])

    heavy_hitters = map_concurrently(
        spark, collect_table_heavy_hitters, tables
    ).values()
    sparse = [{column for column, is_null in rows if is_null} for rows in heavy_hitters]
    # Null counts as a value, so every sparse column is also near-constant.
    near_constant = [{column for column, _ in rows} for rows in heavy_hitters]
    dropped = sorted(set().union(*near_constant) - set(protected))
    columns = dict.fromkeys(column for df in tables.values() for column in df.columns)
    flags = [
        f"{reason}_{name}" for reason in ("sparse", "dominated") for name in tables
    ]
    decisions = literal_table(
        spark,
        [
            (name, *(name in flagged for flagged in (*sparse, *near_constant, dropped)))
            for name in columns
        ],
        ", ".join(
            ["column_name string", *(f"{flag} boolean" for flag in (*flags, "dropped"))]
        ),
    )
    pruned = {
        name: drop_columns(df, [column for column in df.columns if column in dropped])
        for name, df in tables.items()
    }
    return PruningResult(pruned, dropped, decisions)
