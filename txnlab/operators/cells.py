"""Apply the same aggregation to many columns in a single query.

All columns are unpivoted together and partially aggregated map-side. Values keep their type, the
input is computed once, only partial aggregates are shuffled, and the number of jobs does not
depend on the number of columns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import DataType, FractionalType, IntegralType

from txnlab.functions.sql_text import array_literal, is_finite_sql, quoted
from txnlab.operators.tables import require_columns
from txnlab.runtime import literal_table

# Placeholder for the current column in ``column_stats`` aggregate expressions.
VALUE_PLACEHOLDER = "<value>"
# Placeholder for the current column's entry in ``pivots``.
PIVOT_PLACEHOLDER = "<pivot>"

# Each counted value is stored in the column matching its type; for null, all three are null.
VALUE_COLUMN_BY_TYPE = {
    "bigint": "long_value",
    "double": "double_value",
    "string": "text_value",
}
VALUE_COLUMNS = tuple(VALUE_COLUMN_BY_TYPE.values())
IS_NULL_VALUE = "(long_value IS NULL AND double_value IS NULL AND text_value IS NULL)"
IS_USABLE_VALUE = (
    f"(NOT {IS_NULL_VALUE} AND coalesce({is_finite_sql('double_value')}, true))"
)

# With 128 groups or more in a task, Spark sorts all input rows before it updates a sketch.
_MAX_GROUPS = 36
_HASH_BUCKETS = 256
_PIVOT_SAMPLE_ROWS = 200
_HEAVY_HITTERS_SCHEMA = (
    "column_name string, long_value bigint, double_value double, text_value string, "
    "n bigint, share double"
)


def num_value() -> Column:
    """Return the value of a ``value_counts`` row as a double, or null for strings."""
    return expr("coalesce(double_value, double(long_value)) AS num_value")


def numeric_order() -> list[Column]:
    """Return sort keys for numeric ``value_counts``, exact even for integers beyond double precision."""
    return [expr("coalesce(double_value, double(long_value))"), col("long_value")]


def cell_type(data_type: DataType) -> str:
    """Return the SQL type used to compare and count values of ``data_type``."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, FractionalType) else "string"


def _group_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    if not columns:
        raise ValueError("At least one column is needed")
    require_columns(df, columns)
    types = {field.name: cell_type(field.dataType) for field in df.schema}
    groups: dict[str, list[str]] = {}
    for name in dict.fromkeys(columns):
        groups.setdefault(types[name], []).append(name)
    return groups


def _unpivot(
    df: DataFrame,
    lanes: Sequence[tuple[str, Sequence[str]]],
    length: int,
    keep: Sequence[str],
) -> DataFrame:
    """Explode each input row into ``length`` rows, indexed by ``_position``.

    Each lane is a group of columns of the same type, packed into the array ``_lane<i>``.
    """
    casts = [
        ", ".join(f"{sql_type}({quoted(name)})" for name in names)
        for sql_type, names in lanes
    ]
    arrays = [f"array({values}) AS _lane{lane}" for lane, values in enumerate(casts)]
    positions = f"explode(sequence(0, {length - 1})) AS _position"
    return df.selectExpr(*map(quoted, keep), *arrays).selectExpr("*", positions)


def column_stats(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    using: Sequence[str] = (),
    pivots: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply named SQL ``aggregates`` to each column, referenced as ``VALUE_PLACEHOLDER``.

    Aggregates may also reference the columns in ``using`` and, through ``PIVOT_PLACEHOLDER``, the
    column's constant in ``pivots``. Returns ``column_name``, the ``by`` columns and the aggregates.
    The result is empty if ``df`` is empty.
    """
    group_keys, lanes = [quoted(name) for name in by], []
    for sql_type, names in _group_columns_by_type(df, columns).items():
        n_lanes = math.ceil(len(names) / _MAX_GROUPS)
        lanes += [(sql_type, names[lane::n_lanes]) for lane in range(n_lanes)]
    values = [
        f"get(_lane{lane}, _position) AS _value{lane}" for lane in range(len(lanes))
    ]
    for lane, (sql_type, names) in enumerate(lanes if pivots else ()):
        constants = array_literal(map(pivots.get, names), sql_type)
        values.append(f"get({constants}, _position) AS _pivot{lane}")
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in aggregates.items())
    results = ", ".join(
        f"struct(get({array_literal(names, 'string')}, _position) AS column_name, "
        f"{fields.replace(VALUE_PLACEHOLDER, f'_value{lane}').replace(PIVOT_PLACEHOLDER, f'_pivot{lane}')})"
        for lane, (_, names) in enumerate(lanes)
    )
    return (
        _unpivot(df, lanes, max(len(names) for _, names in lanes), [*by, *using])
        .selectExpr("*", *values)
        .groupBy("_position", *group_keys)
        .agg(expr(f"array({results}) AS _results"))
        .selectExpr("inline(_results)", *group_keys)
        .filter("column_name IS NOT NULL")
        .select("column_name", *group_keys, *map(quoted, aggregates))
    )


def _cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> tuple[DataFrame, list]:
    """Return one row per cell (``_position`` and value columns), and the column names by position."""
    lanes = list(_group_columns_by_type(df, columns).items())
    names = []
    values = {sql_type: f"{sql_type}(NULL)" for sql_type in VALUE_COLUMN_BY_TYPE}
    for lane, (sql_type, lane_names) in enumerate(lanes):
        values[sql_type] = f"get(_lane{lane}, _position - {len(names)})"
        names += lane_names
    value_exprs = [
        f"{values[sql_type]} AS {name}"
        for sql_type, name in VALUE_COLUMN_BY_TYPE.items()
    ]
    cells = _unpivot(df, lanes, len(names), keep)
    return cells.selectExpr("_position", *map(quoted, keep), *value_exprs), names


def _column_name_sql(names: Sequence[str]) -> str:
    return f"{array_literal(names, 'string')}[_position] AS column_name"


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Count the rows per column and value: ``column_name``, ``by``, the value columns and ``n``.

    If ``flag`` names a 0/1 column, ``n_flagged`` counts the rows where it is 1. Null and NaN are
    counted as separate values, -0.0 is normalized to 0.0 and strings are compared exactly.
    """
    group_keys = [*map(quoted, by), *VALUE_COLUMNS]
    aggregates, keep = {"n": "count(*)"}, list(by)
    if flag:
        aggregates["n_flagged"] = f"count_if({quoted(flag)} = 1)"
        keep.append(flag)
    cells, names = _cells(df, columns, keep)
    return (
        cells.groupBy("_position", *group_keys)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .selectExpr(_column_name_sql(names), *group_keys, *aggregates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``value_counts`` and ``share`` for values in more than ``min_share`` of the rows.

    A single scan counts, per column, the nulls and the values below, equal to and above a pivot.
    Any other heavy hitter requires one side of the pivot to exceed ``min_share``, so only those
    columns are scanned again. The result is exact regardless of the pivots chosen.
    """
    pivots = _estimate_modes(df, columns)
    aggregates = {
        "n_rows": "count(*)",
        "n_filled": f"count({VALUE_PLACEHOLDER})",
        "n_below": f"count_if({VALUE_PLACEHOLDER} < {PIVOT_PLACEHOLDER})",
        "n_equal": f"count_if({VALUE_PLACEHOLDER} = {PIVOT_PLACEHOLDER})",
    }
    stats = column_stats(df, columns, aggregates, pivots=pivots).collect()
    types = {field.name: cell_type(field.dataType) for field in df.schema}
    heavy_hitters, unresolved = [], []
    for name, n_rows, n_non_null, n_below, n_equal in stats:
        if max(n_below, n_non_null - n_below - n_equal) / n_rows > min_share:
            unresolved.append(name)
            continue
        for value, n in ((None, n_rows - n_non_null), (pivots[name], n_equal)):
            if n / n_rows > min_share:
                typed_values = (
                    value if sql_type == types[name] else None
                    for sql_type in VALUE_COLUMN_BY_TYPE
                )
                heavy_hitters.append((name, *typed_values, n, n / n_rows))
    resolved_df = literal_table(df.sparkSession, heavy_hitters, _HEAVY_HITTERS_SCHEMA)
    return (
        resolved_df.unionByName(
            _find_heavy_hitters_by_bucket(df, unresolved, min_share)
        )
        if unresolved
        else resolved_df
    )


def _estimate_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return each column's non-null mode over the first few rows, or None if they are all null."""
    types = {
        name: sql_type
        for sql_type, names in _group_columns_by_type(df, columns).items()
        for name in names
    }
    # Adding zero normalizes -0.0 to 0.0.
    casts = [
        f"{sql_type}({quoted(name)}){' + 0D' if sql_type == 'double' else ''}"
        for name, sql_type in types.items()
    ]
    rows = df.selectExpr(*casts).take(_PIVOT_SAMPLE_ROWS)
    modes = {}
    for index, name in enumerate(types):
        counts = Counter(row[index] for row in rows if row[index] is not None)
        modes[name] = max(counts, key=counts.get, default=None)
    return modes


def _find_heavy_hitters_by_bucket(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Compute the ``find_heavy_hitters`` result using hash buckets instead of pivots.

    The first pass counts each column's rows in a fixed number of hash buckets. A heavy hitter can
    only be in a bucket that exceeds ``min_share``, so the second pass reads only columns with such
    buckets and counts the values in them. The result is exact, and other values are never shuffled.
    """
    bucket = expr(f"pmod(hash({', '.join(VALUE_COLUMNS)}), {_HASH_BUCKETS})")
    cells, names = _cells(df, columns, [])
    candidates = (
        cells.groupBy("_position", bucket.alias("bucket"))
        .agg(count("*").alias("n"))
        .withColumn("n_rows", F.sum("n").over(Window.partitionBy("_position")))
        .filter(col("n") / col("n_rows") > min_share)
        .selectExpr(_column_name_sql(names), "bucket", "n_rows")
        .collect()
    )
    cells, names = _cells(df, [row.column_name for row in candidates] or columns, [])
    bucket_keys = [
        names.index(row.column_name) * _HASH_BUCKETS + row.bucket for row in candidates
    ]
    return (
        cells.filter((col("_position") * _HASH_BUCKETS + bucket).isin(bucket_keys))
        .groupBy("_position", *VALUE_COLUMNS)
        .agg(count("*").alias("n"))
        .selectExpr(_column_name_sql(names), *VALUE_COLUMNS, "n")
        .withColumn(
            "share", col("n") / max((row.n_rows for row in candidates), default=1)
        )
        .filter(col("share") > min_share)
    )


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return a ``stats`` row for each of ``columns``, filling nulls in the ``zero`` columns with 0.

    ``stats`` has at most one row per column, which bounds the broadcast size.
    """
    names_df = stats.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({array_literal(dict.fromkeys(columns), 'string')}) AS column_name"
    )
    return names_df.join(broadcast(stats), "column_name", "left").fillna(
        0, subset=list(zero)
    )
