"""Single-pass approximate statistics with error bounds, for tables too large to profile exactly.

Each task builds a fixed-size sketch per column, and only the sketches are shuffled. Every row
is scanned, and the error bounds hold regardless of row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txnlab.functions.sql_text import is_finite_sql
from txnlab.operators.cells import (
    VALUE_PLACEHOLDER,
    column_stats,
    fill_missing_column_stats,
)
from txnlab.operators.profile import MAX_SHARE
from txnlab.operators.summary import QUARTILES

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch tracking m items has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
# For a KLL sketch of size k, a rank error of this factor times n / k is seven standard errors.
_KLL_ERROR = 8

# Spark's hash already normalizes -0.0 and NaN; the IS NULL flag gives null a distinct hash.
_VALUE_HASH = f"xxhash64({VALUE_PLACEHOLDER}, {VALUE_PLACEHOLDER} IS NULL)"
_FINITE_VALUE = (
    f"if({is_finite_sql(VALUE_PLACEHOLDER)}, double({VALUE_PLACEHOLDER}), NULL)"
)


def _max_items_tracked(error: float) -> int:
    return math.ceil(_FREQUENT_ITEMS_ERROR / error)


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact ``n_null`` and approximate ``n_distinct`` (including null) per column."""
    sketch = f"hll_sketch_agg({_VALUE_HASH}, {_HLL_PRECISION})"
    aggregates = {
        "n_null": f"count_if({VALUE_PLACEHOLDER} IS NULL)",
        "n_distinct": f"hll_sketch_estimate({sketch})",
    }
    stats = column_stats(df, df.columns, aggregates)
    return fill_missing_column_stats(stats, df.columns, zero=["n_null", "n_distinct"])


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each column's finite value count ``n`` and ``quantiles`` array at ``probabilities``.

    Each quantile is a value from the column, within ``rank_error * n`` of the target rank.
    """
    ranks_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    sketch = (
        f"kll_sketch_agg_double({_FINITE_VALUE}, {math.ceil(_KLL_ERROR / rank_error)})"
    )
    n = f"count({_FINITE_VALUE})"
    quantiles = f"if({n} > 0, kll_sketch_get_quantile_double({sketch}, array({ranks_sql})), NULL)"
    return column_stats(df, columns, {"n": n, "quantiles": quantiles}, by)


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return ``n``, ``q25``, ``q50`` and ``q75`` of finite values; see ``estimate_quantiles``."""
    stats = estimate_quantiles(df, columns, list(QUARTILES.values()), rank_error)
    quartiles = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return fill_missing_column_stats(
        stats.selectExpr("column_name", "n", *quartiles), columns, zero=["n"]
    )


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    error: float = 0.0025,
) -> DataFrame:
    """Return each column's frequent non-null values as ``category`` strings with estimated ``n``.

    Counts are accurate to ``error`` times the row count. Every value with a share of at least
    ``min_share`` is reported, and none below ``min_share - 2 * error``.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError(
            "The error must be positive and below half of the minimum share"
        )
    top_k = math.ceil(1 / (min_share - 2 * error))
    sketch = f"approx_top_k({VALUE_PLACEHOLDER}, {top_k}, {max(top_k, _max_items_tracked(error))})"
    entries = f"CAST({sketch} AS array<struct<category: string, n: bigint>>)"
    stats = column_stats(df, columns, {"n_rows": "count(*)", "entries": entries})
    frequent_values = stats.selectExpr(
        "column_name", "n_rows", "inline(entries)"
    ).filter(
        col("category").isNotNull() & (col("n") >= (min_share - error) * col("n_rows"))
    )
    return frequent_values.select("column_name", "category", "n")


def estimate_near_constant_columns(
    df: DataFrame, max_share: float = MAX_SHARE, error: float = 0.005
) -> DataFrame:
    """Flag columns where one value's share exceeds ``max_share`` and report their ``top_share``.

    Shares are accurate to ``error``, so only columns that near the threshold can be misclassified.
    """
    top_count = (
        f"get(approx_top_k({_VALUE_HASH}, 1, {_max_items_tracked(error)}), 0).count"
    )
    stats = column_stats(df, df.columns, {"share": f"{top_count} / count(*)"})
    is_near_constant = col("share") > max_share
    return fill_missing_column_stats(stats, df.columns, zero=["share"]).select(
        "column_name",
        is_near_constant.alias("dominated"),
        when(is_near_constant, col("share")).alias("top_share"),
    )
