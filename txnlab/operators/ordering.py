"""Row numbers, running totals and top-k without moving a whole group into a single partition.

A globally ordered window runs in a single task. To avoid that, rows are split into range buckets
and each bucket is aggregated. A row's result is the total of the preceding buckets plus its local
result within its own bucket.

``group_cols`` works like a window's ``partitionBy`` and is intended for low-cardinality values
such as column names or folds. Bucket boundaries and totals are broadcast, and each group has at
most one of each per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
)

from txnlab.functions.numeric import finite_or_null
from txnlab.runtime import materialize

RANGE_BUCKET = "_slice"

_MAX_RANGE_BUCKETS = 4096

Order = Sequence[Column | str]


def assign_range_buckets(
    df: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``RANGE_BUCKET``, the equal-frequency bucket index of ``value``, without shuffling rows.

    Null goes in the first bucket and NaN in the last. Boundaries are approximate quantiles and may
    differ between queries, so materialize the result before reading it more than once.
    """
    n_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_RANGE_BUCKETS,
    )
    probabilities = expr(
        f"array({', '.join(f'{i / n_buckets}D' for i in range(n_buckets))})"
    )
    boundaries = percentile_approx(
        finite_or_null(value), probabilities, 4 * n_buckets
    ).alias("_starts")
    if group_cols:
        bucketed = df.join(
            broadcast(df.groupBy(*group_cols).agg(boundaries)), list(group_cols), "left"
        )
    else:
        bucketed = df.withColumn("_starts", df.agg(boundaries).scalar())
    bucketed = bucketed.withColumns({RANGE_BUCKET: lit(0), "_value": value})
    for bit in reversed(range((n_buckets - 1).bit_length())):
        candidate = f"{RANGE_BUCKET} + {2**bit}"
        search_step = (
            f"if(get(_starts, {candidate}) <= _value, {candidate}, {RANGE_BUCKET})"
        )
        bucketed = bucketed.withColumn(RANGE_BUCKET, expr(search_step))
    return bucketed.drop("_starts", "_value")


def sum_preceding_buckets(column: str, group_cols: Sequence[str]) -> Column:
    """Sum ``column`` over a group's preceding buckets. Expects one row per group and bucket."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def add_row_index(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add a 0-based row index within each group. ``order_by`` must not produce ties."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    bucketed = materialize(
        sorted_df.withColumns(
            {
                RANGE_BUCKET: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    bucket_stats = bucketed.groupBy(*group_cols, RANGE_BUCKET).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offset = sum_preceding_buckets("_size", group_cols) - col("_first")
    offsets = bucket_stats.select(*group_cols, RANGE_BUCKET, offset.alias("_shift"))
    indexed = _join_bucket_stats(bucketed, offsets, group_cols).withColumn(
        name, expr("_serial + _shift")
    )
    return indexed.drop(RANGE_BUCKET, "_serial", "_shift")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group's ``total_<column>``.

    ``order_by`` must be ascending, start with a numeric expression and produce no ties, so
    aggregate rows with equal sort keys first.
    """
    bucketed = materialize(
        assign_range_buckets(materialize(df), order_by[0], group_cols)
    )
    bucket_stats = bucketed.groupBy(*group_cols, RANGE_BUCKET).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = bucket_stats.select(
        *group_cols,
        RANGE_BUCKET,
        *(
            sum_preceding_buckets(name, group_cols).alias(f"_before_{name}")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    with_totals = _join_bucket_stats(bucketed, offsets, group_cols).withColumns(
        running_totals
    )
    return with_totals.drop(RANGE_BUCKET, *(f"_before_{name}" for name in columns))


def _join_bucket_stats(
    df: DataFrame, bucket_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return df.join(broadcast(bucket_stats), [*group_cols, RANGE_BUCKET])


def top_k(
    df: DataFrame, order_by: Order, k: int, group_cols: Sequence[str]
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add a 1-based ``rank_no``.

    Spark pushes a constant limit on ``row_number`` below the shuffle, so each task shuffles at
    most ``k`` rows per group, even for long-tailed groups.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
