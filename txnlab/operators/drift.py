"""Measure categorical drift between train and test DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from txnlab.functions.numeric import safe_divide
from txnlab.operators.cells import (
    IS_NULL_VALUE,
    VALUE_COLUMNS,
    fill_missing_column_stats,
    value_counts,
)
from txnlab.operators.tables import select_columns
from txnlab.runtime import materialize


def train_test_value_counts(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_train`` and ``n_test`` per column and value, using a union to avoid a join."""
    tagged_train = select_columns(train, columns).withColumn("_is_test", lit(0))
    tagged_test = select_columns(test, columns).withColumn("_is_test", lit(1))
    counts = value_counts(
        tagged_train.unionByName(tagged_test), columns, flag="_is_test"
    )
    return counts.selectExpr(
        "column_name", *VALUE_COLUMNS, "n - n_flagged AS n_train", "n_flagged AS n_test"
    )


def find_unseen_values(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null values that occur only in ``test``, each with its row count ``n``."""
    unseen = train_test_value_counts(train, test, columns).filter(
        f"n_train = 0 AND NOT {IS_NULL_VALUE}"
    )
    return unseen.selectExpr("column_name", *VALUE_COLUMNS, "n_test AS n")


def compute_distribution_shift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_values`` (in either input), ``n_shared`` (in both) and ``shift`` per column.

    ``shift`` is the total variation distance between the value distributions, including nulls:
    0 if they are identical, 1 if they are disjoint, and null if either input is empty.
    """
    counts = materialize(
        train_test_value_counts(train, test, columns).drop(*VALUE_COLUMNS)
    )
    # Each row is counted once per column, so the row totals can be derived from these counts.
    totals = [
        (F.sum(name) / len(columns)).alias(name) for name in ("n_train", "n_test")
    ]
    counts = counts.withColumn("all", counts.agg(struct(*totals)).scalar())
    train_share = safe_divide("n_train", col("all.n_train"))
    test_share = safe_divide("n_test", col("all.n_test"))
    share_diffs = counts.withColumn("move", F.abs(train_share - test_share))
    stats = share_diffs.groupBy("column_name").agg(
        expr("count(*) AS n_values"),
        expr("count_if(n_train > 0 AND n_test > 0) AS n_shared"),
        expr("if(sum(move) > 2, 1, sum(move) / 2) AS shift"),
    )
    return fill_missing_column_stats(stats, columns, zero=["n_values", "n_shared"])
