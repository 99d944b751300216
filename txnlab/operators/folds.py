"""Deterministic validation folds that are independent of physical row order.

Only the sort keys are ranked. The few keys at fold boundaries are collected, and each row is
assigned a fold by comparison with those boundaries, which avoids sorting or joining a wide table.
Keys must be unique, and keys and timestamps must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from txnlab.functions.sql_text import as_column
from txnlab.operators.ordering import add_row_index

FOLD_COLUMN = "fold"
N_FOLDS = 5
FOLD_SEED = 42


def _count_boundaries_reached(
    df: DataFrame, order_by: Sequence[Column], offsets: Sequence[int]
) -> Column:
    """Count the 0-based ``offsets`` that are at or before each row's position in sort order."""
    major, minor = order_by
    ranked = add_row_index(
        df.select(major.alias("major"), minor.alias("minor")), ["major", "minor"]
    )
    boundaries = ranked.filter(col("row_no").isin(list(offsets))).collect()
    conditions = [
        (major > row.major) | ((major == row.major) & (minor >= row.minor))
        for row in boundaries
    ]
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _assign_equal_folds(
    df: DataFrame, order_by: Sequence[Column], n_folds: int
) -> DataFrame:
    if n_folds < 2:
        raise ValueError("At least two folds are needed")
    fold_size, remainder = divmod(df.count(), n_folds)
    offsets = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    return df.withColumn(
        FOLD_COLUMN, _count_boundaries_reached(df, order_by, offsets) + 1
    )


def assign_shuffled_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one, with larger folds first."""
    return _assign_equal_folds(
        df, [xxhash64(lit(seed), as_column(key)), as_column(key)], n_folds
    )


def assign_contiguous_folds(
    df: DataFrame, time_col: str, key: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold`` as contiguous blocks ordered by time and then key, with larger blocks first."""
    return _assign_equal_folds(df, [as_column(time_col), as_column(key)], n_folds)


def assign_time_blocks(
    df: DataFrame, time_col: str, key: str, blocks: int, parts: int
) -> DataFrame:
    """Add ``fold``: 1 to ``blocks`` for the latest blocks of ``n // parts`` rows, otherwise 0."""
    if not 0 < blocks < parts:
        raise ValueError("The blocks must leave at least one part to train on")
    n = df.count()
    offsets = [n - block * (n // parts) for block in range(1, blocks + 1)]
    return df.withColumn(
        FOLD_COLUMN,
        _count_boundaries_reached(df, [as_column(time_col), as_column(key)], offsets),
    )


def assign_time_holdout(
    df: DataFrame, time_col: str, key: str, parts: int = 5
) -> DataFrame:
    """Add ``fold``: 1 for the latest ``n // parts`` rows and 0 for all earlier rows."""
    return assign_time_blocks(df, time_col, key, blocks=1, parts=parts)


def assign_expanding_folds(
    df: DataFrame, time_col: str, key: str, n_splits: int = N_FOLDS
) -> DataFrame:
    """Add ``fold``: the row's expanding-window validation split, or 0 for training-only rows."""
    return assign_time_blocks(df, time_col, key, blocks=n_splits, parts=n_splits + 1)


def build_expanding_splits(
    df: DataFrame, time_col: str, key: str, n_splits: int = N_FOLDS
) -> DataFrame:
    """Explode rows into their splits, adding ``split_no`` and ``subset`` (``train`` or ``valid``).

    Each split trains on all rows before its validation block. The result is empty if there are
    too few rows for validation.
    """
    has_enough_rows = df.limit(n_splits + 1).count() > n_splits
    folds_df = assign_expanding_folds(df, time_col, key, n_splits).filter(
        lit(has_enough_rows)
    )
    return (
        folds_df.withColumn(
            "split_no",
            expr(f"explode(sequence(greatest({FOLD_COLUMN}, 1), {n_splits}))"),
        )
        .withColumn("subset", expr(f"if(split_no = {FOLD_COLUMN}, 'valid', 'train')"))
        .drop(FOLD_COLUMN)
    )


def is_training_row(fold: int, past_only: bool = False) -> Column:
    """Return a predicate matching all other folds, or only earlier folds if ``past_only``."""
    return col(FOLD_COLUMN) < fold if past_only else col(FOLD_COLUMN) != fold


def split_by_fold(
    df: DataFrame, fold: int, past_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for one fold."""
    return df.filter(is_training_row(fold, past_only)), df.filter(
        col(FOLD_COLUMN) == fold
    )
