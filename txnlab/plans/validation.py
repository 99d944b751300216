"""Cross-validation splits of the labelled payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlab.operators.folds import (
    FOLD_COLUMN,
    FOLD_SEED,
    build_expanding_splits,
    split_by_fold,
    assign_contiguous_folds,
    assign_shuffled_folds,
)
from txnlab.operators.group_folds import with_stratified_group_folds
from txnlab.operators.ordering import add_row_index
from txnlab.plans.inputs import read_train
from txnlab.schema import CARD, KEY, LABEL, TIME


def time_ordered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row index to the labelled payments in time order, breaking ties by ID."""
    return add_row_index(
        read_train(spark, data_dir).select(KEY, TIME, LABEL), [TIME, KEY]
    )


def shuffled_folds(
    spark: SparkSession, data_dir: str, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled payments to five equal-sized random folds, deterministic per ``seed``."""
    return assign_shuffled_folds(
        read_train(spark, data_dir).select(KEY), KEY, seed=seed
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled payments to five contiguous, time-ordered folds."""
    return assign_contiguous_folds(read_train(spark, data_dir), TIME, KEY).select(
        KEY, TIME, FOLD_COLUMN
    )


def contiguous_fold_rows(
    spark: SparkSession, data_dir: str, fold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets, with all columns, for one contiguous fold."""
    return split_by_fold(
        assign_contiguous_folds(read_train(spark, data_dir), TIME, KEY), fold
    )


def time_series_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window splits that never train on future payments."""
    splits = build_expanding_splits(
        read_train(spark, data_dir).select(KEY, TIME), TIME, KEY
    )
    return splits.select("split_no", KEY, "subset")


def stratified_group_folds(
    spark: SparkSession, data_dir: str, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled payments to five folds, grouped by card and stratified by label."""
    payments = read_train(spark, data_dir).select(KEY, CARD, LABEL)
    return with_stratified_group_folds(payments, CARD, LABEL, seed=seed)
