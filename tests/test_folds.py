"""Tests that folds have the expected sizes and are independent of input partitioning."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from txnlab.operators.folds import (
    build_expanding_splits,
    assign_contiguous_folds,
    assign_shuffled_folds,
    assign_time_holdout,
)
from txnlab.plans import validation
from txnlab.schema import KEY

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_time_ordered_df(spark, n):
    """Build rows with keys 0 to n - 1 in (time, key) order, three rows per second."""
    return spark.range(n).selectExpr("id div 3 AS t", "id AS k").repartition(3, "k")


def assert_balanced(rows):
    """Assert that (group, label, fold) rows have one fold per group and are stratified by label."""
    folds_by_group = defaultdict(set)
    for group, _, fold in rows:
        folds_by_group[group].add(fold)
    assert all(len(folds) == 1 for folds in folds_by_group.values())
    for label in (0, 1):
        sizes = Counter(fold for _, y, fold in rows if y == label)
        assert all(0.17 <= sizes[fold] / sizes.total() <= 0.23 for fold in range(1, 6))


@pytest.mark.parametrize(
    "folds", [[1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5], [1, 2, 3, 4, 5], [1, 2, 3], []]
)
def test_contiguous_folds_put_larger_folds_first(spark, folds):
    folds_df = assign_contiguous_folds(
        make_time_ordered_df(spark, len(folds)), "t", "k"
    )
    assert [fold for _, _, fold in collect_sorted_rows(folds_df)] == folds


@pytest.mark.parametrize("n", [4, 5, 14])
def test_time_holdout_is_latest_fifth_rounded_down(spark, n):
    folds_df = assign_time_holdout(make_time_ordered_df(spark, n), "t", "k")
    assert [fold for _, _, fold in collect_sorted_rows(folds_df)] == [0] * (
        n - n // 5
    ) + [1] * (n // 5)


def test_expanding_splits_train_on_all_earlier_rows(spark):
    splits = build_expanding_splits(
        make_time_ordered_df(spark, 14), "t", "k", n_splits=3
    )
    expected = [
        (split_no, k, "train" if k < start else "valid")
        for split_no, start in ((1, 5), (2, 8), (3, 11))
        for k in range(start + 3)
    ]
    assert collect_sorted_rows(splits.select("split_no", "k", "subset")) == expected
    assert build_expanding_splits(make_time_ordered_df(spark, 5), "t", "k").isEmpty()


def test_shuffled_folds_depend_on_seed_not_partitioning(spark):
    keys = spark.range(103)
    assignments = collect_sorted_rows(assign_shuffled_folds(keys, "id"))
    assert Counter(fold for _, fold in assignments) == {
        1: 21,
        2: 21,
        3: 21,
        4: 20,
        5: 20,
    }
    assert (
        collect_sorted_rows(assign_shuffled_folds(keys.repartition(5, "id"), "id"))
        == assignments
    )
    assert collect_sorted_rows(assign_shuffled_folds(keys, "id", seed=1)) != assignments


def test_adjacent_transactions_share_shuffled_fold_at_chance_rate(spark, small_dir):
    folds = [
        fold
        for _, fold in collect_sorted_rows(validation.shuffled_folds(spark, small_dir))
    ]
    assert 0.17 < np.mean([a == b for a, b in pairwise(folds)]) < 0.23


def test_train_and_validation_rows_are_disjoint_and_split_80_20(spark, tiny_dir):
    train_df, valid_df = validation.contiguous_fold_rows(spark, tiny_dir, 2)
    train_keys = set(collect_sorted_rows(train_df.select(KEY)))
    valid_keys = set(collect_sorted_rows(valid_df.select(KEY)))
    assert not train_keys & valid_keys
    assert len(train_keys) == 4 * len(valid_keys) > 0


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir"])
def test_stratified_group_folds_are_balanced_and_grouped_by_card(
    spark, request, tables
):
    folds_df = validation.stratified_group_folds(spark, request.getfixturevalue(tables))
    assert_balanced(collect_sorted_rows(folds_df.drop(KEY)))
