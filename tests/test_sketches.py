"""Tests that estimates stay within error bounds on long tails, sorted input and edge cases."""

import numpy as np
import pytest

from txnlab.operators.metrics import column_aucs, estimate_column_aucs
from txnlab.operators.sketches import (
    estimate_cardinality,
    estimate_near_constant_columns,
    estimate_frequent_values,
    estimate_quartiles,
)

N_ROWS = 200_000


def collect_by_column(df):
    return {(getattr(row, "split", None), row.column_name): row for row in df.collect()}


def assert_quartiles_within_tolerance(row, values):
    sorted_values = np.sort(values[np.isfinite(values)])
    assert row.n == len(sorted_values)
    for q, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        if row.n:
            rank_errors = np.abs(
                np.flatnonzero(sorted_values == estimate) - q * (row.n - 1)
            )
            assert rank_errors.min() <= 0.001 * row.n + 1
        else:
            assert estimate is None


def test_cardinality_much_larger_than_sketch_size(spark):
    assert estimate_cardinality(
        spark.range(N_ROWS)
    ).first().n_distinct == pytest.approx(N_ROWS, rel=0.03)


def test_near_constant_estimate_with_long_tail_first_or_last(spark):
    df = spark.range(N_ROWS).selectExpr(
        f"if(id < {N_ROWS * 0.09}, id, -1) AS tail_first",
        f"if(id < {N_ROWS * 0.91}, NULL, id) AS tail_last",
        f"if(id < {N_ROWS * 0.89}, -1, id) AS too_few",
    )
    shares = {
        row.column_name: row.top_share
        for row in estimate_near_constant_columns(df).collect()
    }
    expected_share = pytest.approx(0.91, abs=0.005)
    assert shares == {
        "tail_first": expected_share,
        "tail_last": expected_share,
        "too_few": None,
    }


def test_detects_frequent_values_in_long_tailed_column(spark):
    df = spark.range(N_ROWS).selectExpr(
        f"CASE WHEN id < {N_ROWS * 0.01} THEN -1 WHEN id < {N_ROWS * 0.0149} THEN -2 "
        f"WHEN id < {N_ROWS * 0.3} THEN NULL ELSE id END AS card"
    )
    (row,) = estimate_frequent_values(df, ["card"]).collect()
    assert (row.category, row.n) == (
        "-1",
        pytest.approx(N_ROWS * 0.01, abs=N_ROWS * 0.0025),
    )


@pytest.mark.parametrize("partitions", [1, 50])
def test_quartiles_of_high_cardinality_columns(spark, partitions):
    df = spark.range(N_ROWS, numPartitions=partitions).selectExpr(
        "id AS sorted", "exp(randn(1)) AS skewed"
    )
    pandas_df = df.toArrow().to_pandas()
    for row in estimate_quartiles(df, df.columns).collect():
        assert_quartiles_within_tolerance(
            row, pandas_df[row.column_name].to_numpy(float)
        )


def test_auc_of_skewed_and_tied_scores(spark):
    df = spark.range(N_ROWS).selectExpr(
        "int(id % 50 = 0) AS y",
        "exp(40 * (randn(1) + y)) AS skewed",
        "greatest(randn(2) + y - 1.5, 0) AS mostly_zero",
        "1.0D AS constant",
        "if(y = 1, double('NaN'), id) AS one_class",
    )
    exact = collect_by_column(column_aucs(df, df.columns[1:], "y"))
    for key, row in collect_by_column(
        estimate_column_aucs(df, df.columns[1:], "y")
    ).items():
        assert row[:3] == exact[key][:3]
        assert row.auc == pytest.approx(exact[key].auc, abs=0.004)
