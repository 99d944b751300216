"""Tests for categorical encoding with the inline, broadcast and shuffle lookup strategies."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import INF, NAN, assert_rows_equal
from txnlab.operators.category_rates import CategoryRates
from txnlab.operators.encoding import Codebook, feature_array, fit_ordinal_codes

LIMITS_BY_STRATEGY = {
    "inline": (10**6, 10**6),
    "broadcast": (0, 10**6),
    "shuffle": (0, 0),
}
SCHEMA = "k int, x double, s string"


@pytest.fixture(params=LIMITS_BY_STRATEGY)
def limits(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return LIMITS_BY_STRATEGY[request.param]


def test_codes_follow_sorted_order_with_null_last(table, limits, many_partitions):
    df = table(
        SCHEMA,
        [
            (1, 10.0, "b"),
            (2, 2.0, "a"),
            (3, NAN, None),
            (4, None, "b"),
            (5, INF, ""),
            (6, -0.0, "B"),
        ],
    )
    codebook = Codebook(fit_ordinal_codes(df, ["x", "s"]), ["x", "s"], *limits)
    assert codebook.encode(df).columns == df.columns
    assert_rows_equal(
        codebook.encode(df),
        [(1, 2, 3), (2, 1, 2), (3, 4, 4), (4, 5, 3), (5, 3, 0), (6, 0, 1)],
    )


def test_missing_and_unseen_values_encode_as_null(table, limits):
    train = table(
        SCHEMA, [(1, 5.0, None), (2, -INF, None), (3, 0.0, None), (4, NAN, None)]
    )
    test = table(
        SCHEMA, [(1, 5.0, "new"), (2, 1.0, None), (3, -0.0, None), (4, NAN, None)] * 2
    )
    codebook = Codebook(
        fit_ordinal_codes(train, ["x", "s"], code_missing=False), ["x", "s"], *limits
    )
    assert_rows_equal(
        codebook.encode(test),
        [(1, 1, None), (2, None, None), (3, 0, None), (4, None, None)] * 2,
    )


def test_hot_keys_with_long_tail_do_not_skew_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_expr = "CASE id % 3 WHEN 0 THEN -0.0D WHEN 1 THEN id div 3 + 1 END AS x"
    df = spark.range(9_000, numPartitions=64).selectExpr("id", skewed_expr)
    encoded = Codebook(
        fit_ordinal_codes(df, ["x"]), ["x"], *LIMITS_BY_STRATEGY["shuffle"]
    ).encode(df)
    assert_rows_equal(
        encoded, [(i, (0, i // 3 + 1, 3_001)[i % 3]) for i in range(9_000)]
    )
    partition_sizes = encoded.groupBy(spark_partition_id()).agg(count("x")).collect()
    assert max(size for _, size in partition_sizes) < 9_000 / 4


def test_broadcast_limit_is_shared_across_columns(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100).selectExpr("id", "id AS a", "id AS b", "id AS c")
    Codebook(fit_ordinal_codes(df, "abc"), "abc", 0, 7_000).encode(df).explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 2


def test_fitted_category_rates_encode_new_transactions(table):
    rows = [(1, 1, "a"), (2, 0, "a"), (2, 1, "a"), (2, 1, None)]
    train = table("fold int, y int, s string", rows)
    rates = CategoryRates(CategoryRates.count(train, ["s"], "y", n_folds=2), ["s"])
    assert_rows_equal(
        rates.encode(train, ["fold"]),
        [(1, [2], [0.5]), (2, [1], [1.0]), (2, [1], [1.0]), (2, [0], [None])],
    )
    test = table("k int, s string", [(1, "a"), (2, None), (3, "new")])
    assert_rows_equal(
        rates.encode(test, ["k"]),
        [(1, [3], [2 / 3]), (2, [1], [1.0]), (3, [0], [None])],
    )


def test_feature_array_replaces_non_finite_values_with_null(table):
    df = table("a long, b double, c double, d double", [(3, NAN, -INF, None)])
    assert_rows_equal(
        df.select(feature_array(df.columns)), [([3.0, None, None, None],)]
    )


def test_shuffle_join_does_not_sort(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100).selectExpr("id", "id AS a")
    Codebook(fit_ordinal_codes(df, "a"), "a", *LIMITS_BY_STRATEGY["shuffle"]).encode(
        df
    ).explain()
    assert "Sort" not in capsys.readouterr().out


def test_shuffle_join_runs_before_broadcast_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(200).selectExpr("id", "id % 2 AS a", "id % 20 AS b", "id AS c")
    encoded = Codebook(fit_ordinal_codes(df, "abc"), "abc", 100, 1_000).encode(df)
    encoded.explain()
    joins = re.findall(r"(\w+)Join", capsys.readouterr().out)
    assert joins[::-1] == ["ShuffledHash", "BroadcastHash"]
    assert_rows_equal(encoded, [(i, i % 2, i % 20, i) for i in range(200)])


def test_shuffle_join_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr("txnlab.operators.encoding.MAX_TASK_ROWS", 1_000, raising=False)
    for n_rows in (10_000, 40_000):
        df = spark.range(n_rows).selectExpr(
            "id", f"nullif(id, {n_rows - 1}) / 2 AS card"
        )
        codebook = Codebook(
            fit_ordinal_codes(df, ["card"]), ["card"], inline_bytes=0, broadcast_bytes=0
        )
        encoded = codebook.encode(df)
        checks_df = encoded.selectExpr(
            "spark_partition_id() AS task", "card <=> id AS is_right"
        )
        counts = checks_df.groupBy("task", "is_right").count().collect()
        assert (
            sum(n for _, is_correct, n in counts if is_correct)
            == encoded.count()
            == n_rows
        )
        assert max(n for *_, n in counts) < 1_300
        encoded.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
