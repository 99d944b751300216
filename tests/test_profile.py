"""Tests for exact column profiles, pruning rules and incremental profiling."""

import pyarrow.parquet as pq
import pytest

from tests.support import INF, NAN, assert_rows_equal
from txnlab.operators.profile import (
    find_constant_columns,
    find_near_constant_columns,
    find_sparse_columns,
    infinity_report,
    profile,
    prune_columns,
)
from txnlab.plans.stored_profile import (
    IncrementalProfile,
    backfill_column_profile,
    update_column_profile,
)
from txnlab.schema import TIME
from txnlab.sources.parquet import write_table


def test_column_with_one_value_and_nulls_is_not_constant(table):
    df = table(
        "empty int, seven int, mixed int, zeros double, nans double, cased string",
        [(None, 7, 7, 0.0, NAN, "a"), (None, 7, None, -0.0, NAN, "A")],
    )
    expected = [("empty", True), ("seven", False), ("zeros", False), ("nans", False)]
    assert_rows_equal(find_constant_columns(df), expected)


def test_column_differing_only_in_last_row_is_not_constant(spark):
    df = spark.range(50_000).selectExpr(
        "if(id < 49999, 1, 2) AS late", "nullif(id < 49999, false) AS gap", "1 AS flat"
    )
    assert_rows_equal(find_constant_columns(df), [("flat", False)])
    assert_rows_equal(find_constant_columns(spark.range(2)), [])


@pytest.mark.parametrize(("nulls", "flagged"), [(9, 0), (10, 1)])
def test_90_percent_threshold_is_exclusive(table, nulls, flagged):
    df = table("x int", [None] * nulls + [1])
    assert (
        find_sparse_columns(df).count()
        == find_near_constant_columns(df).count()
        == flagged
    )


def test_mostly_nan_column_is_near_constant_but_not_sparse(table):
    df = table("x double", [NAN] * 19 + [None])
    assert_rows_equal(find_sparse_columns(df), [])
    assert_rows_equal(find_near_constant_columns(df), [("x", 19, 0.95, False)])


def test_hash_bucket_collisions_do_not_inflate_counts(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 18000, 0, id) AS level", "if(id < 18001, 0, id) AS above"
    )
    assert_rows_equal(
        find_near_constant_columns(df), [("above", 18_001, 0.90005, False)]
    )


def test_infinity_report_counts_infinite_values(table):
    df = table("x double", [INF, -INF, NAN, None, 1.5])
    assert_rows_equal(infinity_report(df), [("x", 2, 3, 1, 1)])


def test_pruning_drops_flagged_columns_from_both_tables_but_keeps_label(spark):
    train = spark.range(40).selectExpr(
        "int(id = 0) AS y", "id AS good", "id AS late", "1 AS early"
    )
    test = spark.range(40).selectExpr(
        "id AS good", "bigint(NULL) AS late", "id AS early"
    )
    result = prune_columns({"train": train, "test": test}, protected=["y"])
    assert result.dropped == ["early", "late"]
    assert [df.columns for df in result.tables.values()] == [["y", "good"], ["good"]]
    assert_rows_equal(
        result.decisions,
        [
            ("y", False, False, True, False, False),
            ("good", False, False, False, False, False),
            ("late", False, True, False, True, True),
            ("early", False, False, True, False, True),
        ],
    )


def test_merge_writes_only_batch_counts_until_compaction(spark, tmp_path):
    stored_profile = IncrementalProfile(spark, str(tmp_path), ["id"])
    for batch_id in range(9):
        stored_profile.merge(
            batch_id, spark.range(9 * batch_id, 9 * batch_id + 10, numPartitions=1)
        )
    row_counts = [
        pq.read_table(path).num_rows for path in sorted(tmp_path.glob("data/*"))
    ]
    assert row_counts == [10] * 7 + [73, 10]
    assert_rows_equal(stored_profile.read(), [("id", 90, 0, 82, 2)])


def test_update_after_backfill_is_idempotent(spark, table, tmp_path):
    history_dir, batch_dir, out_dir = (
        str(tmp_path / name) for name in ("history", "delivery", "out")
    )
    write_table(
        table(f"{TIME} long", [0, 0, 2_592_000]), history_dir, "train_transaction"
    )
    write_table(table(f"{TIME} long", [5_184_000]), batch_dir, "train_transaction")
    assert_rows_equal(
        backfill_column_profile(spark, history_dir, out_dir), [(TIME, 3, 0, 2, 2)]
    )
    for _ in range(2):
        assert_rows_equal(
            update_column_profile(spark, batch_dir, out_dir, 2), [(TIME, 4, 0, 3, 2)]
        )


def test_failed_merge_leaves_stored_profile_unchanged(spark, tmp_path):
    stored_profile = IncrementalProfile(spark, str(tmp_path), ["id"])
    with pytest.raises(Exception, match="stopped"):
        stored_profile.merge(
            0, spark.range(3).filter("assert_true(id < 2, 'stopped') IS NULL")
        )
    assert_rows_equal(stored_profile.read(), [("id", 0, 0, 0, 0)])
    assert stored_profile.merge(0, spark.range(3))
    assert_rows_equal(stored_profile.read(), [("id", 3, 0, 3, 1)])
