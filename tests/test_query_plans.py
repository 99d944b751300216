"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re
from types import SimpleNamespace

import pytest

from txnlab.cli import discover_jobs
from txnlab.runtime import (
    map_concurrently,
    new_scratch_path,
    ensure_checkpoint_dir,
    spread,
    materialize_to_parquet,
)
from txnlab.sources.parquet import write_table


@pytest.fixture
def plan_of(spark, tiny_dir, configure, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job):
        discover_jobs()[job](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "time_series_splits",
        "stratified_group_folds",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, job):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan_of(job)
    )


def test_spread_repartitions_only_tables_with_few_partitions(spark, tmp_path):
    def write_random_table(name, n_files):
        df = spark.range(400_000, numPartitions=n_files).selectExpr(
            "id", "rand(1) AS x"
        )
        return write_table(df, str(tmp_path), name)

    single_file_df = write_random_table("one", 1)
    multi_file_df = write_random_table("many", 64)
    assert spread(multi_file_df, "id") is multi_file_df
    assert (spread(single_file_df, "id") is single_file_df) == (
        spark.sparkContext.defaultParallelism == 1
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(ensure_checkpoint_dir(spark) + "/")


def test_materialize_to_parquet_leaves_spark_conf_unchanged(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    materialized = map_concurrently(
        spark,
        lambda n: materialize_to_parquet(spark.range(n).distinct(), "x"),
        range(4),
    )
    assert [df.count() for df in materialized.values()] == [0, 1, 2, 3]
    assert spark.conf.get(conf_key) == "false"


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    try:
        assert map_concurrently(spark, sc.getLocalProperty, ["team"]) == {
            "team": "risk"
        }
    finally:
        sc.setLocalProperty("team", None)
