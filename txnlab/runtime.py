"""Spark runtime helpers: shared scratch space, checkpoints and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_CHECKPOINT_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 640 * 1024
_FULL_TASK_BYTES = 128 * 1024 * 1024


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configuring it if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, where all tasks share
    a filesystem, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="txnlab-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    Like a checkpoint, it survives executor loss, but also allows column pruning and data skipping.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection."""
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so multiple queries reuse its shuffle, preserving partitions and row order.

    Each query on a DataFrame reruns the shuffle, whereas queries on one RDD reuse its shuffle files.
    Rows stay in binary format: converting them would serialize the full plan with every task.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    shared_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(shared_jdf, spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without scanning any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition an under-partitioned DataFrame by ``key`` to parallelize costly per-row work.

    Each Parquet row group is read by a single task. A DataFrame whose scan already uses all cores
    is returned unchanged, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if target_partitions < 2 or size_bytes >= cores * _FULL_TASK_BYTES:
        return df
    nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df
        if 2 * nonempty_partitions > target_partitions
        else df.repartition(target_partitions, key)
    )


def task_count(spark: SparkSession, total_size: float, max_per_task: float) -> int:
    """Return enough tasks to stay within ``max_per_task``, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_size / max_per_task / cores))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Run an independent Spark action for each item concurrently, to make use of idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: each thread needs its own copy of the job group and local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
