"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would resolve it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and directory names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_record_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted numbers of the ``<number>.json`` files in ``folder``, if it exists."""
    names = list_names(spark, folder)
    return sorted(
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    )


def rename_no_overwrite(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the file or directory ``draft`` to ``path``, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} already exists or cannot be created")


def write_output(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging path, move the output to ``folder/name`` and return that path.

    Any previous output stays in place until the write completes and is then archived under
    ``_replaced``, so neither a failed run nor a mistyped directory causes data loss.
    """
    path = f"{folder}/{name}"
    run_id = uuid.uuid4().hex
    staging_path = f"{folder}/_draft-{run_id}"
    write(staging_path)
    if exists(spark, path):
        rename_no_overwrite(spark, path, f"{folder}/_replaced/{run_id}/{name}")
    rename_no_overwrite(spark, staging_path, path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_no_overwrite(spark, staging_path, path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
