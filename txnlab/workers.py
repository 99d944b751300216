"""Utilities for jobs that run Python code on executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from txnlab.runtime import new_scratch_path
from txnlab.sources.files import write_bytes

_DISTRIBUTION_LOCK = threading.Lock()
_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, including on executors added later."""
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
            return
        package = Path(__file__).parent
        # A library imported from an archive was submitted with the job, so executors already have it.
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package.parent)), source.read_bytes()
                    )
            path = f"{new_scratch_path(spark, package.name)}.zip"
            write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
