"""Read and write Parquet tables stored in a directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from txnlab.runtime import map_concurrently
from txnlab.sources.files import exists, write_output


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``folder``."""
    return exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by name, listing their files concurrently."""
    return map_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df``, replacing any existing table of that name, and return the stored table."""
    path = write_output(df.sparkSession, folder, f"{name}.parquet", df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
