"""DataFrame helpers that handle nulls, duplicate rows and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000

Aggregate = Callable[[Column], Column]


def valid_text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key() -> Column:
    """Build the join key ``row``, which distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``docs`` with ``results``, which must have at most one row per ``row_key``.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    join_key = make_unique_column_name(docs, "row")
    results = results.withColumnRenamed("row", join_key)
    keyed_docs = docs.drop(*results.columns).withColumn(join_key, row_key())
    return keyed_docs.join(results.hint("shuffle_hash"), join_key, "left").drop(
        join_key
    )


def anti_join_on_row_key(docs: DataFrame, excluded_rows: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized table ``excluded_rows``."""
    join_key = make_unique_column_name(docs, "row")
    excluded_keys = broadcast_if_small(excluded_rows.select(col("row").alias(join_key)))
    return (
        docs.withColumn(join_key, row_key())
        .join(excluded_keys, join_key, "left_anti")
        .drop(join_key)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width rows, and add a broadcast hint if it is small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` hashed from ``columns`` to spread hot keys across the shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*columns), lit(n_salts)).cast("int"))


def aggregate_salted(
    salted_df: DataFrame, key: str, aggregations: Mapping[str, tuple[Aggregate, Column]]
) -> DataFrame:
    """Compute min, max or sum aggregates per key, repeated for each of the key's salts.

    Join the result back on ``(key, salt)`` to avoid shuffling all rows of a key to a single task.
    """
    partial_aggregates = salted_df.groupBy(key, "salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    key_window = Window.partitionBy(key)
    return partial_aggregates.withColumns(
        {
            name: agg_func(col(name)).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def sub_array(values: Column, start: Column, end: Column) -> Column:
    """Return ``values[start:end]`` for in-bounds indices.

    Avoids ``slice``, which would copy the whole array when used inside a lambda.
    """
    elements = transform(sequence(start, end - 1), lambda i: get(values, i))
    return when(start < end, elements).otherwise(array())
