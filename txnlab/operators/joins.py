"""Joins between transactions, identity records and scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from txnlab.functions.sql_text import quoted
from txnlab.operators.tables import require_columns
from txnlab.runtime import is_broadcastable, materialize

HOT_KEY_MIN_ROWS = 10_000
# A broadcast join emits all of a row's matches from one task, so avoid it above this fan-out.
MAX_TASK_MATCHES = 1_000_000
# Any key beyond this limit covers under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 256
# The Bloom filter uses one 64-bit word per eight keys. Capping its size only adds false positives.
_KEYS_PER_BLOOM_WORD = 8
MAX_BLOOM_WORDS = 2**21


def left_join_details(
    df: DataFrame, details: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Left-join ``details`` to ``df``, producing one row per match and a single join key column.

    If given, ``flag`` names an added boolean column that is true for matched rows.

    Adaptive query execution cannot split skewed partitions on the right side of a left join, so
    hot keys in ``details`` are detected first and salted.
    """
    require_columns(df, [key], "The left table")
    require_columns(details, [key], "The right table")
    if flag:
        details = details.withColumn(flag, lit(True))
    hot_keys = find_hot_keys(details, key)
    if max(hot_keys.values(), default=0) > MAX_TASK_MATCHES:
        details = details.hint("merge")
    joined = (
        salted_left_join(df, details, key, hot_keys)
        if hot_keys
        else df.join(details, key, "left")
    )
    return joined.withColumn(flag, col(flag).isNotNull()) if flag else joined


def bloom_left_join(
    df: DataFrame, details: DataFrame, key: str, ordered: bool = False
) -> DataFrame:
    """Run ``left_join_details`` with a Bloom filter to avoid shuffling wide, unmatched rows.

    Each key in ``details`` sets three bits in the broadcast filter. False positives go through
    the join and find no match, so the result is exact. ``df`` is scanned twice.

    ``ordered`` makes row order deterministic within each partition: rows that go through the join
    are sorted by key, and the rest keep their input order.
    """

    def join_details(left_df: DataFrame) -> DataFrame:
        joined = left_join_details(left_df, details, key)
        return joined.sortWithinPartitions(key) if ordered else joined

    require_columns(df, [key], "The left table")
    require_columns(details, [key], "The right table")
    # The filter requires matching key types, because equal keys of different types hash differently.
    if (
        is_broadcastable(details)
        or df.schema[key].dataType != details.schema[key].dataType
    ):
        return join_details(df)
    n_words = min(details.count() // _KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = expr(f"pmod({hash_sql}, {n_words})")
    mask = expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bitmap = materialize(
        details.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    candidates, unmatched = (
        df.join(broadcast(bitmap), might_match, how) for how in ("semi", "anti")
    )
    return join_details(candidates).unionByName(unmatched, allowMissingColumns=True)


def left_join_column_groups(
    df: DataFrame, details: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``left_join_details`` as two DataFrames: the ``df`` columns and the detail columns.

    Each has one row per joined row, which is sufficient for per-column operations. Only duplicate
    keys fan out the other side, so for the remaining rows only the join key is shuffled.
    """
    require_columns(df, [key], "The left table")
    require_columns(details, [key], "The right table")
    detail_keys = details.select(key)
    duplicate_keys = detail_keys.groupBy(key).count().filter(col("count") > 1)
    duplicate_rows = materialize(detail_keys.join(duplicate_keys, key, "semi"))
    if duplicate_rows.count() <= MAX_TASK_MATCHES:
        left_df = left_join_details(df, broadcast(duplicate_rows), key)
    else:
        left_df = bloom_left_join(df, duplicate_rows, key)
    return left_df, _joined_detail_columns(df.select(key), details, key).drop(key)


def _joined_detail_columns(keys: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Return the joined detail columns without shuffling rows whose key occurs once in ``keys``."""
    if is_broadcastable(details):
        return left_join_details(keys, details, key)
    matched_key = when(col("n_details") > 0, col("key"))
    # Unmatched keys are counted together under a null key.
    counts = materialize(
        _key_counts(keys, details, key)
        .filter(matched_key.isNull() | (col("n_rows") != 1))
        .groupBy(matched_key.alias("key"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    n_keys_to_join, n_unmatched = counts.selectExpr(
        "count(key)", "sum(if(key IS NULL, n_rows, 0))"
    ).first()
    if n_keys_to_join > MAX_TASK_MATCHES:
        return left_join_details(keys, details, key)
    keys_to_join = broadcast(counts.select(col("key").alias(key)))
    single_matches = details.filter(col(key).isNotNull()).join(
        keys_to_join, key, "anti"
    )
    joined = left_join_details(
        keys.join(keys_to_join, key, "semi"),
        details.join(keys_to_join, key, "semi"),
        key,
    )
    null_rows = keys.sparkSession.range(n_unmatched or 0).select()
    return single_matches.unionByName(joined).unionByName(
        null_rows, allowMissingColumns=True
    )


def _key_counts(df: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Return the row counts ``n_rows`` and ``n_details`` for each ``key`` in either table."""
    left_keys = df.select(col(key).alias("key"), lit(True).alias("is_row"))
    right_keys = details.select(col(key).alias("key"), lit(False).alias("is_row"))
    return (
        left_keys.unionByName(right_keys)
        .groupBy("key")
        .agg(
            expr("count_if(is_row) AS n_rows"),
            expr("count_if(NOT is_row) AS n_details"),
        )
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> dict:
    """Return counts of the most frequent keys with at least ``min_rows`` rows. Reads only keys."""
    counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= min_rows).orderBy(desc("count"), key)
    return dict(hot_key_counts.limit(MAX_HOT_KEYS).collect())


def salted_left_join(
    df: DataFrame, details: DataFrame, key: str, hot_keys: Iterable
) -> DataFrame:
    """Left-join with salting to distribute the detail rows of ``hot_keys`` across tasks.

    The salt is based on row position, so it also spreads exact duplicates and rows from a single
    file. Task retries must see the same row order, so ``details`` should be read from files.
    """
    is_hot_key = col(key).isin(*hot_keys)
    position = monotonically_increasing_id() + spark_partition_id()
    salted = details.withColumns(
        {
            "_salt": when(is_hot_key, position % NUM_SALT_BUCKETS).otherwise(0),
            "_found": lit(True),
        }
    )
    max_salt = when(is_hot_key, NUM_SALT_BUCKETS - 1).otherwise(0)
    replicated = df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    joined = replicated.join(salted, [key, "_salt"], "left")
    # Hot keys always have matches, so replicas with an unused salt must not count as unmatched rows.
    is_unused_replica = is_hot_key.eqNullSafe(True) & col("_found").isNull()
    return joined.filter(~is_unused_replica).drop("_salt", "_found")


def add_match_flag(df: DataFrame, details: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``, true if the row's key exists in ``details``. Preserves the row count."""
    detail_keys = details.select(key).distinct().withColumn(flag, lit(True))
    return df.join(detail_keys, key, "left").withColumn(flag, col(flag).isNotNull())


def join_coverage(df: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Return one row of coverage statistics for a join on ``key``, from one shuffle of key counts.

    ``n_rows`` and ``n_details`` are the input row counts, and ``key_unique`` is true if ``df`` has
    no duplicate keys. ``n_matched`` and ``coverage`` are the number and fraction of matched rows,
    and ``n_orphan_ids`` counts detail keys missing from ``df``. Null keys never match.
    """
    return (
        _key_counts(df, details, key)
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows",
            "coalesce(sum(n_details), 0) AS n_details",
            "count_if(n_rows > 1) = 0 AS key_unique",
            "coalesce(sum(n_rows) FILTER (WHERE n_details > 0 AND key IS NOT NULL), 0) AS n_matched",
            "count_if(n_rows = 0 AND key IS NOT NULL) AS n_orphan_ids",
        )
        .withColumn("coverage", try_divide("n_matched", "n_rows"))
    )


def attach_scores(
    requests: DataFrame, scores: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the ``score`` with the same key, or to null if there is no match."""
    renamed_scores = scores.select(key, col("score").alias(output_col))
    return requests.drop(output_col).join(renamed_scores, key, "left")
