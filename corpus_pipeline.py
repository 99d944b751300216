"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, so extra columns pass through, and empty input gives
empty output. Each result is materialized as Parquet in the shared directory, so losing an executor
requires recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from txnlab.llm.decontamination import drop_contaminated
from txnlab.llm.language import filter_by_language_score, fit_language_filters
from txnlab.llm.line_chunks import remove_duplicate_chunks
from txnlab.llm.near_duplicates import drop_near_duplicates
from txnlab.llm.queries import packing_layout
from txnlab.llm.tables import make_unique_column_name
from txnlab.runtime import materialize_to_parquet
from txnlab.sources.parquet import read_table


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A document's own ``lang`` may be null. If all are null, every document with a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_filters(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents this leaves blank."""
    removed_col = make_unique_column_name(docs, "removed")
    deduplicated_df = remove_duplicate_chunks(docs, report=removed_col)
    is_unchanged = size(removed_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, n_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per piece."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
