"""Queries that run each corpus operator with production settings on the tables in a directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from txnlab.llm.decontamination import with_overlaps
from txnlab.llm.language import identify_languages, fit_language_filters
from txnlab.llm.line_chunks import remove_duplicate_chunks
from txnlab.llm.near_duplicates import cluster_near_duplicates
from txnlab.llm.packing import pack_pieces
from txnlab.llm.personal_data import DETECTORS, sanitize
from txnlab.llm.quality import fit_quality_model, score_quality
from txnlab.llm.tokenization import TextEncoder, tokenize_into_pieces
from txnlab.llm.toxicity import fit_toxicity_model, score_toxicity
from txnlab.llm.warc import read_warc, write_warc
from txnlab.runtime import new_scratch_path
from txnlab.sources.parquet import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_TOXIC_SCORE = 0.3
MIN_QUALITY_SCORE = 0.5

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def held_out() -> Column:
    """Flag the 25% of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    filters = fit_language_filters(docs.filter(~held_out()))
    return identify_languages(docs, filters).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and return the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks and count the chunks and lines removed per document."""
    cleaned = remove_duplicate_chunks(read_table(spark, data_dir, "documents"))
    n_lines = aggregate("removed_chunks.n_lines", lit(0), lambda acc, n: acc + n)
    return cleaned.select(
        "doc_id",
        "text",
        size("removed_chunks").alias("n_removed_chunks"),
        n_lines.alias("n_removed_lines"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and disclosing-term spans, and a digest of its redacted text.

    ``base_sha256`` is a digest of the entity spans only; ``spans`` also includes disclosing terms.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and list the overlaps as ``item:start:end``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    labels = transform(
        "overlaps", lambda o: concat_ws(":", o["item_id"], o["start"], o["end"])
    )
    return with_overlaps(docs, benchmark).select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        coalesce(array_max("overlaps.n_words"), lit(0)).alias("longest_overlap"),
        array_join(labels, ",").alias("overlaps"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return each piece's placement, with a checksum instead of its token ids."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = TextEncoder(tokenizer_path.read_text(encoding="utf-8"))
    pieces = tokenize_into_pieces(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).pieces


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard threshold."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), n_words=4, percent=85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans with a model fitted on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels.filter(~held_out()))
    spans = transform(
        "toxic_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted"),
        array_join(spans, ",").alias("toxic_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's prose quality and flag whether to keep it. No labels are used."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(docs))
    return scored.select(
        "doc_id", "score", (col("score") >= MIN_QUALITY_SCORE).alias("keep")
    )
