"""Exact clustering of near-duplicate documents by the similarity of their word shingle sets.

Text is split on ASCII whitespace, with A-Z lowercased. Shingles and whole sets are compared by
64-bit hashes. Identical sets are deduplicated before the join, and sets that provably have too
many unshared shingles are pruned; see ``set_join`` for the join itself.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct

from txnlab.llm.arrays import to_list_array, hash_tuples, get_remaining_lengths
from txnlab.llm.components import connected_components
from txnlab.llm.set_join import JaccardThreshold, join_similar_sets
from txnlab.llm.tables import (
    broadcast_if_small,
    row_key,
    aggregate_salted,
    make_unique_column_name,
    with_salt,
    anti_join_on_row_key,
)
from txnlab.llm.tasks import with_text_results
from txnlab.llm.words import TokenizedTexts, ascii_alphabet
from txnlab.runtime import materialize_to_parquet

# Fraction of the hash range probed for unshared shingles, as a multiple of the fraction a matching
# set may be missing. A wider range prunes more sets early; no value causes false negatives.
_PROBE_WIDTH = 1.5


def compute_shingle_sets(
    texts: list[str], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, sorted ascending, and each hash's text index.

    A text with fewer than ``n_words`` words yields a single shingle containing all of them.
    """
    words = TokenizedTexts(texts, ascii_alphabet())
    hashes = words.hashes()
    n_remaining = get_remaining_lengths(words.offsets)
    shingles = hash_tuples(
        *(np.roll(hashes, -i) * (n_remaining > i) for i in range(n_words))
    )
    is_valid = (n_remaining >= n_words) | (np.diff(words.owners, prepend=-1) != 0)
    shingles = shingles[is_valid].view(np.int64)
    text_indices = words.owners[is_valid]
    for segment in np.split(
        shingles, np.searchsorted(text_indices, np.arange(1, len(texts)))
    ):
        segment.sort()
    is_new = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(shingles, prepend=0) != 0
    )
    return shingles[is_new], text_indices[is_new]


def cluster_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly
    linked rows. A text that is null or has no words is never linked. Duplicate rows are linked to
    each other, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. ``boundary`` overrides the join's cost-based choice without affecting the
    result.

    Counting links is quadratic in the size of a cluster of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and the cost is linear in the cluster size.
    """
    clusters = _assign_components(
        docs, n_words, JaccardThreshold(percent), count_links, boundary
    ).select(
        "row.doc_id", "n_shingles", col("head.doc_id").alias("component_id"), "n_links"
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id per component, unchanged, and all rows without words."""
    clusters = _assign_components(
        docs, n_words, JaccardThreshold(percent), count_all=False
    )
    linked = clusters.filter(col("n_links") > 0)
    row_counts = linked.groupBy(
        "row", (col("row") == col("head")).alias("is_head")
    ).count()
    duplicates = materialize_to_parquet(
        row_counts.filter(~col("is_head") | (col("count") > 1)), "surplus-rows"
    )
    # Exact duplicates of a component's head row share its key, so drop them all and add one back.
    key_col = make_unique_column_name(docs, "row")
    duplicate_head_keys = duplicates.filter("is_head").select(col("row").alias(key_col))
    deduplicated_heads = (
        docs.withColumn(key_col, row_key())
        .join(broadcast_if_small(duplicate_head_keys), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return anti_join_on_row_key(docs, duplicates).union(deduplicated_heads)


def _assign_components(
    docs: DataFrame,
    n_words: int,
    threshold: JaccardThreshold,
    count_all: bool,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``(row, n_shingles, n_links, head)``, where ``head`` is the component's first row."""
    texts = docs.select(row_key(), "text")
    summarise = partial(
        _summarise_shingles, n_words, _PROBE_WIDTH * (1 - threshold.percent / 100)
    )
    summary_schema = "set_id long, n_shingles long, probes array<long>"
    members = materialize_to_parquet(
        with_text_results(texts, summarise, summary_schema).drop("text"), "set-members"
    )
    sets = materialize_to_parquet(_deduplicate_sets(members), "distinct-sets")

    def build_shingle_arrays(texts: list[str]) -> list[pa.Array]:
        hashes, text_indices = compute_shingle_sets(texts, n_words)
        return [to_list_array(text_indices, len(texts), hashes)]

    is_candidate = col("n_unshared") <= threshold.slack(col("n_shingles"))
    candidate_keys = sets.filter(is_candidate).select("first.row", "set_id", "copies")
    candidates = with_text_results(
        texts.join(broadcast_if_small(candidate_keys), "row"),
        build_shingle_arrays,
        "elements array<long>",
    )
    shingle_sets = materialize_to_parquet(
        candidates.drop("row", "text"), "shingle-sets"
    )
    links = join_similar_sets(shingle_sets, threshold, boundary, count_all)
    return members.join(
        materialize_to_parquet(_cluster_sets(sets, links), "set-classes"),
        "set_id",
        "left",
    ).select(
        "row",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("head", "row").alias("head"),
    )


def _summarise_shingles(n_words: int, probe_share: float, texts: list[str]) -> list:
    shingles, text_indices = compute_shingle_sets(texts, n_words)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    set_ids = np.diff(np.concatenate([[0], np.cumsum(shingles)])[offsets])
    is_probe = shingles.view(np.uint64) < np.uint64(probe_share * 2**64)
    return [
        set_ids,
        np.diff(offsets),
        to_list_array(text_indices[is_probe], len(texts), shingles[is_probe]),
    ]


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return each non-empty set with its first row and a lower bound on its unshared shingles."""
    unshared_counts = (
        members.select("set_id", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter(col("set_id") == col("last"))
        .groupBy("set_id")
        .agg(count("*").alias("n_unshared"))
    )
    first_row = F.min(struct(col("row.doc_id").isNull().alias("lacks_id"), "row"))
    return (
        members.filter(col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles")
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .join(unshared_counts, "set_id", "left")
        .fillna({"n_unshared": 0})
    )


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Group sets into connected components and return ``(set_id, n_links, head)`` for each set."""
    roots = connected_components(links.select(col("set_id").alias("node"), "peer"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("partners"))
    linked = link_counts.join(roots.withColumnRenamed("node", "set_id"), "set_id")
    labelled = sets.join(linked, "set_id", "left").select(
        "set_id",
        "first",
        coalesce("root", "set_id").alias("root"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
    )
    labelled = with_salt(materialize_to_parquet(labelled, "set-components"), "set_id")
    heads = aggregate_salted(labelled, "root", {"head": (F.min, col("first"))})
    return labelled.join(heads, ["root", "salt"]).select(
        "set_id", "n_links", col("head.row").alias("head")
    )
