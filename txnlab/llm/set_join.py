"""An exact, size-aware Jaccard self-join of sets of 64-bit hashes.

The join uses prefix filtering: with all sets sorted by ascending element frequency, two similar
sets have their first common elements within short prefixes. A *small* set enumerates the
two-element subsets of its prefix and uses them as join keys against other small sets. A *large* set
would have too many subsets, so it scans the posting lists of its prefix elements instead. A cost
model chooses the size boundary between the two.

Subsets and elements are both *signatures*. A signature's posting list is never expanded into
candidate pairs: lists with the same minimum set id go to the same *cell*. Cells are split into
*blocks*, and each pair of blocks is compared as a *tile* of bounded size. A tile outputs only the
link count and local connected component of each set.

Counting all links in a large cluster of near-duplicates is quadratic; finding the cluster is not.
When only components are needed, a preclustering pass self-joins random blocks of each oversized
cell. That connects most of such a cluster, so tiles between already connected sets can be skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from txnlab.llm.arrays import (
    to_ragged_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from txnlab.llm.components import connected_components
from txnlab.llm.tables import let, aggregate_salted, with_salt
from txnlab.runtime import materialize_to_parquet
from txnlab.workers import distribute_library

# Performance tuning only; these values do not affect the result.
_SIGNATURE_COST = (
    64  # Shuffling one signature costs about as much as scanning this many entries.
)
_MAX_SMALL_SET_SIZE = 512
_CELL_SETS, _CELL_ELEMENTS = 64, 50_000
_BLOCK_SETS, _BLOCK_ELEMENTS = 384, 1_000_000
_PRECLUSTERING_ROUNDS = 2

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, as a percentage, for two sets to be linked."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("the similarity must be above 50 and at most 100 percent")

    def slack(self, size: Column) -> Column:
        """Return how many elements of a set of this size may be missing from a matching set."""
        return floor(size * (100 - self.percent) / 100)

    def is_met(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Return whether the given intersection and union sizes meet the threshold."""
        return 100 * intersection >= self.percent * union


def join_similar_sets(
    sets: DataFrame,
    threshold: JaccardThreshold,
    boundary: int | None = None,
    count_all: bool = True,
) -> DataFrame:
    """Self-join the materialized table ``(set_id, copies, elements)`` on Jaccard similarity.

    Distinct ids must identify distinct sets. Returns rows ``(set_id, peer, n_links)``: the edges
    ``(set_id, peer)`` form the same components as the full link graph, and a set's ``n_links`` sum
    to the total ``copies`` of its matches. Sets of up to ``boundary`` elements count as small.

    If ``count_all`` is false, the components are the same, but sets known to be connected are not
    compared, so ``n_links`` only indicates that a set has at least one link.
    """
    distribute_library(sets.sparkSession)
    sorted_sets = materialize_to_parquet(
        _sort_elements_by_frequency(sets), "ordered-sets"
    )
    if boundary is None:
        boundary = choose_size_boundary(sorted_sets, threshold)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold, boundary, count_all)

    def verify_candidates(block_assignments: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(block_assignments, sorted_sets).groupBy(
            "cell", "low", "high"
        )
        return materialize_to_parquet(
            tiles.applyInArrow(join_tile, "set_id long, peer long, n_links long"),
            "links",
        )

    postings = sorted_sets.select(
        "set_id", "size", inline(_signatures(threshold, boundary))
    )
    members = _assign_cells(with_salt(postings, "set_id"), sorted_sets, threshold)
    if count_all:
        unclustered_columns = {
            "root": col("set_id"),
            "group": _group_key(lit(None).cast("long")),
        }
        return verify_candidates(
            _assign_blocks(members.withColumns(unclustered_columns))
        )
    precluster_links = verify_candidates(_assign_preclustering_blocks(members))
    roots = connected_components(
        precluster_links.select(col("set_id").alias("node"), "peer")
    )
    return verify_candidates(_assign_blocks(_with_groups(members, roots))).union(
        precluster_links
    )


def choose_size_boundary(sorted_sets: DataFrame, threshold: JaccardThreshold) -> int:
    """Return the size cutoff that maximizes the savings of subset enumeration over list scans."""
    size, n_sets = col("size"), col("count")
    prefix_length = threshold.slack(size) + 1
    prefix_elements = sorted_sets.select(
        least(size, lit(_MAX_SMALL_SET_SIZE + 1)).alias("size"),
        explode(F.slice("elements", 1, prefix_length)).alias("element"),
    )
    scan_cost = _SIGNATURE_COST + F.sum(n_sets).over(Window.partitionBy("element"))
    enumeration_cost = _SIGNATURE_COST * (prefix_length + 1) / 2
    savings_by_size = (
        prefix_elements.groupBy("element", "size")
        .count()
        .withColumn("saving", n_sets * (scan_cost - enumeration_cost))
        .filter(size <= _MAX_SMALL_SET_SIZE)
        .groupBy("size")
        .sum("saving")
        .collect()
    )
    sizes, savings = zip((0, 0.0), *sorted(savings_by_size))
    return sizes[np.argmax(np.cumsum(savings))]


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's elements by the number of sets that contain them, rarest first."""
    entries = sets.select("set_id", "copies", explode("elements").alias("element"))
    counts = entries.groupBy("element").count()
    # Materialize the counts as a separate table so that the join can split skewed elements.
    shared_counts = materialize_to_parquet(
        counts.filter(col("count") > 1), "shared-elements"
    )
    ranked_elements = sort_array(collect_set(struct("count", "element")))
    return (
        entries.join(shared_counts, "element", "left")
        .groupBy("set_id", "copies")
        .agg(ranked_elements["element"].alias("elements"))
        .withColumn("size", F.size("elements").cast("long"))
    )


def _signatures(threshold: JaccardThreshold, boundary: int) -> Column:
    """Build a set's ``(signature, seeks)`` postings. All are indexed; ``seeks`` marks the probes."""
    size = col("size")
    is_large = size > boundary

    def make_posting(signature: Column, is_probe: Column) -> Column:
        return struct(signature.alias("signature"), is_probe.alias("seeks"))

    def enumerate_pairs(prefix: Column) -> Column:
        def pair_with_preceding(second: Column, index: Column) -> Column:
            preceding = F.slice(prefix, 1, index)
            return transform(
                preceding,
                lambda first: make_posting(first.bitwiseXOR(second), lit(True)),
            )

        return flatten(transform(prefix, pair_with_preceding))

    element_postings = transform(
        F.slice("elements", 1, threshold.slack(size) + 1),
        lambda element: make_posting(element, is_large),
    )
    pair_postings = let(
        F.slice("elements", 1, threshold.slack(size) + 2), enumerate_pairs
    )
    can_match_large_set = 100 * size >= threshold.percent * (boundary + 1)
    return (
        when(is_large, element_postings)
        .when(can_match_large_set, concat(pair_postings, element_postings))
        .otherwise(pair_postings)
    )


def _assign_cells(
    postings: DataFrame, sorted_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each signature to one cell, and collect the ``signatures`` per cell and set.

    The cell is derived from the signature's minimum set id. Near-duplicates share most signatures,
    so a set is shuffled to only a few cells regardless of its prefix length.
    """
    n_sets, n_elements = sorted_sets.agg(count("*"), F.sum("size")).first()
    n_cells = math.ceil(max(1, n_sets / _CELL_SETS, (n_elements or 0) / _CELL_ELEMENTS))
    aggregations = {
        "pivot": (F.min, col("set_id")),
        "n_sets": (F.sum, lit(1)),
        "sought": (F.max, col("seeks")),
        "least": (F.min, col("size")),
        "most": (F.max, col("size")),
    }
    passes_size_filter = threshold.is_met(col("least"), col("most"))
    has_candidates = when(col("n_sets") == 2, passes_size_filter).otherwise(
        col("n_sets") > 2
    )
    signature_cells = (
        aggregate_salted(postings, "signature", aggregations)
        .filter(col("sought") & has_candidates)
        .select("signature", "salt", pmod("pivot", lit(n_cells)).alias("cell"))
    )
    return materialize_to_parquet(
        postings.join(signature_cells, ["signature", "salt"])
        .groupBy("cell", "set_id", "salt", "size")
        .agg(collect_list("signature").alias("signatures")),
        "cell-members",
    )


def _count_blocks() -> Column:
    """Return the number of blocks needed for ``n`` sets with ``load`` elements in total."""
    # A set is replicated once per block, so block size grows with the cell, up to a memory limit.
    balanced_count = least(col("n") / _BLOCK_SETS, sqrt(8 * col("n") / _BLOCK_SETS))
    return ceil(greatest(balanced_count, col("load") / _BLOCK_ELEMENTS))


def _assign_preclustering_blocks(members: DataFrame) -> DataFrame:
    """Split each oversized cell into random blocks once per round. Blocks are only self-joined."""
    cell_stats = aggregate_salted(
        members, "cell", {"n": (F.sum, lit(1)), "load": (F.sum, col("size"))}
    )
    n_blocks = col("n_blocks")
    round_index = col("deal")
    oversized_cells = cell_stats.withColumn("n_blocks", _count_blocks()).filter(
        n_blocks > 1
    )
    return (
        members.join(oversized_cells, ["cell", "salt"])
        .withColumn("deal", explode(lit(list(range(_PRECLUSTERING_ROUNDS)))))
        .withColumn(
            "block",
            round_index * n_blocks
            + pmod(xxhash64("cell", "set_id", round_index), n_blocks),
        )
        .withColumns({"meets": array("block"), "root": col("set_id")})
    )


def _group_key(root: Column) -> Column:
    """Build a null-safe join key for a group by wrapping its root in a struct."""
    return struct(root.alias("root"))


def _with_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's component ``root``; components exceeding one block get their own ``group``."""
    members_with_roots = (
        members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
        .withColumn("part", struct("cell", "root"))
    )
    members_with_roots = materialize_to_parquet(members_with_roots, "rooted-members")
    stats = aggregate_salted(
        members_with_roots, "part", {"n": (F.sum, lit(1)), "load": (F.sum, col("size"))}
    )
    large_groups = stats.filter(_count_blocks() > 1).select(
        "part", "salt", lit(True).alias("is_large")
    )
    flagged = members_with_roots.join(
        materialize_to_parquet(large_groups, "large-groups"), ["part", "salt"], "left"
    )
    return flagged.withColumn("group", _group_key(when(col("is_large"), col("root"))))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Split each group in a cell into blocks, and list the blocks to compare with in ``meets``.

    A ``block`` is compared with every block in its cell, except those with the same non-null
    group root, whose sets are already connected.
    """
    cell_window = Window.partitionBy("cell")
    group_window = Window.partitionBy("cell", "group")
    first_block = col("first")
    n_group_blocks = col("n_own")
    deduped_block_count = when(col("salt") == col("least_salt"), n_group_blocks)
    layout = (
        members.groupBy("cell", "group", "salt")
        .agg(count("*").alias("n"), F.sum("size").alias("load"))
        .repartition("cell")
        .withColumns({name: F.sum(name).over(group_window) for name in ("n", "load")})
        .withColumns(
            {"n_own": _count_blocks(), "least_salt": F.min("salt").over(group_window)}
        )
        .withColumn(
            "first",
            F.sum(deduped_block_count).over(cell_window.orderBy("group"))
            - n_group_blocks,
        )
        .withColumn("n_blocks", F.sum(deduped_block_count).over(cell_window))
    )

    def block_range(start: Column, end: Column) -> Column:
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    n_skipped = when(col("group.root").isNull(), 0).otherwise(n_group_blocks)
    return members.join(layout, ["cell", "group", "salt"]).withColumns(
        {
            "block": first_block + pmod(xxhash64("cell", "set_id"), n_group_blocks),
            "meets": concat(
                block_range(lit(0), first_block),
                block_range(first_block + n_skipped, col("n_blocks")),
            ),
        }
    )


def _replicate_to_tiles(
    block_assignments: DataFrame, sorted_sets: DataFrame
) -> DataFrame:
    """Replicate each set to one tile ``(cell, low, high)`` per block listed in its ``meets``."""
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return (
        block_assignments.join(sorted_sets.drop("size"), "set_id")
        .withColumn("other", explode("meets"))
        .select(
            "cell",
            low,
            high,
            "block",
            "set_id",
            "root",
            "copies",
            "signatures",
            "elements",
        )
    )


class _InvertedIndex:
    """An inverted index from each signature to the sets in a tile that have it."""

    def __init__(self, signatures: pa.ChunkedArray) -> None:
        self._signatures, self._offsets = to_ragged_array(signatures)
        _, self._lists, self._lengths = np.unique(
            self._signatures, return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(self._lengths)
        self._entries = get_parent_indices(self._offsets)[np.argsort(self._lists)]

    def signatures(self, set_index: int) -> np.ndarray:
        return self._signatures[self._offsets[set_index] : self._offsets[set_index + 1]]

    def scan(self, set_index: int) -> np.ndarray:
        """Return the sorted indices of the sets that share a signature with the given set."""
        list_ids = self._lists[self._offsets[set_index] : self._offsets[set_index + 1]]
        postings = self._entries[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]
        return np.flatnonzero(np.bincount(postings))


def _join_tile(
    tile: pa.Table, threshold: JaccardThreshold, boundary: int, count_all: bool
) -> pa.Table:
    """Verify the candidate pairs within one block or between two blocks.

    With ``count_all``, a link is counted only in the cell that owns the signature of its first
    common elements. This avoids double counting pairs that are compared in several cells.
    """
    tile = tile.sort_by("block")
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    elements, offsets = to_ragged_array(tile["elements"])
    unique_elements, codes = np.unique(elements, return_inverse=True)
    sizes = np.diff(offsets)
    inverted_index = _InvertedIndex(tile["signatures"])
    high_block_start = np.searchsorted(blocks, tile["high"][0].as_py())
    last_probe_by_code = np.full(len(unique_elements), -1, np.int32)
    peers = tile["root"].to_numpy().copy()
    n_links = np.zeros(len(ids), np.int64)
    for probe in np.flatnonzero(blocks == tile["low"][0].as_py()):
        candidates = inverted_index.scan(probe)
        candidates = candidates[candidates >= max(probe + 1, high_block_start)]
        if not count_all:
            candidates = candidates[peers[candidates] != peers[probe]]
        max_overlaps = np.minimum(sizes[candidates], sizes[probe])
        candidates = candidates[
            threshold.is_met(
                max_overlaps, sizes[candidates] + sizes[probe] - max_overlaps
            )
        ]
        if not len(candidates):
            continue
        last_probe_by_code[codes[offsets[probe] : offsets[probe + 1]]] = probe
        positions = concat_ranges(offsets[candidates], sizes[candidates])
        common_positions = positions[last_probe_by_code[codes[positions]] == probe]
        starts = np.searchsorted(common_positions, offsets[candidates])
        overlaps = np.diff(starts, append=len(common_positions))
        is_match = threshold.is_met(
            overlaps, sizes[probe] + sizes[candidates] - overlaps
        )
        candidates = candidates[is_match]
        starts = starts[is_match]
        if count_all:
            both_small = np.maximum(sizes[candidates], sizes[probe]) <= boundary
            signatures = (
                elements[common_positions[starts]]
                ^ elements[common_positions[starts + 1]] * both_small
            )
            candidates = candidates[
                np.isin(signatures, inverted_index.signatures(probe))
            ]
        n_links[probe] += copies[candidates].sum()
        n_links[candidates] += copies[probe]
        roots_to_merge = np.append(peers[candidates], peers[probe])
        if roots_to_merge.min() < roots_to_merge.max():
            peers[np.isin(peers, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )
