"""Pack document pieces into training sequences, with per-partition optimality bounds.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Dual
feasible functions give a lower bound on its sequence count; a partition that meets the bound is
certified optimal and final. The others reshuffle their partially filled sequences for repacking.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from txnlab.llm.tables import make_unique_column_name
from txnlab.runtime import materialize_to_parquet
from txnlab.workers import distribute_library

_ROUNDING_FUNCTIONS = 64
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, filled boolean, "
    "partition long, n_sequences long, lower_bound long, n_saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces`` with their ``sequence_id`` and ``offset``, plus per-partition statistics.

    ``certificates`` has columns ``(exchange, partition, n_sequences, lower_bound)``; exchange 0 is
    the initial packing.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return ``(sequence_id, doc_ids, offsets, ids)``. Pieces need a binary ``ids`` column."""
        parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        ids = aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
                ids.alias("ids"),
            )
        )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing the longest first in the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask, n_bins = (
        0,
        0,
    )  # Bit r of the mask is set while some bin has free space r.
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function reweights items so that any set that fits in a bin still weighs at most
    one, which makes the total weight a bound. Two families by Fekete and Schepers are evaluated:
    one rounds weights down to multiples of 1/k; the other ignores items below a threshold and
    counts items that leave less free space than the threshold as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    k = np.arange(1, _ROUNDING_FUNCTIONS + 1)[:, None]
    quotients, remainders = np.divmod((k + 1) * sizes, capacity)
    rounded_totals = (
        np.where(remainders == 0, k * quotients, (k + 1) * quotients) @ counts
    )
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cum_volume = np.cumsum(counts * sizes)
    cum_counts = np.cumsum(counts)
    medium_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    n_large = len(lengths) - cum_counts[capacity - thresholds]
    rounding_bounds = -(-rounded_totals // (k * (k + 1)).ravel())
    threshold_bounds = n_large - (-medium_volume // capacity)
    return int(max(rounding_bounds.max(), threshold_bounds.max()))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 20_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign every row of ``pieces`` to a sequence of at most ``capacity`` tokens.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Duplicate
    rows are placed separately, and empty input yields no sequences. Offsets are contiguous from 0.
    Other columns pass through without affecting the packing, except that ``sequence_id`` and
    ``offset`` are overwritten. A task packs about ``partition_size`` pieces at a time. Exchanges
    stop early once every partition meets its lower bound or an exchange saves no sequences.
    """
    distribute_library(pieces.sparkSession)
    item_col = make_unique_column_name(pieces, "item")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        item_col, monotonically_increasing_id()
    )
    materialized = materialize_to_parquet(indexed, "pieces")
    is_invalid = ~col("length").between(1, capacity).eqNullSafe(True)
    n_pending, n_invalid = materialized.agg(count("*"), count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    # Start each piece in its own sequence, so the initial packing runs like any other exchange.
    pending_items = materialized.select(
        col(item_col).alias("item"),
        col("length").cast("long"),
        col(item_col).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    is_pending = (col("n_sequences") > col("lower_bound")) & ~col("filled")
    finalized, certificates = [], []
    for exchange in range(max_exchanges + 1):
        packed = _shuffle_and_repack(
            pending_items, capacity, max(1, -(-n_pending // partition_size)), exchange
        )
        finalized.append(packed.filter(~is_pending))
        certificates.append(
            packed.select(
                lit(exchange).alias("exchange"),
                "partition",
                "n_sequences",
                "lower_bound",
            ).distinct()
        )
        pending_items = packed.filter(is_pending)
        n_pending, max_saved = packed.agg(
            count_if(is_pending), F.max("n_saved")
        ).first()
        if not n_pending or not max_saved:
            break
    placements = reduce(DataFrame.union, finalized, pending_items).select(
        col("item").alias(item_col), "sequence_id", "offset"
    )
    return PackingResult(
        materialized.join(placements, item_col).drop(item_col),
        reduce(DataFrame.union, certificates),
    )


def _shuffle_and_repack(
    items: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Repartition by sequence and repack each partition, unless that would use more sequences."""

    def repack(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item_ids = table["item"].to_numpy()
        lengths = table["length"].to_numpy()
        _, old_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if bins.max() > old_bins.max():
            bins = old_bins
            offsets = table["offset"].to_numpy()
        # Use the first item's id as the sequence id, since it is unique across partitions.
        _, first_indices = np.unique(bins, return_index=True)
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": item_ids[first_indices][bins],
                "offset": offsets,
                "filled": (np.bincount(bins, lengths) == capacity)[bins],
                "partition": table["partition"],
                "n_sequences": np.full(len(item_ids), len(first_indices)),
                "lower_bound": np.full(len(item_ids), lower_bound(lengths, capacity)),
                "n_saved": np.full(len(item_ids), old_bins.max() - bins.max()),
            }
        )

    partition_id = pmod(xxhash64("sequence_id", lit(seed)), lit(n_partitions))
    partitioned = items.select(
        "item", "length", "sequence_id", "offset", partition_id.alias("partition")
    )
    return materialize_to_parquet(
        partitioned.groupBy("partition").applyInArrow(repack, _PLACEMENT_SCHEMA),
        "placements",
    )
