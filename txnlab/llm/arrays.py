"""NumPy utilities for hashing and ragged arrays.

A ragged array stores flat values and offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COUNT_BUFFER_SIZE = 1 << 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-distributed uint64 with SplitMix64, without collisions."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_tuples(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine equal-length unsigned arrays into one hash per position. Argument order matters."""
    combined = first.astype(np.uint64)
    for values in others:
        combined *= GOLDEN_RATIO_64
        combined += values
    return mix64(combined)


def hash_windows(values: np.ndarray, window_offsets: Iterable[int]) -> np.ndarray:
    """Hash the values at ``window_offsets`` from each position, zero-padding past the end."""
    window_offsets = list(window_offsets)
    padded = np.concatenate([values, np.zeros(max(window_offsets), values.dtype)])
    return hash_tuples(
        *(padded[offset : offset + len(values)] for offset in window_offsets)
    )


def bloom_slots(hashes: np.ndarray, slot_bits: int, probes: int) -> list[np.ndarray]:
    """Return, for each probe, every hash's index in a Bloom filter of ``2 ** slot_bits`` slots."""
    multipliers = mix64(np.arange(probes)) | np.uint64(1)
    shift = np.uint64(64 - slot_bits)
    return [
        ((hashes.view(np.uint64) * factor) >> shift).view(np.int64)
        for factor in multipliers
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the remaining list length at each value of a ragged array, including that value."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from values and their parent indices, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def to_ragged_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().to_numpy())


def count_hashes(chunks: Iterable[np.ndarray]) -> pa.Table:
    """Return each distinct 64-bit ``hash`` with its count ``n``, using a bounded buffer."""
    totals = pa.table({"hash": np.empty(0, np.int64), "n": np.empty(0, np.int64)})
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.int64))
        n_buffered += len(chunk)
        if n_buffered >= _COUNT_BUFFER_SIZE:
            totals = _merge_counts(totals, buffer)
            buffer = []
            n_buffered = 0
    return _merge_counts(totals, buffer) if buffer else totals


def _merge_counts(totals: pa.Table, chunks: list[np.ndarray]) -> pa.Table:
    counts = pa.table(
        list(np.unique(np.concatenate(chunks), return_counts=True)), ["hash", "n"]
    )
    grouped = pa.concat_tables([totals, counts]).group_by("hash", use_threads=False)
    return grouped.aggregate([("n", "sum")]).rename_columns(totals.column_names)
