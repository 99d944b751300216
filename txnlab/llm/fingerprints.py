"""Locality-sensitive similarity digests based on quartiles of hashed byte triplet counts.

A five-byte window slides over the UTF-8 text. Its last byte and each pair of the others form six
triplets, which are hashed into 256 buckets. The digest starts with three header bytes: the
log-scaled text length and the ratios of the two lower quartiles to the upper one. The body has two
bits per bucket, encoding the quartile of its count. A small edit changes few buckets' quartiles.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    conv,
    lit,
    shiftright,
    substring,
    transform,
    when,
)

from txnlab.llm.arrays import mix64
from txnlab.llm.tasks import with_text_results

N_BUCKETS = 256
# Digests of unrelated random bytes have a distance of about 420. Distances are capped at this value.
MAX_DISTANCE = 600

_WINDOW_BYTES = 5
_HEADER_BYTES = 3
_LENGTH_STEP = 1.25
_RATIO_STEPS = 15
_HEADER_WEIGHTS = (8, 4, 4)
_BLOCK_BYTES = 8192
_LOW_BITS_MASK = 0x55555555

# For each triplet, a mask that selects its bytes from a window and a multiplier that hashes them.
_TRIPLET_MASKS = np.array(
    [
        [sum(0xFF << 8 * offset for offset in (*pair, _WINDOW_BYTES - 1))]
        for pair in combinations(range(_WINDOW_BYTES - 1), 2)
    ],
    np.uint64,
)
_TRIPLET_MULTIPLIERS = mix64(_TRIPLET_MASKS) | np.uint64(1)


def count_triplets_by_bucket(content: bytes) -> np.ndarray:
    """Count the byte triplets in each hash bucket. The first windows are zero-padded."""
    padded = bytes(_WINDOW_BYTES - 1) + content + bytes(8 - _WINDOW_BYTES)
    windows = np.ndarray(len(content), "<u8", padded, strides=(1,))
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(content), _BLOCK_BYTES):
        triplets = windows[start : start + _BLOCK_BYTES].copy() & _TRIPLET_MASKS
        triplets *= _TRIPLET_MULTIPLIERS
        triplets >>= np.uint64(56)
        counts += np.bincount(triplets.view(np.int64).ravel(), minlength=N_BUCKETS)
    return counts


def compute_digests(texts: list[str]) -> list[str]:
    """Return the hex-encoded digest of each text."""
    contents = [text.encode() for text in texts]
    counts = np.array([count_triplets_by_bucket(content) for content in contents])
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    levels = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    body = levels.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1])
    log_lengths = [
        int(math.log(len(content) + 1, _LENGTH_STEP)) for content in contents
    ]
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    encoded = np.column_stack([log_lengths, ratios, body]).astype(np.uint8)
    return [row.tobytes().hex() for row in encoded]


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column ``name`` containing the digest of the full text in column ``text``.

    Texts of any length get a digest, and identical texts get identical digests. Null text gets the
    all-zero digest of the empty string. An existing column called ``name`` is replaced.
    """
    return with_text_results(
        docs, lambda texts: [compute_digests(texts)], f"`{name}` string", text
    )


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DISTANCE``; null if either is null.

    Each bucket contributes the absolute difference of its quartile levels, doubled if they are at
    opposite extremes. Each header byte contributes its absolute difference times its weight.
    """
    header_distance = sum(
        weight
        * F.abs(
            _read_digest_field(left, offset, 1) - _read_digest_field(right, offset, 1)
        )
        for offset, weight in enumerate(_HEADER_WEIGHTS)
    )
    word_pairs = transform(
        lit(list(range(_HEADER_BYTES, _HEADER_BYTES + N_BUCKETS // 4, 4))),
        lambda offset: array(
            _read_digest_field(left, offset, 4), _read_digest_field(right, offset, 4)
        ),
    )
    return aggregate(
        word_pairs,
        header_distance,
        lambda acc, pair: acc + _level_distance(pair[0], pair[1]),
        lambda distance: when(distance > MAX_DISTANCE, MAX_DISTANCE).otherwise(
            distance
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity score from 0 (maximum distance) to 1 (identical digests)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _read_digest_field(digest: Column, offset: Column | int, n_bytes: int) -> Column:
    return conv(substring(digest, 2 * offset + 1, 2 * n_bytes), 16, 10).cast("long")


def _level_distance(left: Column, right: Column) -> Column:
    """Sum the distances between sixteen pairs of packed two-bit quartile levels."""
    diff_bits = left.bitwiseXOR(right)
    low_diff = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high_diff = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    two_apart_mask = high_diff.bitwiseAND(bitwise_not(low_diff))
    extreme_mask = bitwise_not(left.bitwiseXOR(shiftright(left, 1)))
    opposite_mask = low_diff.bitwiseAND(high_diff).bitwiseAND(extreme_mask)
    return (
        bit_count(low_diff)
        + 2 * bit_count(two_apart_mask)
        + 5 * bit_count(opposite_mask)
    )
