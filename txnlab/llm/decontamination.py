"""Detect benchmark contamination in training documents using spaced seeds.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there. Document seeds are joined with benchmark item seeds, and the two
texts are aligned and compared word by word around each hit. Words are lowercased runs of letters
and digits, so matching ignores case, spacing and punctuation.

A Bloom filter of the item seeds prunes almost all of the corpus before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from txnlab.llm.arrays import (
    to_list_array,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    get_remaining_lengths,
)
from txnlab.llm.tables import (
    join_on_row_key,
    broadcast_if_small,
    let,
    row_key,
    sub_array,
    anti_join_on_row_key,
)
from txnlab.llm.tasks import with_text_results
from txnlab.llm.words import TokenizedTexts
from txnlab.runtime import materialize_to_parquet

_BLOOM_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 29
_BLOOM_PROBES = 4
_REGION_WORDS = 256
_SEEDS_TYPE = "array<struct<seed: long, place: long>>"
_REGIONS_SCHEMA = (
    "regions array<struct<first_word: long, words: array<long>, starts: array<long>, "
    f"ends: array<long>, seeds: {_SEEDS_TYPE}>>"
)


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seeds for overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    For every mismatch pattern, at least one of the ``masks`` must match, so no overlap is missed.
    """

    masks: tuple[str, ...] = ("11111", "111101", "111011", "110111")
    window: int = 13
    substitutions: int = 3

    def __post_init__(self) -> None:
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError("these masks would miss some overlaps")

    def tolerance(self, length: int) -> int:
        """Return how many mismatches in ``length`` words the masks are guaranteed to tolerate.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        placements = [
            {start + position for position in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for n_mismatches in range(self.substitutions + 1):
            for mismatches in combinations(range(length), n_mismatches):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    return n_mismatches - 1
        return self.substitutions

    def seeds(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seed hashes and their starting word indices for each mask."""
        remaining_lengths = get_remaining_lengths(offsets)
        for mask_index, mask in enumerate(self.masks):
            starts = np.flatnonzero(remaining_lengths >= len(mask))
            yield hash_windows(hashes, _get_mask_positions(mask))[starts].view(
                np.int64
            ) ^ mask_index, starts


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Return ``(row, item_id, start, end, n_words)`` for each alignment with a verified overlap.

    ``start`` and ``end`` are code point offsets in the document, and ``n_words`` counts matching
    words. An item shorter than the window must match in full, within the tolerance for its length;
    an item that is null or shorter than every mask matches nothing. Items with identical words are
    deduplicated, keeping the smallest ``item_id``.
    """
    family = family or SeedFamily()
    hashed_items = with_text_results(
        benchmark.select("item_id", "text"),
        partial(_hash_items, family),
        f"item_words array<long>, seeds {_SEEDS_TYPE}",
    )
    items = materialize_to_parquet(
        hashed_items.groupBy("item_words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("item_words")),
        "benchmark-items",
    )
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    find_regions = partial(
        _find_candidate_regions, family, _build_bloom_filter(item_seeds)
    )
    regions = materialize_to_parquet(
        with_text_results(docs.select(row_key(), "text"), find_regions, _REGIONS_SCHEMA)
        .select("row", inline_outer("regions"))
        .filter(col("first_word").isNotNull()),
        "suspect-regions",
    )
    alignments = (
        regions.select("row", "first_word", inline("seeds"))
        .join(broadcast_if_small(item_seeds), "seed")
        .select(
            "row",
            "first_word",
            "item",
            (col("place") - col("item_place")).alias("shift"),
        )
        .distinct()
        .join(regions.drop("seeds"), ["row", "first_word"])
        .join(items.drop("seeds"), "item")
    )
    # Grouping directly by item would reuse the join's partitioning and prevent splitting skewed keys.
    position = col("place")
    alignment = struct("item", "shift").alias("alignment")
    return (
        alignments.withColumn("place", explode(_find_verified_positions(family)))
        .groupBy("row", "item_id", alignment)
        .agg(
            F.min(get("starts", position)).alias("start"),
            F.max(get("ends", position)).alias("end"),
            size(collect_set(col("first_word") + position)).alias("n_words"),
        )
        .drop("alignment")
    )


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Add an ``overlaps`` column: an array of ``(start, end, item_id, n_words)`` in text order.

    The array is empty for clean, null or empty texts, and for all rows if the benchmark is empty.
    Rows with null or duplicate ids are matched on their own text. An existing ``overlaps`` column
    is replaced.
    """
    overlap = struct("start", "end", "item_id", "n_words")
    overlaps_by_row = (
        find_overlaps(docs, benchmark, family)
        .groupBy("row")
        .agg(array_sort(collect_list(overlap)).alias("overlaps"))
    )
    return join_on_row_key(docs, overlaps_by_row).withColumn(
        "overlaps", coalesce("overlaps", array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the rest unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, family).select("row").distinct()
    return anti_join_on_row_key(
        docs, materialize_to_parquet(contaminated_keys, "contaminated")
    )


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, as bytes. Hitting the size cap only adds false positives."""
    target_bits = 1 << (_BLOOM_BITS_PER_SEED * max(item_seeds.count(), 1)).bit_length()
    n_bits = min(target_bits, _MAX_FILTER_BITS)
    seed = col("seed")
    slots = [
        (seed.bitwiseAND(n_bits - 1) + probe * shiftright(seed, 32)).bitwiseAND(
            n_bits - 1
        )
        for probe in range(_BLOOM_PROBES)
    ]
    sparse_bitmap = (
        item_seeds.select(explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _apply_bloom_filter(
    seed_filter: np.ndarray, seeds: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for probe in range(_BLOOM_PROBES):
        slots = (seeds + probe * (seeds >> 32)) & (8 * len(seed_filter) - 1)
        hit_indices = np.flatnonzero(seed_filter[slots >> 3] >> (slots & 7) & 1)
        seeds = seeds[hit_indices]
        starts = starts[hit_indices]
    return seeds, starts


def _sort_seeds_by_position(
    words: TokenizedTexts, seeds_by_mask: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[pa.StructArray, np.ndarray]:
    """Merge the seeds of all masks and sort them by position.

    Return ``(seed, place)`` structs, where ``place`` is the word position within the text, and
    each seed's starting word index within the batch.
    """
    seeds, starts = map(np.concatenate, zip(*seeds_by_mask))
    order = np.argsort(starts, kind="stable")
    seeds, starts = seeds[order], starts[order]
    positions = starts - words.offsets[words.owners[starts]]
    return pa.StructArray.from_arrays([seeds, positions], ["seed", "place"]), starts


def _hash_items(family: SeedFamily, texts: list[str]) -> list[pa.Array]:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    seeds, starts = _sort_seeds_by_position(
        words, list(family.seeds(hashes, words.offsets))
    )
    return [
        to_list_array(words.owners, len(texts), hashes.view(np.int64)),
        to_list_array(words.owners[starts], len(texts), seeds),
    ]


def _find_candidate_regions(
    family: SeedFamily, seed_filter: np.ndarray, texts: list[str]
) -> list[pa.Array]:
    """Group each text's Bloom filter hits into regions, padded by a window of words on each side."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    hits_by_mask = [
        _apply_bloom_filter(seed_filter, *mask_seeds)
        for mask_seeds in family.seeds(hashes, words.offsets)
    ]
    seeds, hits = _sort_seeds_by_position(words, hits_by_mask)
    text_indices = words.owners[hits]
    text_starts = words.offsets[text_indices]
    block_starts = hits - (hits - text_starts) % _REGION_WORDS
    is_region_start = (np.diff(block_starts, prepend=-1) != 0) | (
        np.diff(hits, prepend=0) > 2 * family.window
    )
    hit_offsets = np.append(np.flatnonzero(is_region_start), len(hits))
    first_indices = hit_offsets[:-1]
    last_indices = hit_offsets[1:] - 1
    starts = np.maximum(hits[first_indices] - family.window, text_starts[first_indices])
    ends = np.minimum(
        hits[last_indices] + family.window,
        words.offsets[text_indices[last_indices] + 1],
    )
    word_indices = concat_ranges(starts, ends - starts)
    offsets = lengths_to_offsets(ends - starts)
    word_columns = (hashes[word_indices].view(np.int64), *words.spans(word_indices))
    regions = pa.StructArray.from_arrays(
        [
            starts - text_starts[first_indices],
            *(pa.ListArray.from_arrays(offsets, values) for values in word_columns),
            pa.ListArray.from_arrays(hit_offsets, seeds),
        ],
        ["first_word", "words", "starts", "ends", "seeds"],
    )
    return [to_list_array(text_indices[first_indices], len(texts), regions)]


def _find_verified_positions(family: SeedFamily) -> Column:
    """Return the region positions matching the aligned item, in windows within the mismatch limit."""
    item_start = (col("shift") - col("first_word")).cast("int")
    start = greatest(item_start, lit(0))
    end = least(item_start + size("item_words"), size("words"))
    window = least(size("item_words"), lit(family.window))
    max_mismatches = get(
        lit([family.tolerance(n) for n in range(family.window + 1)]), window
    )

    def position_if_match(position: Column) -> Column:
        return when(
            get("words", position) == get("item_words", position - item_start), position
        )

    def collect_verified_positions(positions: Column) -> Column:
        windows = transform(
            sequence(lit(0), size(positions) - window),
            lambda offset: array_compact(sub_array(positions, offset, offset + window)),
        )
        matching_windows = F.filter(
            windows, lambda matches: size(matches) >= window - max_mismatches
        )
        return array_distinct(flatten(matching_windows))

    match_positions = transform(sequence(start, end - 1), position_if_match)
    return when(end - start >= window, let(match_positions, collect_verified_positions))
