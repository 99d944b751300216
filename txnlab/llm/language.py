"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, one bit per language in each slot, so ANDing a few lookups gives all languages that
contain an n-gram. A text is assigned the language that matches the most n-grams, after correcting
for each filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from txnlab.llm.arrays import (
    bloom_slots,
    hash_windows,
    get_parent_indices,
    get_remaining_lengths,
    count_hashes,
)
from txnlab.llm.tables import make_unique_column_name, valid_text_or_empty
from txnlab.llm.tasks import iter_text_slices, with_text_results
from txnlab.llm.words import CharKind, to_code_points, folded_alphabet
from txnlab.runtime import literal_table, materialize_to_parquet
from txnlab.workers import distribute_library

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
NGRAM_LENGTHS = (3, 5)
BLOOM_PROBES = 3
SLOTS_PER_NGRAM = 8
MIN_SLOT_BITS = 21

# All probes of an n-gram fall in one block of slots, so tasks can build a filter in parallel.
_BLOCK_BITS = 16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def hash_character_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram length.

    Letters are lowercased, and everything between two words is collapsed to a single separator.
    """
    code_points, offsets = to_code_points(texts)
    letters = folded_alphabet(CharKind.MARK).take(code_points)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    letters = letters[keep_indices]
    offsets = np.searchsorted(keep_indices, offsets)
    text_indices = get_parent_indices(offsets)
    remaining_lengths = get_remaining_lengths(offsets)
    for length in NGRAM_LENGTHS:
        in_bounds = remaining_lengths >= length
        yield hash_windows(letters, range(length))[in_bounds], text_indices[in_bounds]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. ``masks`` has one row of bits per slot."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language."""
        slot_bits = len(self.masks).bit_length() - 1
        n_bytes = self.masks.shape[1]
        hits = np.zeros((len(texts), n_bytes, 8))
        totals = np.zeros(len(texts))
        for ngrams, text_indices in hash_character_ngrams(texts):
            first_probe, *other_probes = _hash_to_slots(ngrams, slot_bits)
            matches = self.masks.take(first_probe, axis=0)
            for slots in other_probes:
                matches &= self.masks.take(slots, axis=0)
            for byte in range(n_bytes):
                pattern_counts = np.bincount(
                    text_indices * 256 + matches[:, byte], minlength=256 * len(texts)
                )
                hits[:, byte] += pattern_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            totals += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and the fraction of n-grams that match it."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = [
            self.languages[best_index] if text_has_letter else UNDETERMINED
            for best_index, text_has_letter in zip(scores.argmax(axis=1), has_letter)
        ]
        return predictions, scores.max(axis=1) * has_letter


def fit_language_filters(
    labelled_docs: DataFrame, min_ratio: float = 0.1, slot_bits: int | None = None
) -> LanguageFilters:
    """Build per-language Bloom filters from the ``text`` of all rows with a non-null ``lang``.

    An n-gram, however rare, is added to a language's filter if its relative frequency there is at
    least ``min_ratio`` times that in any other language. This excludes quotations and mislabelled
    texts. The filters scale with the corpus, to at least ``SLOTS_PER_NGRAM`` bits per distinct
    n-gram of the language with the most. Setting ``slot_bits`` fixes their size at
    ``2 ** slot_bits`` bits instead, which affects only the false positive rate.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = labelled_docs.sparkSession
    distribute_library(spark)
    ngram_counts = materialize_to_parquet(
        labelled_docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), valid_text_or_empty().alias("text"))
        .mapInArrow(_count_ngrams, "hash long, n long, lang string")
        .groupBy("lang", "hash")
        .agg(F.sum("n").alias("n")),
        "language-grams",
    )
    lang_stats = ngram_counts.groupBy("lang").agg(
        F.sum("n").alias("total"), count("*").alias("n_grams")
    )
    totals = lang_stats.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if slot_bits is None:
        n_slots = SLOTS_PER_NGRAM * max((row.n_grams for row in totals), default=1)
        slot_bits = max((n_slots - 1).bit_length(), MIN_SLOT_BITS)
    block_bits, start_mask = _get_block_layout(slot_bits)

    def build_block(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << block_bits, bool)
        bits[
            np.concatenate(
                bloom_slots(group["hash"].to_numpy(), block_bits, BLOOM_PROBES)
            )
        ] = True
        packed = pa.array([np.packbits(bits).tobytes()])
        return group.select(["lang", "start"])[:1].append_column("bits", packed)

    relative_freq = col("n") / col("total")
    blocks = (
        ngram_counts.join(
            broadcast(literal_table(spark, totals, lang_stats.schema)), "lang"
        )
        .withColumn("highest", F.max(relative_freq).over(Window.partitionBy("hash")))
        .filter(relative_freq >= min_ratio * col("highest"))
        .select("lang", "hash", col("hash").bitwiseAND(start_mask).alias("start"))
        .groupBy("lang", "start")
        .applyInArrow(build_block, "lang string, start long, bits binary")
        .collect()
    )
    return _assemble_filters([row.lang for row in totals], blocks, slot_bits)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of n-grams matching the predicted language.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if no language was
    learned. Ties go to the language with more training text. Only the text is used, so null ids and
    duplicate rows need no special handling. Existing columns with the output names are replaced.
    """
    return with_text_results(docs, filters.predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score`` in a learned language, unchanged.

    If no language was learned, texts cannot be scored, so every text containing a letter is kept.
    """
    if not filters.languages:
        return docs.filter(valid_text_or_empty().rlike(r"\p{L}"))
    lang_col = make_unique_column_name(docs, "lang_pred")
    score_col = make_unique_column_name(docs, "score")
    scored_docs = with_text_results(
        docs, filters.predict, f"{lang_col} string, {score_col} double"
    )
    is_accepted = (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return scored_docs.filter(is_accepted).drop(lang_col, score_col)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = count_hashes(
                ngrams
                for text_slice in iter_text_slices(texts)
                for ngrams, _ in hash_character_ngrams(text_slice)
            )
            yield from counts.append_column(
                "lang", pa.repeat(lang, len(counts))
            ).to_batches()


def _get_block_layout(slot_bits: int) -> tuple[int, int]:
    """Return the bit width of an in-block slot index and the mask giving a hash's block start."""
    block_bits = min(slot_bits, _BLOCK_BITS)
    return block_bits, (1 << slot_bits) - (1 << block_bits)


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    block_bits, start_mask = _get_block_layout(slot_bits)
    block_starts = ngrams.view(np.int64) & start_mask
    return [
        block_starts + slots for slots in bloom_slots(ngrams, block_bits, BLOOM_PROBES)
    ]


def _assemble_filters(
    ranked_langs: list[str], blocks: list[Row], slot_bits: int
) -> LanguageFilters:
    langs_with_blocks = {block.lang for block in blocks}
    languages = tuple(lang for lang in ranked_langs if lang in langs_with_blocks)
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    masks = np.zeros((1 << slot_bits, -(-len(languages) // 8)), np.uint8)
    n_set_bits = np.zeros(len(languages))
    for lang, start, packed in blocks:
        index, bits = lang_to_index[lang], np.unpackbits(
            np.frombuffer(packed, np.uint8)
        )
        masks[start : start + len(bits), index // 8] |= bits << (7 - index % 8)
        n_set_bits[index] += np.count_nonzero(bits)
    return LanguageFilters(languages, masks, (n_set_bits / len(masks)) ** BLOOM_PROBES)
