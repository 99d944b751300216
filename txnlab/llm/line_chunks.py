"""Deduplicate runs of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each strict local minimum.
A boundary depends only on the few lines around it, so a passage is split the same way wherever it
appears, and its interior chunks match across the corpus. Chunks average three lines, and have at
least two unless the text has only one.

The chunks at either end of a passage also include surrounding lines, and a passage of a few long
lines may have no interior chunks. *Boundary spans* handle this by crossing chunk boundaries: from
each line, forwards and backwards, the shortest run of lines with more than ``passage_words`` words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnlab.llm.tables import (
    join_on_row_key,
    broadcast_if_small,
    let,
    row_key,
    aggregate_salted,
    sub_array,
    with_salt,
)
from txnlab.runtime import materialize_to_parquet

_WHITESPACE_CHARS = " \t\r"


def split_into_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return ``(row, first_line, n_lines, content)`` for each chunk, with zero-based line numbers.

    The rolling hash covers ``window`` lines.
    """
    chunks = let(
        _split_lines(),
        lambda lines: _with_content(
            _find_chunk_spans(_hash_lines(lines), window), lines
        ),
    )
    return docs.select(row_key(), "text").select("row", inline(chunks))


def find_duplicate_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, passage_words: int = 50
) -> DataFrame:
    """Return ``(row, first_line, n_lines)`` for chunks and boundary spans that repeat an earlier one.

    Only chunks with at least ``min_lines`` non-blank lines are eligible, and boundary spans that
    they cover may be omitted. Candidates are found by hash, so only their content is shuffled for
    the exact comparison.
    """
    if passage_words < 0:
        raise ValueError("passage_words must not be negative")
    texts = docs.select(row_key(), "text")
    span_hashes = materialize_to_parquet(
        _hash_candidate_spans(texts, window, min_lines, passage_words), "chunk-marks"
    )
    has_multiple_contexts = (F.min("setting") != F.max("setting")).alias("varies")
    duplicate_hashes = materialize_to_parquet(
        span_hashes.groupBy("hash").agg(has_multiple_contexts).filter("varies"),
        "repeated-chunk-hashes",
    )
    candidate_spans = materialize_to_parquet(
        span_hashes.join(broadcast_if_small(duplicate_hashes), "hash", "left_semi")
        .groupBy("row")
        .agg(collect_set("span").alias("spans")),
        "suspect-spans",
    )
    candidates = (
        texts.join(
            broadcast_if_small(candidate_spans.select("row")), "row", "left_semi"
        )
        .join(candidate_spans.hint("shuffle_hash"), "row")
        .select(
            "row",
            inline(
                let(_split_lines(), lambda lines: _with_content(col("spans"), lines))
            ),
        )
    )
    candidates = with_salt(
        materialize_to_parquet(candidates, "suspect-chunks"), "row", "first_line"
    )
    sort_key = struct(col("row.doc_id").isNull().alias("lacks_id"), "row", "first_line")
    first_occurrences = aggregate_salted(
        candidates, "content", {"first": (F.min, sort_key)}
    )
    duplicates = candidates.join(first_occurrences, ["content", "salt"]).filter(
        sort_key != col("first")
    )
    return duplicates.select("row", "first_line", "n_lines")


def remove_duplicate_chunks(
    docs: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    passage_words: int = 50,
    report: str = "removed_chunks",
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and record the removed ranges in the ``report`` column.

    A duplicate run of whole lines with over ``passage_words`` words always has all its words
    removed. The first occurrence is kept, ordered by ``doc_id`` (nulls last), then text hash, then
    line number. Rows with the same id and text get the same result. A text with all its lines
    removed becomes empty; null and empty texts are unchanged. Adjacent removed chunks are merged
    into one ``(first_line, n_lines)`` range. An existing column called ``report`` is replaced.
    """
    first_line = col("first_line")
    removals = (
        find_duplicate_chunks(docs, window, min_lines, passage_words)
        .select(
            "row",
            explode(sequence(first_line, first_line + col("n_lines") - 1)).alias(
                "line"
            ),
        )
        .groupBy("row")
        .agg(sort_array(collect_set("line")).alias("lines"))
        .select("row", let(col("lines"), _group_consecutive_lines).alias(report))
    )
    removed_ranges = col(report)
    remaining_text = let(
        _split_lines(), lambda lines: _join_remaining_lines(lines, removed_ranges)
    )
    return join_on_row_key(
        docs, materialize_to_parquet(removals, "chunk-removals")
    ).withColumns(
        {
            "text": when(removed_ranges.isNull(), col("text")).otherwise(
                remaining_text
            ),
            report: coalesce(removed_ranges, array()),
        }
    )


def _hash_candidate_spans(
    texts: DataFrame, window: int, min_lines: int, passage_words: int
) -> DataFrame:
    """Return ``(row, span, hash, setting)`` for each boundary span and eligible chunk.

    ``setting`` is a hash of the span's context; content only needs comparing when its hash occurs
    in multiple contexts. A chunk's context is its position. A boundary span's context is the chunks
    it overlaps: if those are always the same, deduplicating them also removes the span's duplicates.
    """

    def hash_position(line: Column) -> Column:
        return xxhash64("row", line)

    def build_span_records(hashes: Column, n_words: Column, chunks: Column) -> Column:
        def is_eligible(chunk: Column) -> Column:
            return size(array_remove(_slice_by_span(n_words, chunk), 0)) >= min_lines

        def hash_line_contexts(chunk: Column) -> Column:
            content_hash = xxhash64(_slice_by_span(hashes, chunk))
            chunk_key = when(is_eligible(chunk), content_hash).otherwise(
                hash_position(_span_start(chunk))
            )
            offsets = sequence(lit(1), _span_end(chunk) - _span_start(chunk))
            return let(
                chunk_key, lambda key: transform(offsets, lambda i: xxhash64(key, i))
            )

        def build_record(span: Column, context: Column) -> Column:
            content_hash = _content_hash(_slice_by_span(hashes, span))
            return struct(
                span.alias("span"), content_hash.alias("hash"), context.alias("setting")
            )

        eligible_chunks = F.filter(chunks, is_eligible)
        boundary_spans = array_except(
            _find_boundary_spans(n_words, passage_words), eligible_chunks
        )
        boundary_records = let(
            flatten(transform(chunks, hash_line_contexts)),
            lambda contexts: transform(
                boundary_spans,
                lambda span: build_record(
                    span, xxhash64(_slice_by_span(contexts, span))
                ),
            ),
        )
        chunk_records = transform(
            eligible_chunks,
            lambda chunk: build_record(chunk, hash_position(_span_start(chunk))),
        )
        return concat(chunk_records, boundary_records)

    def compute_line_stats(lines: Column) -> Column:
        n_words = transform(lines, lambda line: _count_words(line, passage_words + 1))
        return struct(_hash_lines(lines).alias("hashes"), n_words.alias("n_words"))

    def chunk_and_hash(lines: Column) -> Column:
        hashes = lines["hashes"]
        n_words = lines["n_words"]
        return let(
            _find_chunk_spans(hashes, window),
            lambda chunks: build_span_records(hashes, n_words, chunks),
        )

    return texts.select(
        "row", inline(let(let(_split_lines(), compute_line_stats), chunk_and_hash))
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _content_hash(line_hashes: Column) -> Column:
    return xxhash64(line_hashes)


def _count_words(line: Column, limit: int) -> Column:
    """Count the words in ``line``, capped at ``limit``."""
    words = split(btrim(line, lit(_WHITESPACE_CHARS)), f"[{_WHITESPACE_CHARS}]+", limit)
    return size(array_remove(words, ""))


def _pack_span(start: Column, end: Column) -> Column:
    """Pack a line range into a long, since Spark's set functions take quadratic time on structs."""
    return shiftleft(start.cast("long"), 32) + end


def _span_start(span: Column) -> Column:
    return shiftright(span, 32).cast("int")


def _span_end(span: Column) -> Column:
    return span.bitwiseAND(0xFFFFFFFF).cast("int")


def _slice_by_span(values: Column, span: Column) -> Column:
    return sub_array(values, _span_start(span), _span_end(span))


def _with_content(spans: Column, lines: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(
            _span_start(span).alias("first_line"),
            (_span_end(span) - _span_start(span)).alias("n_lines"),
            array_join(_slice_by_span(lines, span), "\n").alias("content"),
        ),
    )


def _find_boundary_spans(n_words: Column, passage_words: int) -> Column:
    """Return all boundary spans, given per-line word counts. The result may contain duplicates."""

    def build_spans(word_to_line: Column) -> Column:
        def is_line_start(word_index: Column) -> Column:
            return ~get(word_to_line, word_index).eqNullSafe(
                get(word_to_line, word_index - 1)
            )

        def build_span(word_index: Column) -> Column:
            return _pack_span(
                get(word_to_line, word_index),
                get(word_to_line, word_index + passage_words) + 1,
            )

        last_start = size(word_to_line) - passage_words - 1
        word_indices = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
            array()
        )
        aligned_starts = F.filter(
            word_indices,
            lambda i: is_line_start(i) | is_line_start(i + passage_words + 1),
        )
        return transform(aligned_starts, build_span)

    return let(
        flatten(transform(n_words, lambda n, line: array_repeat(line, n))), build_spans
    )


def _find_chunk_spans(hashes: Column, window: int) -> Column:
    """Return the packed chunk spans for the given line hashes."""
    if not 1 <= window < 64:
        raise ValueError("window must be from 1 to 63 lines")
    return let(
        _find_chunk_starts(hashes, window),
        lambda starts: transform(
            starts,
            lambda start, i: _pack_span(
                start, coalesce(get(starts, i + 1), size(hashes))
            ),
        ),
    )


def _find_chunk_starts(hashes: Column, window: int) -> Column:
    def compute_rolling_hash(line: Column) -> Column:
        lagged_hashes = [
            _rotate_left(coalesce(get(hashes, line - lag), lit(0)), lag)
            for lag in range(1, window)
        ]
        return reduce(
            lambda left, right: left.bitwiseXOR(right), lagged_hashes, get(hashes, line)
        )

    def find_starts(rolling_hashes: Column) -> Column:
        def follows_local_minimum(line: Column) -> Column:
            left, middle, right = (
                get(rolling_hashes, line + offset) for offset in (-2, -1, 0)
            )
            return (
                (middle < left) & (middle < right) & (line < size(rolling_hashes) - 1)
            )

        line_numbers = sequence(lit(0), size(rolling_hashes) - 1)
        return F.filter(
            line_numbers, lambda line: (line == 0) | follows_local_minimum(line)
        )

    return let(
        transform(hashes, lambda _, line: compute_rolling_hash(line)), find_starts
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _group_consecutive_lines(lines: Column) -> Column:
    """Group ascending line numbers into consecutive ``(first_line, n_lines)`` ranges."""

    def find_endpoints(step: int) -> Column:
        return F.filter(
            lines, lambda line, i: ~get(lines, i + step).eqNullSafe(line + step)
        )

    def build_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first_line"), (last - first + 1).alias("n_lines"))

    return zip_with(find_endpoints(-1), find_endpoints(1), build_range)


def _join_remaining_lines(lines: Column, removed_ranges: Column) -> Column:
    """Rebuild the text from the lines outside ``removed_ranges``, which must be sorted."""

    def get_gap_before(i: Column) -> Column:
        previous = get(removed_ranges, i - 1)
        start = coalesce(previous["first_line"] + previous["n_lines"], lit(0))
        end = coalesce(get(removed_ranges, i)["first_line"], size(lines))
        return sub_array(lines, start, end)

    gaps = transform(sequence(lit(0), size(removed_ranges)), get_gap_before)
    return array_join(flatten(gaps), "\n")
