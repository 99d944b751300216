"""Test token IDs against the reference tokenizer and bin packing against exhaustive search."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows_equal
from txnlab.llm.packing import best_fit_decreasing, lower_bound, pack_pieces
from txnlab.llm.queries import TOKENIZER_FILE, packed_documents
from txnlab.llm.tokenization import TextEncoder, tokenize_into_pieces


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_str(read_tokenizer_definition(name))


def reference_pieces(doc_id, text, capacity):
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    parts = np.split(ids, range(capacity, len(ids), capacity))
    return [
        (doc_id, n, n * capacity, len(part), part.tobytes())
        for n, part in enumerate(parts)
    ]


def brute_force_min_bins(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = [(*free_space, capacity - first)]
    choices += [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
        if free >= first
    ]
    return min(brute_force_min_bins(rest, capacity, choice) for choice in choices)


def assert_contiguous(pieces, capacity):
    sorted_pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (end_offsets == sorted_pieces.offset + sorted_pieces.length).all()
    assert end_offsets.max() <= capacity


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    parts = [
        *map(chr, range(256)),
        *(" ", "\n", "word", "Ärger", "ÉTÉ", "ß", "'s", "'LL", ".", "!!") * 20,
        *(
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "\u0301",
            "İ",
            "ΟΔΟΣ",
            "\u2003",
            "日本",
            "\U0001f600",
        ),
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5_000)]
    for text, ids in zip(
        texts, TextEncoder(read_tokenizer_definition(name)).encode(texts), strict=True
    ):
        expected = tokenizer(name).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.as_py(), "<u4").tolist() == expected, text


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(6)
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        bins, _ = best_fit_decreasing(np.array(lengths), capacity)
        bound = lower_bound(np.array(lengths), capacity)
        assert (
            sum(lengths) / capacity
            <= bound
            <= brute_force_min_bins(lengths, capacity)
            <= bins.max() + 1
        )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 10, 5), ([80] * 5 + [25] * 8, 7)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_assigns_item_to_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_exchanges_between_partitions_reduce_sequence_count(table):
    rng = random.Random(8)
    pieces = table(
        "item int, length int", [(n, rng.randint(15, 60)) for n in range(900)]
    )
    baseline, exchanged = (
        pack_pieces(pieces, 100, 30, exchanges) for exchanges in (0, 3)
    )
    before, after = (
        packing.pieces.toArrow().to_pandas() for packing in (baseline, exchanged)
    )
    assert sorted(after.item) == list(range(900))
    assert_contiguous(after, 100)
    assert after.sequence_id.nunique() < before.sequence_id.nunique()
    certificates = baseline.certificates.toArrow().to_pandas()
    assert certificates.n_sequences.sum() == before.sequence_id.nunique()
    assert set(np.sign(certificates.n_sequences - certificates.lower_bound)) == {0, 1}


def test_splits_and_packs_edge_case_rows_without_losing_tokens(documents):
    pieces = tokenize_into_pieces(
        documents(EDGE_CASE_ROWS),
        TextEncoder(read_tokenizer_definition()),
        512,
        end_id=1,
    )
    packing = pack_pieces(pieces, 512)
    expected = [
        piece for row in EDGE_CASE_ROWS for piece in reference_pieces(*row, 512)
    ]
    assert_rows_equal(packing.pieces.drop("sequence_id", "offset"), expected)
    sequences = dict(packing.sequences().select("sequence_id", "ids").collect())
    for piece in packing.pieces.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_empty_input_produces_no_sequences(documents):
    pieces = tokenize_into_pieces(
        documents([]), TextEncoder(read_tokenizer_definition()), 512, end_id=1
    )
    assert pack_pieces(pieces, 512).sequences().isEmpty()


def test_rejects_invalid_piece_lengths(table):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table("length int", [None, 0, 5, 11]), 10)


def test_query_packs_within_one_sequence_of_volume_bound(spark, tiny_dir):
    result = packed_documents(spark, tiny_dir)
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = [
        piece
        for row in zip(docs.doc_id, docs.text)
        for piece in reference_pieces(*row, 4096)
    ]
    expected_with_checksums = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected_with_checksums)
    layout = result.toArrow().to_pandas()
    assert_contiguous(layout, 4096)
    assert layout.sequence_id.nunique() < layout.length.sum() / 4096 + 2
