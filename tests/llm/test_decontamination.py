"""Test spaced-seed overlap detection against a brute-force comparison of every alignment."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, generate_words
from tests.support import assert_rows_equal
from txnlab.llm import decontamination
from txnlab.llm.decontamination import SeedFamily, drop_contaminated, with_overlaps
from txnlab.llm.queries import benchmark_leaks

SEED_FAMILY = SeedFamily()


@pytest.fixture
def benchmark(table, with_clashes):
    return lambda rows: with_clashes(table("item_id long, text string", list(rows)))


def brute_force_overlaps(text, items):
    overlaps = []
    words = list(re.finditer(r"\w+", text.lower()))
    for item_id, item in enumerate(items):
        window = min(len(item), SEED_FAMILY.window)
        min_matches = window - SEED_FAMILY.tolerance(window)
        match_matrix = np.array([word[0] for word in words])[:, None] == np.array(item)
        for shift in range(1 - len(item), len(words)):
            diagonal = match_matrix.diagonal(-shift)
            positions = sorted(
                {
                    max(shift, 0) + start + offset
                    for start in range(len(diagonal) - window + 1)
                    if diagonal.sum()
                    >= min_matches
                    <= diagonal[start : start + window].sum()
                    for offset in np.flatnonzero(diagonal[start : start + window])
                }
            )
            if positions:
                overlaps.append(
                    (
                        words[positions[0]].start(),
                        words[positions[-1]].end(),
                        item_id,
                        len(positions),
                    )
                )
    return sorted(overlaps)


@pytest.mark.parametrize("filter_bits", [64, 1 << 29])
def test_overlaps_match_brute_force(documents, benchmark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(2)
    items = [generate_words(n, n) for n in (4, 5, 8, 12, 13, 30, 300)] + [["la"] * 15]
    texts = []
    for i in range(80):
        item, mutation_rate = items[i % len(items)], rng.choice([0, 0.1, 0.25, 0.4])
        excerpt = item[rng.choice([0, 0, 3]) :]
        injected_words = [
            "other" if rng.random() < mutation_rate else word.upper() + ","
            for word in excerpt
        ]
        prefix, suffix = (
            generate_words(rng.random(), rng.choice([0, 2, 250])) for _ in range(2)
        )
        texts.append(" ".join(prefix + injected_words + suffix[:20]))
    result = with_overlaps(
        documents(enumerate(texts)), benchmark(enumerate(map(" ".join, items)))
    )
    actual = {row.doc_id: row.overlaps for row in result.collect()}
    assert actual == {
        doc_id: brute_force_overlaps(text, items) for doc_id, text in enumerate(texts)
    }
    assert 25 < sum(map(bool, actual.values())) < 70


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(masks=("11111",))
    assert [SEED_FAMILY.tolerance(length) for length in (4, 5, 13)] == [-1, 0, 3]


def test_edge_case_rows_are_filtered_by_text_only(documents, benchmark):
    items = benchmark(
        [
            (1, None),
            (2, ""),
            (None, generate_prose(9005, 20)),
            *[(3, generate_prose(9007, 20))] * 2,
        ]
    )
    contaminated_texts = {generate_prose(9005), generate_prose(9007)}
    docs = documents(EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts],
    )


def test_handles_empty_documents_or_benchmark(documents, benchmark):
    assert with_overlaps(documents([]), benchmark([(1, generate_prose(1))])).isEmpty()
    assert (
        with_overlaps(documents([(1, generate_prose(1))]), benchmark([]))
        .first()
        .overlaps
        == []
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, tiny_dir):
    docs, items = (
        pd.read_parquet(f"{tiny_dir}/{n}.parquet") for n in ("documents", "benchmark")
    )
    texts, passages = (
        table.text.str.lower().str.findall(r"\w+").str.join(" ")
        for table in (docs, items)
    )
    expected = [any(passage in text for passage in passages) for text in texts]
    assert any(expected)
    result = benchmark_leaks(spark, tiny_dir).select("doc_id", "contaminated")
    assert_rows_equal(result, zip(docs.doc_id, expected))
