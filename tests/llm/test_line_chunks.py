"""Test content-defined chunking and compare deduplication with a sequential reference."""

import random
from itertools import accumulate, combinations, pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows_equal
from txnlab.llm import line_chunks as chunking
from txnlab.llm.line_chunks import split_into_chunks, remove_duplicate_chunks
from txnlab.llm.queries import deduplicated_lines


def generate_lines(seed, n, n_words=6):
    return [generate_prose(1_000 * seed + i, n_words) for i in range(n)]


def collect_chunks_by_document(docs, **options):
    chunks = split_into_chunks(docs, **options).select(
        "row.doc_id", "first_line", "content"
    )
    chunks_by_doc = {}
    for doc_id, _, content in sorted(chunks.collect()):
        chunks_by_doc.setdefault(doc_id, []).append(content)
    return chunks_by_doc


def reference_boundary_spans(lines):
    """Yield the shortest spans of over 50 words that start or end at each non-blank line."""
    n_words = [len(line.split()) for line in lines]
    for start, end in combinations(range(len(lines) + 1), 2):
        boundary_counts = n_words[start], n_words[end - 1]
        if all(boundary_counts) and 50 < sum(n_words[start:end]) <= 50 + max(
            boundary_counts
        ):
            yield start, end


def deduplicate_sequentially(chunks_by_doc):
    seen = set()
    for doc_id, contents in sorted(chunks_by_doc.items()):
        lines, removed_indices = "\n".join(contents).split("\n"), set()
        bounds = accumulate(
            (content.count("\n") + 1 for content in contents), initial=0
        )
        eligible_spans = [
            (a, b) for a, b in pairwise(bounds) if sum(map(has_words, lines[a:b])) >= 2
        ]
        for start, end in sorted({*eligible_spans, *reference_boundary_spans(lines)}):
            if tuple(lines[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add(tuple(lines[start:end]))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def has_words(line):
    return bool(line.strip())


@pytest.mark.parametrize("window", [1, 2, 4])
def test_chunk_boundaries_are_stable_across_passage_offsets(documents, window):
    passage = generate_lines(0, 60)
    texts = [
        "\n".join(generate_lines(n, n) + passage + generate_lines(n + 10, 3))
        for n in range(1, 8)
    ]
    chunks_by_doc = collect_chunks_by_document(
        documents(enumerate(texts)), window=window
    )
    assert ["\n".join(chunks) for chunks in chunks_by_doc.values()] == texts
    assert all("\n" in chunk for chunks in chunks_by_doc.values() for chunk in chunks)
    shared_chunks = set.intersection(*map(set, chunks_by_doc.values()))
    assert sum(len(chunk.split("\n")) for chunk in shared_chunks) >= 45


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_removes_only_later_duplicates_regardless_of_hash_collisions(
    documents, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            chunking, "_content_hash", lambda hashes: F.size(hashes) % 2
        )
    rng = random.Random(3)
    passages = [generate_lines(n, rng.randint(1, 14)) for n in range(30)] + [
        ["", " ", "\r"],
        [""],
    ]
    passages += [
        generate_lines(n, rng.randint(1, 3), rng.randint(10, 70)) for n in range(30, 45)
    ]
    texts = [
        "\n".join(sum(rng.choices(passages, k=rng.randint(1, 5)), []))
        for _ in range(80)
    ]
    docs = documents(enumerate(texts + texts[:5]))
    expected = list(deduplicate_sequentially(collect_chunks_by_document(docs)))
    assert_rows_equal(remove_duplicate_chunks(docs).select("doc_id", "text"), expected)
    assert sum(len(text) for _, text in expected) < 0.7 * sum(map(len, texts))


def test_removes_duplicates_over_fifty_words_and_preserves_surrounding_lines(documents):
    rows, expected = [], []
    for n, sizes in enumerate(
        [[51], [400], [25, 26], [3, 60, 2], [9] * 6, [1] * 51, [20] * 30]
    ):
        passage = [
            generate_prose(100 * n + i + 0.5, size) for i, size in enumerate(sizes)
        ]
        for copy_index in range(4):
            doc_id = 10 * n + copy_index
            prefix = generate_lines(doc_id, copy_index)
            suffix = generate_lines(doc_id + 100, 3 - copy_index)
            rows.append((doc_id, "\n".join(prefix + passage + suffix)))
            expected.append(
                (doc_id, "\n".join(prefix + suffix)) if copy_index else rows[-1]
            )
    short_rows = [(doc_id, f"\t{generate_prose(7, 50)}  \r") for doc_id in (90, 91)]
    result = remove_duplicate_chunks(documents(rows + short_rows))
    assert_rows_equal(result.select("doc_id", "text"), expected + short_rows)
    assert_rows_equal(
        result.where("doc_id = 32").select(inline("removed_chunks")), [(2, 3)]
    )


def test_handles_edge_case_rows_and_first_occurrence_ordering(documents):
    two_lines = "one\ntwo"
    many_lines = "\n".join(map(str, range(100_000)))
    unchanged_rows = [*EDGE_CASE_ROWS, (5, two_lines), (5, two_lines), (6, many_lines)]
    docs = documents(
        [*unchanged_rows, (None, two_lines), (7, two_lines), (8, many_lines)]
    )
    result = remove_duplicate_chunks(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    assert_rows_equal(
        result.select("doc_id", "text"), [*unchanged_rows, (None, ""), (7, ""), (8, "")]
    )
    assert remove_duplicate_chunks(documents([])).isEmpty()


def test_query_line_counts_reconcile_with_input(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    result = deduplicated_lines(spark, tiny_dir).toArrow().to_pandas()
    joined = docs.merge(result, on="doc_id", suffixes=("", "_left"))
    n_remaining_lines = (joined.text_left.str.count("\n") + 1) * (
        joined.text_left != ""
    )
    assert len(joined) == len(docs)
    assert (
        joined.text.str.count("\n") + 1 == n_remaining_lines + joined.n_removed_lines
    ).all()
    assert 0 < (joined.n_removed_chunks > 0).mean() < 0.3
