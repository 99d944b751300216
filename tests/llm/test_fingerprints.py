"""Test quartile digests and compare their distance with a pure Python reference."""

from itertools import product

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows_equal
from txnlab.llm import fingerprints
from txnlab.llm.fingerprints import (
    MAX_DISTANCE,
    count_triplets_by_bucket,
    fingerprint_distance,
    compute_digests,
    fingerprint_similarity,
    with_fingerprints,
)


def decode_bucket_levels(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[3:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    headers = zip((8, 4, 4), bytes.fromhex(left), bytes.fromhex(right))
    bucket_distances = (
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_bucket_levels(left), decode_bucket_levels(right))
    )
    return min(
        sum(weight * abs(a - b) for weight, a, b in headers) + sum(bucket_distances),
        MAX_DISTANCE,
    )


def test_counts_six_triplets_per_byte_regardless_of_block_size(monkeypatch):
    content = generate_prose(1, 3_000).encode()
    counts = count_triplets_by_bucket(content)
    assert counts.sum() == 6 * len(content)
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 7)
    assert np.array_equal(count_triplets_by_bucket(content), counts)


def test_bucket_levels_match_count_quartiles():
    text = generate_prose(1, 3_000)
    counts, (digest,) = count_triplets_by_bucket(text.encode()), compute_digests([text])
    assert decode_bucket_levels(digest) == [
        (counts < count).sum() // 64 for count in counts
    ]


def test_sql_distance_matches_reference(table):
    texts = [
        "",
        "a",
        "a" * 9_000,
        generate_prose(1),
        generate_prose(1) + " more",
        generate_prose(2),
        generate_prose(3, 900, "uvwxyz"),
    ]
    pairs = list(product(compute_digests(texts), repeat=2))
    scores = table("a string, b string", [*pairs, (None, pairs[0][0])]).withColumn(
        "score", fingerprint_distance(col("a"), col("b"))
    )
    expected = [(*pair, reference_distance(*pair)) for pair in pairs]
    assert_rows_equal(scores, [*expected, (None, pairs[0][0], None)])


def test_similarity_decreases_as_more_text_is_replaced(table):
    text = generate_prose(1, 300)
    replacement = generate_prose(2, 300, ("ba", "che", "juw", "xi", "zy", "qua"))
    edits = [replacement[:n] + text[n:] for n in (0, 20, 300, 1_200, len(text))]
    pairs = table(
        "a string, b string",
        [(*compute_digests([text]), digest) for digest in compute_digests(edits)],
    )
    scores = [
        score
        for (score,) in pairs.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 > scores[1] > 0.9 > 0.5 > scores[-1] >= 0


def test_digest_depends_only_on_full_text(documents):
    result = with_fingerprints(documents(EDGE_CASE_ROWS)).select(
        "doc_id", "fingerprint", "Result"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, *compute_digests([text or ""]), "extra")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert set(*compute_digests([""])) == {"0"}
    assert with_fingerprints(documents([])).isEmpty()
    assert (
        len(
            set(
                compute_digests(
                    [generate_prose(1, 9_000) + suffix * 2_000 for suffix in "xy"]
                )
            )
        )
        == 2
    )
