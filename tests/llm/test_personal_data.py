"""Test PII sanitization against reference regexes. All personal data here is synthetic."""

import hashlib
import random
import re

import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows_equal
from txnlab.llm.personal_data import (
    DETECTORS,
    Detector,
    RedactionPolicy,
    find_disclosing_terms,
    sanitize,
)
from txnlab.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entity_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference_patterns(documents):
    parts = [
        *(
            "a.b@x.example",
            "c+d@y.z.example",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "_",
            "\n",
            "7",
            "é",
        ),
        *(
            "10.0.0.255",
            "10.0.0.256",
            "0000000000000001.2.3.4",
            "99999999999999999999.1.1.1",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (202) 555-0100",
            "+12 3",
            "\U0001f600",
        ),
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    for row in sanitize(documents(enumerate(texts))).select("text", "spans").collect():
        actual = [span[:3] for span in row.spans if span.kind != "term"]
        assert actual == reference_entity_spans(row.text), row.text


def test_generalizes_or_redacts_disclosing_terms_in_all_documents(documents):
    rows = [
        (n, f"\U0001f600 write to Mirabel Zyxt at MZ@x.example today {n}")
        for n in range(20)
    ]
    rows += [(20, "ask zyxt."), (21, "write to the mirror at once today " * 9)]
    docs = documents(rows)
    terms = find_disclosing_terms(docs).select("term", "replacement")
    assert_rows_equal(terms, [("mirabel", "mir*"), ("zyxt", "")])
    result = {row.doc_id: row for row in sanitize(docs).collect()}
    assert result[3].sanitized == "\U0001f600 write to mir*  at [EMAIL] today 3"
    assert [span[:3] for span in result[3].spans] == [
        ("email", 27, 39),
        ("term", 11, 18),
        ("term", 19, 23),
    ]
    assert result[20].sanitized == "ask ."
    assert (result[21].spans, result[21].sanitized) == ([], rows[21][1])


def test_max_hidden_bits_sets_disclosure_threshold(documents):
    docs = documents(
        [(1, "wheezing flu"), (2, "Wheezing, FLU"), (3, "wheezing"), (4, "wheezing")]
    )
    detectors = [Detector("illness", "(?i)flu")]
    assert_rows_equal(
        find_disclosing_terms(docs, RedactionPolicy(detectors, max_hidden_bits=1)),
        [("wheezing", 1.0, "")],
    )
    assert_rows_equal(
        find_disclosing_terms(docs, RedactionPolicy(detectors, max_hidden_bits=0.99)),
        [],
    )


def collect_sanitized_texts(documents, texts):
    return {row.sanitized for row in sanitize(documents(enumerate(texts))).collect()}


@pytest.mark.parametrize("n_mentions", [1, 20])
def test_redacts_name_contained_in_its_email_address(documents, n_mentions):
    clean_text = "look at it " * 100
    texts = ["Mirabel Zyxt at mirabel.zyxt@x.example"] * n_mentions + [clean_text]
    terms = find_disclosing_terms(documents(enumerate(texts)))
    assert_rows_equal(terms, [("mirabel", 0.0, ""), ("zyxt", 0.0, "")])
    assert collect_sanitized_texts(documents, texts) == {"  at [EMAIL]", clean_text}


def test_redacts_name_associated_with_both_email_and_phone(documents):
    texts = ["Zyxt: mz@x.example", "Zyxt: +1 202 555 0100"] * 10
    assert collect_sanitized_texts(documents, texts) == {": [EMAIL]", ": [PHONE]"}
    texts += ["ask Zyxt"] * 5 + [generate_prose(1)]
    assert collect_sanitized_texts(documents, texts) == {
        ": [EMAIL]",
        ": [PHONE]",
        "ask ",
        generate_prose(1),
    }


def test_single_cooccurrence_redacts_term_only_in_documents_with_that_entity(documents):
    texts = [
        f"Zyxt: mz@x.example{' and' * 20} Zyxt",
        "zyxt",
        f"zyxt{' and' * 200} 10.0.0.1",
    ]
    expected = {f": [EMAIL]{' and' * 20} ", "zyxt", f"zyxt{' and' * 200} [IP]"}
    assert collect_sanitized_texts(documents, texts) == expected


def test_terms_inside_entities_and_consecutive_mentions_add_no_evidence(documents):
    texts = ["mz@x.example +1 202 555 0100"] * 20 + ["host" + " 10.0.0.1" * 50]
    texts += ["for example", "the host " * 10, generate_prose(1)]
    assert_rows_equal(find_disclosing_terms(documents(enumerate(texts))), [])


def test_handles_edge_case_rows_overlapping_spans_and_long_inputs(documents):
    expected_by_text = {
        "+4111111111111111@x.example!": "[EMAIL]!",
        "1 " * 100_000: "1 " * 100_000,
        "9" * 200_000 + "@": "9" * 200_000 + "@",
        "; 10.0.0.1" * 20_000: "; [IP]" * 20_000,
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(expected_by_text)]
    assert_rows_equal(
        sanitize(documents(rows)).select("doc_id", "sanitized", "row", "term"),
        [
            (doc_id, expected_by_text.get(text, text or ""), "extra", "extra")
            for doc_id, text in rows
        ],
    )
    assert sanitize(documents([])).isEmpty()


def test_query_plan_has_no_python_udfs(documents, capsys):
    sanitize(documents([(1, generate_prose(1))])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_query_returns_entity_counts_and_span_digests(spark, tiny_dir):
    texts = pd.read_parquet(f"{tiny_dir}/documents.parquet").set_index("doc_id").text
    result = personal_data_spans(spark, tiny_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = reference_entity_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert bool(row.spans) == bool(serialized_spans)
        assert sum(row[f"n_{detector.kind}"] for detector in DETECTORS) == len(expected)
