"""Test the label model on simulated votes, and the scorer on synthetic text and ground truth."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, generate_words
from tests.support import pairwise_auc
from txnlab.llm.quality import fit_quality_model, score_quality
from txnlab.llm.queries import quality_scores
from txnlab.llm.tasks import collect_sample
from txnlab.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    compute_text_metrics,
)


def generate_low_quality_text(seed):
    words = generate_words(seed, 80)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n))
        for n in range(400)
    ]
    return fit_quality_model(documents(rows + EDGE_CASE_ROWS), max_documents=300)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5, 0.9])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 6)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.prior == pytest.approx(0.7, abs=0.02)
    model_preds = label_model.posteriors(votes) > 0.5
    majority_preds = (votes - ABSTAIN).sum(axis=1) >= 0
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean() + 0.02


def test_computes_metrics_and_votes_for_short_text():
    texts = ["A b c a b c c $1.", ""]
    metrics = {name: values[0] for name, values in compute_text_metrics(texts).items()}
    assert metrics == pytest.approx(
        {
            "letter_share": 7 / 10,
            "capital_share": 1 / 7,
            "digit_share": 1 / 10,
            "symbols_per_word": 1 / 8,
            "signs_per_word": 2 / 8,
            "letters_per_word": 7 / 8,
            "distinct_word_share": 4 / 8,
            "distinct_triple_share": 7 / 8,
            "doubled_word_share": 1 / 8,
            "n_words": 8,
        }
    )
    thresholds = [(8, 0), (9, 8), (9, 9)]
    labelling_functions = [
        LabellingFunction("n_words", (min_good, 99), (min_acceptable, 99), 1)
        for min_good, min_acceptable in thresholds
    ]
    assert apply_labelling_functions(texts, labelling_functions).tolist() == [
        [GOOD, ABSTAIN, BAD],
        [ABSTAIN] * 3,
    ]


def test_model_separates_unseen_prose_from_low_quality_text(model):
    assert model.scores([generate_prose(n) for n in range(500, 530)]).min() > 0.8
    assert (
        model.scores([generate_low_quality_text(n) for n in range(500, 530)]).max()
        < 0.2
    )


def test_edge_case_rows_are_scored_by_text_only(documents, model):
    for row in score_quality(documents(EDGE_CASE_ROWS), model).collect():
        assert row.score == model.scores([row.text or ""])[0]
        assert (0 < row.score < 1) == any(map(str.isalpha, row.text or ""))


def test_handles_empty_input(documents, model):
    assert score_quality(documents([]), model).isEmpty()
    assert fit_quality_model(documents([])).scores(
        [generate_prose(1)]
    ) == pytest.approx([0.5])


def test_sample_is_bounded_and_deterministic(documents):
    docs = documents(
        [(n % 150, generate_prose(n % 150, 3)) for n in range(600)]
    ).select("doc_id", "text")
    first, second = (
        collect_sample(df, 40, lambda texts: [texts], "copy string")
        for df in (docs, docs.repartition(5))
    )
    assert first == second
    assert 0 < len(first) <= 40


def test_query_agrees_with_held_out_labels(spark, small_dir):
    result = quality_scores(spark, small_dir).toArrow().to_pandas()
    labelled = result.merge(pd.read_parquet(f"{small_dir}/labels.parquet"))
    assert pairwise_auc(labelled.quality, labelled.score) > 0.98
    assert (labelled.keep == labelled.quality).mean() > 0.97
