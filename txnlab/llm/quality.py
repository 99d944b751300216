"""A document quality scorer trained with weak supervision instead of manual labels.

Heuristic labelling functions vote on every document, and a label model combines their votes into a
posterior; see ``weak_labels``. Those posteriors are the soft targets of a linear model over hashed
features, which produces smooth scores where the heuristics have hard thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from txnlab.llm.arrays import to_ragged_array, mix64, get_parent_indices
from txnlab.llm.fitting import LogisticModel
from txnlab.llm.tasks import collect_sample, with_text_results
from txnlab.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    count_adjacent_duplicates,
    count_repeated_ngrams,
)
from txnlab.llm.words import CharKind, TokenizedTexts, to_code_points, kinds

N_FEATURES = 1024
MAX_LABELLING_FUNCTIONS = 12

_N_SHAPES = len(CharKind) ** 3
_N_LEVELS = 16


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the scorer trained on its posteriors."""

    label_model: LabelModel
    scorer: LogisticModel

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality; 0 if it has no letter or digit."""
        has_words = np.array([any(map(str.isalnum, text)) for text in texts])
        return self.scorer.probabilities(extract_hashed_features(texts)) * has_words


def extract_hashed_features(texts: list[str]) -> np.ndarray:
    """Return a vector of ``N_FEATURES`` per text, the sum of three L2-normalized feature groups.

    The groups are words, trigrams of character kinds, and binned length and repetition statistics.
    """
    words = TokenizedTexts(texts)
    code_points, offsets = to_code_points(texts)
    char_kinds = kinds().take(code_points).astype(np.int64)
    trigrams = (np.roll(char_kinds, 1) * len(CharKind) + char_kinds) * len(
        CharKind
    ) + np.roll(char_kinds, -1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    repeat_ratios = (
        np.array([count_repeated_ngrams(words, 3), count_adjacent_duplicates(words)])
        / n_words
    )
    bins = np.minimum([np.log2(n_words), *(repeat_ratios * 10)], _N_LEVELS - 1).astype(
        np.int64
    )
    bins += _N_SHAPES + _N_LEVELS * np.arange(len(bins))[:, None]
    slot_lookup = _hash_to_slots(mix64(np.arange(_N_SHAPES + _N_LEVELS * len(bins))))
    feature_groups = (
        (words.owners, _hash_to_slots(words.hashes())),
        (get_parent_indices(offsets), slot_lookup[trigrams]),
        (np.tile(np.arange(len(texts)), len(bins)), slot_lookup[bins.ravel()]),
    )
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for text_indices, slots in feature_groups:
        counts = np.bincount(text_indices * N_FEATURES + slots, minlength=features.size)
        counts = counts.reshape(features.shape)
        features += np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return features


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_documents: int = 10_000,
) -> QualityModel:
    """Fit the label model on all documents' votes, then the scorer on up to ``max_documents``.

    Only distinct vote vectors are collected to the driver, of which there are at most
    ``3 ** MAX_LABELLING_FUNCTIONS``. Empty input yields a scorer that always predicts 0.5.
    """
    if len(labelling_functions) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"at most {MAX_LABELLING_FUNCTIONS} labellers can vote")
    texts = docs.select("doc_id", "text")

    def encode_votes(batch: list[str]) -> list[list[bytes]]:
        return [
            [
                row.tobytes()
                for row in apply_labelling_functions(batch, labelling_functions)
            ]
        ]

    vote_counts = (
        with_text_results(texts, encode_votes, "votes binary").groupBy("votes").count()
    )
    vote_counts = vote_counts.toArrow().sort_by("votes")
    votes = np.frombuffer(b"".join(vote_counts["votes"].to_pylist()), np.uint8)
    label_model = LabelModel.fit(
        votes.reshape(-1, len(labelling_functions)), vote_counts["count"].to_numpy()
    )

    def build_examples(batch: list[str]) -> list:
        return [
            list(extract_hashed_features(batch)),
            label_model.posteriors(
                apply_labelling_functions(batch, labelling_functions)
            ),
        ]

    sample = collect_sample(
        texts, max_documents, build_examples, "features array<float>, target double"
    )
    features = to_ragged_array(sample["features"])[0].reshape(-1, N_FEATURES)
    return QualityModel(
        label_model, LogisticModel.fit(features, sample["target"].to_numpy(), 0.05)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column to ``docs``, from 0 for low-quality text to 1 for well-formed prose.

    A text that is null or has no words scores 0. Only the text is used, so null ids and duplicate
    rows need no special handling. An existing ``score`` column is overwritten.
    """
    return with_text_results(docs, lambda texts: [model.scores(texts)], "score double")


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (N_FEATURES - 1)
