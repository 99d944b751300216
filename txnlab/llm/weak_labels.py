"""Weak supervision for text quality: heuristic labelling functions and a label model.

Uses the Dawid-Skene model: labelling functions are conditionally independent given the true class,
and each has its own confusion matrix. Expectation-maximisation estimates the matrices from the
agreement between votes, without ground-truth labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np

from txnlab.llm.arrays import hash_windows, get_parent_indices, get_remaining_lengths
from txnlab.llm.fitting import sigmoid
from txnlab.llm.words import CharKind, TokenizedTexts, to_code_points, kinds

BAD, ABSTAIN, GOOD = range(3)

# Pseudocounts for the bad and good classes. They assume that labelling functions are better than
# chance, which prevents label switching. Their influence decreases as more votes are observed.
_PRIOR_VOTES = np.array([[[2.0, 1.0, 1.0]], [[0.1, 1.0, 3.0]]])


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good if ``measure`` is within ``good``, and bad if it is outside ``tolerable``.

    It abstains in between, and on texts of fewer than ``min_words`` words.
    """

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 10


# Expected ranges for natural prose, using metrics common in web-corpus quality filters.
LABELLING_FUNCTIONS = (
    LabellingFunction("letter_share", (0.9, 1), (0.85, 1)),
    LabellingFunction("capital_share", (0, 0.1), (0, 0.3)),
    LabellingFunction("digit_share", (0, 0.02), (0, 0.3)),
    LabellingFunction("symbols_per_word", (0, 0.02), (0, 0.1)),
    LabellingFunction("signs_per_word", (0.05, 0.4), (0.02, 0.6)),
    LabellingFunction("letters_per_word", (3, 10), (2, 15), min_words=1),
    LabellingFunction("distinct_word_share", (0.4, 1), (0.1, 1)),
    LabellingFunction("distinct_triple_share", (0.9, 1), (0.7, 1)),
    LabellingFunction("doubled_word_share", (0, 0.05), (0, 0.2)),
    LabellingFunction("n_words", (20, inf), (1, inf), min_words=0),
)


def compute_text_metrics(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute the labelling functions' input metrics, keyed by name, with one value per text."""
    codes, offsets = to_code_points(texts)
    bins = get_parent_indices(offsets) * len(CharKind) + kinds().take(codes)
    kind_counts = (
        np.bincount(bins, minlength=len(texts) * len(CharKind))
        .reshape(-1, len(CharKind))
        .T
    )
    n_letters = kind_counts[CharKind.MARK :].sum(axis=0)
    n_non_space = np.maximum(kind_counts.sum(axis=0) - kind_counts[CharKind.SPACE], 1)
    words = TokenizedTexts(texts)
    n_words = np.diff(words.offsets)
    per_word = 1 / np.maximum(n_words, 1)
    return {
        "letter_share": n_letters / n_non_space,
        "capital_share": kind_counts[CharKind.UPPER] / np.maximum(n_letters, 1),
        "digit_share": kind_counts[CharKind.DIGIT] / n_non_space,
        "symbols_per_word": kind_counts[CharKind.SYMBOL] * per_word,
        "signs_per_word": (
            kind_counts[CharKind.SYMBOL] + kind_counts[CharKind.PUNCTUATION]
        )
        * per_word,
        "letters_per_word": n_letters * per_word,
        "distinct_word_share": 1 - count_repeated_ngrams(words, 1) * per_word,
        "distinct_triple_share": 1 - count_repeated_ngrams(words, 3) * per_word,
        "doubled_word_share": count_adjacent_duplicates(words) * per_word,
        "n_words": n_words,
    }


def count_repeated_ngrams(words: TokenizedTexts, n: int) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in that text."""
    n_texts = len(words.offsets) - 1
    text_id_bits = np.uint64(n_texts.bit_length())
    ngram_keys = hash_windows(
        words.hashes(), range(n)
    ) << text_id_bits | words.owners.view(np.uint64)
    ngram_keys = np.sort(ngram_keys[get_remaining_lengths(words.offsets) >= n])
    duplicates = ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]]
    return np.bincount(
        (duplicates % (1 << text_id_bits)).view(np.int64), minlength=n_texts
    )


def count_adjacent_duplicates(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are immediately followed by the same word."""
    hashes = words.hashes()
    is_duplicate = (hashes == np.roll(hashes, -1)) & (
        get_remaining_lengths(words.offsets) > 1
    )
    return np.bincount(words.owners[is_duplicate], minlength=len(words.offsets) - 1)


def apply_labelling_functions(
    texts: list[str], labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> np.ndarray:
    """Return an ``(n_texts, n_labellers)`` matrix of ``BAD``, ``ABSTAIN`` or ``GOOD`` votes."""
    metrics = compute_text_metrics(texts)
    votes = np.full((len(texts), len(labellers)), ABSTAIN, np.uint8)
    for column, labeller in zip(votes.T, labellers):
        value = metrics[labeller.measure]
        is_eligible = metrics["n_words"] >= labeller.min_words
        column[is_eligible & (value == np.clip(value, *labeller.good))] = GOOD
        column[is_eligible & (value != np.clip(value, *labeller.tolerable))] = BAD
    return votes


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with prior P(good) and P(vote | class) in ``tables[is_good, labeller, vote]``."""

    prior: float
    tables: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns and their counts."""
        one_hot_votes = votes[:, :, None] == np.arange(3)
        posterior = sigmoid(6.0 - 4.0 * (votes == BAD).sum(axis=1))
        for _ in range(max_steps):
            weights = np.array([1 - posterior, posterior]) * counts
            expected_counts = (
                np.einsum("cp,plv->clv", weights, one_hot_votes) + _PRIOR_VOTES
            )
            prior = (weights[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                prior, expected_counts / expected_counts.sum(axis=2, keepdims=True)
            )
            previous = posterior
            posterior = model.posteriors(votes)
            if np.allclose(posterior, previous, rtol=0, atol=1e-8):
                break
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.tables[1] / self.tables[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))

    def accuracies(self) -> np.ndarray:
        """Estimate the accuracy of each labelling function, excluding abstentions."""
        joint = self.tables * np.array([1 - self.prior, self.prior])[:, None, None]
        p_correct = joint[0, :, BAD] + joint[1, :, GOOD]
        return p_correct / (p_correct + joint[0, :, GOOD] + joint[1, :, BAD])
