"""Tag toxic spans with a conditional random field (CRF), and score documents from its marginals.

Labels are per document, so token labels are derived first. A *cue* is a word or word prefix that is
significantly overrepresented in toxic documents. A token is labelled toxic if it matches a cue and
occurs in a toxic document. The CRF is trained on those labels. A logistic layer then maps a text's
marginals (their sum, density and maximum) to the probability that the document is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    inline_outer,
    lit,
    log,
    xxhash64,
)

from txnlab.llm.arrays import (
    to_list_array,
    to_ragged_array,
    hash_windows,
    mix64,
    get_remaining_lengths,
    count_hashes,
)
from txnlab.llm.crf import ChainCrf
from txnlab.llm.fitting import LogisticModel
from txnlab.llm.tables import broadcast_if_small, valid_text_or_empty
from txnlab.llm.tasks import collect_sample, iter_text_slices, with_text_results
from txnlab.llm.words import TokenizedTexts
from txnlab.runtime import materialize_to_parquet
from txnlab.workers import distribute_library

STEM_LENGTHS = (5, 7)
SNIPPET_WORDS = 12

_CONTEXT_WORDS = 3
_N_DOCUMENT_FEATURES = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Limits on the training data. Cues are always counted over all labelled documents.

    ``max_cues`` caps the cue vocabulary, and at least ``min_precision`` of a cue's occurrences must
    be in toxic documents. The CRF is trained on up to ``max_snippets`` snippets with a cue and as
    many without, and the logistic layer on at most ``max_documents`` documents.
    """

    max_cues: int = 50_000
    min_precision: float = 0.8
    max_snippets: int = 8_000
    max_documents: int = 20_000


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the logistic layer that maps its marginals to a document score."""

    tagger: ChainCrf
    layer: LogisticModel

    def assess(self, texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its spans of words with a toxicity marginal above 0.5."""
        words = TokenizedTexts(texts)
        marginals = self.tagger.marginals(extract_token_features(words), words.offsets)
        scores = self.layer.probabilities(_extract_document_features(words, marginals))
        toxic_indices = np.flatnonzero(marginals > 0.5)
        is_span_start = (
            np.diff(toxic_indices + words.owners[toxic_indices], prepend=-2) > 1
        )
        first_words = toxic_indices[is_span_start]
        last_words = toxic_indices[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [words.spans(first_words)[0], words.spans(last_words)[1]], ["start", "end"]
        )
        has_words = np.diff(words.offsets) > 0
        return scores * has_words, to_list_array(
            words.owners[first_words], len(texts), spans
        )


def extract_token_features(words: TokenizedTexts) -> np.ndarray:
    """Return a row of hashes per feature template: the word, its prefixes and its two neighbours."""
    cues = _hash_cues(words)
    has_next = get_remaining_lengths(words.offsets) > 1
    features = np.array(
        [*cues, np.roll(cues[0] * has_next, 1), np.roll(cues[0], -1) * has_next]
    )
    return features ^ mix64(np.arange(len(features)))[:, None]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> ToxicityModel:
    """Fit a model on the documents that have a row ``(doc_id, toxic)`` in ``labels``.

    Null ids and null labels are skipped, and an id with conflicting labels is treated as toxic.
    If there are no labelled documents, the model gives every text a score near 0.
    """
    distribute_library(docs.sparkSession)
    doc_labels = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = materialize_to_parquet(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic")),
        "toxic-labels",
    )
    texts = docs.select("doc_id", valid_text_or_empty().alias("text"))
    labelled_docs = materialize_to_parquet(
        texts.join(broadcast_if_small(doc_labels), "doc_id"), "labelled-texts"
    )
    tagger = _fit_tagger(
        labelled_docs, _find_cues(labelled_docs, settings), settings.max_snippets
    )

    def extract_features(texts: list[str]) -> list[list[np.ndarray]]:
        words = TokenizedTexts(texts)
        return [
            list(
                _extract_document_features(
                    words,
                    tagger.marginals(extract_token_features(words), words.offsets),
                )
            )
        ]

    sample = collect_sample(
        labelled_docs,
        settings.max_documents,
        extract_features,
        "evidence array<double>",
    )
    if not len(sample):
        return ToxicityModel(
            tagger, LogisticModel(np.zeros(_N_DOCUMENT_FEATURES), tagger.bias)
        )
    features = to_ragged_array(sample["evidence"])[0].reshape(-1, _N_DOCUMENT_FEATURES)
    return ToxicityModel(
        tagger, LogisticModel.fit(features, sample["toxic"].to_numpy(), 0.1)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``toxic_spans`` as ``(start, end)`` code point offsets.

    A text that is null or has no words scores 0 and has no spans. Only the text is read, so null
    ids and duplicate rows need no special handling. Existing result columns are overwritten.
    """
    schema = "score double, toxic_spans array<struct<start: long, end: long>>"
    return with_text_results(docs, model.assess, schema)


def _hash_cues(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes for whole words and one for each prefix length."""
    stems = [words.hashes(length) + np.uint64(length) for length in STEM_LENGTHS]
    return np.array([words.hashes(), *stems])


def _extract_document_features(
    words: TokenizedTexts, marginals: np.ndarray
) -> np.ndarray:
    n_words = np.diff(words.offsets)
    marginal_sums = np.bincount(words.owners, marginals, len(n_words))
    max_marginals = np.zeros(len(n_words))
    np.maximum.at(max_marginals, words.owners, marginals)
    smoothed_density = 100 * marginal_sums / (n_words + 100)
    return np.column_stack(
        [
            np.log1p(marginal_sums),
            np.sqrt(smoothed_density),
            max_marginals,
            np.log1p(n_words),
        ]
    )


def _build_membership_test(cues: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fast ``np.isin(..., cues)``: a bitmap rejects most hashes before the binary search."""
    sorted_cues = np.sort(cues)
    hash_mask = np.uint64((1 << 20) - 1)
    bitmap = np.zeros(1 << 20, bool)
    bitmap[sorted_cues & hash_mask] = True

    def contains(hashes: np.ndarray) -> np.ndarray:
        is_match = bitmap[(hashes & hash_mask).view(np.int64)]
        candidates = hashes[is_match]
        is_match[is_match] = (
            sorted_cues.take(np.searchsorted(sorted_cues, candidates), mode="clip")
            == candidates
        )
        return is_match

    return contains


def _find_cues(labelled_docs: DataFrame, settings: TrainingSettings) -> np.ndarray:
    """Select cues with two rounds of significance testing.

    The first round selects candidates by occurrence count. The second counts distinct contexts, so
    that duplicates of a toxic text, which also repeat its harmless words, count only once.
    """
    counts = labelled_docs.select("toxic", "text").mapInArrow(
        _count_cues, "cue long, n long, toxic boolean"
    )
    counts = materialize_to_parquet(_aggregate_cue_counts(counts), "cue-counts")
    n_cues, n_toxic, n_all = counts.agg(
        count("*"), F.sum("n_toxic"), F.sum("n_all")
    ).first()
    if not n_toxic or n_toxic == n_all:
        return np.empty(0, np.uint64)

    def select_significant_cues(cue_counts: DataFrame) -> np.ndarray:
        """Select cues with a likelihood-ratio test, corrected for multiple comparisons."""
        precision = col("n_toxic") / col("n_all")
        base_rate = n_toxic / n_all
        log_likelihood_ratio = col("n_all") * sum(
            coalesce(observed * log(observed / expected), lit(0.0))
            for observed, expected in (
                (precision, base_rate),
                (1 - precision, 1 - base_rate),
            )
        )
        is_precise = (precision >= settings.min_precision) & (precision > base_rate)
        significant_cues = cue_counts.filter(
            is_precise & (log_likelihood_ratio >= math.log(n_cues))
        )
        top_cues = (
            significant_cues.orderBy(log_likelihood_ratio.desc(), "cue")
            .limit(settings.max_cues)
            .select("cue")
        )
        return top_cues.toArrow()["cue"].to_numpy().view(np.uint64)

    occurrences = with_text_results(
        labelled_docs,
        partial(
            _extract_contexts, _build_membership_test(select_significant_cues(counts))
        ),
        "found array<struct<cue: long, context: long>>",
    )
    contexts = occurrences.select("toxic", inline_outer("found")).dropna().distinct()
    return select_significant_cues(
        _aggregate_cue_counts(contexts.withColumn("n", lit(1)))
    )


def _aggregate_cue_counts(counts: DataFrame) -> DataFrame:
    n_toxic = F.sum(col("n") * col("toxic").cast("long"))
    return counts.groupBy("cue").agg(
        n_toxic.alias("n_toxic"), F.sum("n").alias("n_all")
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["toxic"].unique():
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            counts = count_hashes(
                _hash_cues(TokenizedTexts(text_slice)).ravel()
                for text_slice in iter_text_slices(texts)
            )
            labelled_counts = counts.append_column(
                "toxic", pa.repeat(label, len(counts))
            )
            yield from labelled_counts.rename_columns({"hash": "cue"}).to_batches()


def _extract_contexts(is_candidate: Callable, texts: list[str]) -> list[pa.Array]:
    words = TokenizedTexts(texts)
    cues = _hash_cues(words)
    token_indices, template_indices = np.nonzero(is_candidate(cues).T)
    # Zero-pad between texts so that context windows do not cross document boundaries.
    positions = np.arange(cues.shape[1]) + _CONTEXT_WORDS * (words.owners + 1)
    padded_hashes = np.zeros(cues.shape[1] + _CONTEXT_WORDS * len(texts), np.uint64)
    padded_hashes[positions] = cues[0]
    contexts = hash_windows(padded_hashes, range(2 * _CONTEXT_WORDS + 1))[
        positions[token_indices] - _CONTEXT_WORDS
    ]
    occurrences = pa.StructArray.from_arrays(
        [cues[template_indices, token_indices].view(np.int64), contexts.view(np.int64)],
        ["cue", "context"],
    )
    return [to_list_array(words.owners[token_indices], len(texts), occurrences)]


def _split_into_snippets(
    is_cue: Callable, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into snippets of up to ``SNIPPET_WORDS`` words.

    Returns each snippet's first word index, its last word index and whether it contains a cue.
    """
    positions = np.arange(len(words.owners)) - words.offsets[words.owners]
    snippet_offsets = np.append(
        np.flatnonzero(positions % SNIPPET_WORDS == 0), len(positions)
    )
    cue_indices = np.flatnonzero(is_cue(_hash_cues(words)).any(axis=0))
    return (
        snippet_offsets[:-1],
        snippet_offsets[1:] - 1,
        np.diff(np.searchsorted(cue_indices, snippet_offsets)) > 0,
    )


def _fit_tagger(
    labelled_docs: DataFrame, cues: np.ndarray, max_snippets: int
) -> ChainCrf:
    """Fit the CRF on snippets stratified by cue presence and weighted by inverse sampling rate."""
    is_cue = _build_membership_test(cues)

    def count_snippets(texts: list[str]) -> list[np.ndarray]:
        words = TokenizedTexts(texts)
        first_words, _, has_cue = _split_into_snippets(is_cue, words)
        strata = words.owners[first_words[~has_cue]], words.owners[first_words[has_cue]]
        return [
            np.bincount(text_indices, minlength=len(texts)) for text_indices in strata
        ]

    stratum_sizes = with_text_results(
        labelled_docs, count_snippets, "plain long, cued long"
    )
    stratum_sizes = stratum_sizes.agg(F.sum("plain"), F.sum("cued")).fillna(0).first()
    stratum_weights = np.maximum(np.array(stratum_sizes) / max_snippets, 1)

    def sample_snippets(texts: list[str]) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        first_words, last_words, has_cue = _split_into_snippets(is_cue, words)
        sample_keys = mix64(np.add.reduceat(words.hashes(), first_words)) / 2.0**64
        mask = sample_keys * stratum_weights[has_cue.astype(int)] < 1
        first_words, last_words, text_indices = (
            first_words[mask],
            last_words[mask],
            words.owners[first_words[mask]],
        )
        spans = zip(
            text_indices, words.spans(first_words)[0], words.spans(last_words)[1]
        )
        snippet_texts = pa.array(
            [texts[text_index][start:end] for text_index, start, end in spans],
            pa.string(),
        )
        return [to_list_array(text_indices, len(texts), snippet_texts)]

    docs_with_snippets = with_text_results(
        labelled_docs, sample_snippets, "snippets array<string>"
    )
    snippets = docs_with_snippets.select(
        "toxic", explode_outer("snippets").alias("text")
    ).dropna()
    distinct_snippets = snippets.distinct().orderBy(xxhash64("text"), "toxic")
    sample = distinct_snippets.limit(2 * max_snippets).toArrow()
    words = TokenizedTexts(sample["text"].to_pylist())
    is_cue_token = is_cue(_hash_cues(words)).any(axis=0)
    tags = is_cue_token & sample["toxic"].to_numpy()[words.owners]
    snippet_has_cue = np.bincount(words.owners, is_cue_token, len(sample)) > 0
    sample_weights = stratum_weights[snippet_has_cue.astype(int)]
    return ChainCrf.fit(
        extract_token_features(words), tags, words.offsets, sample_weights
    )
