"""A linear-chain conditional random field (CRF) for binary token tagging.

With two tags, the score of a tag sequence is the sum of the emission scores of the tokens tagged 1,
plus a transition score (``coupling``) for each adjacent pair both tagged 1; any transition matrix
reduces to this form. A token's emission score is a bias plus the weights of its hashed features.
Sequences are stored as ragged arrays, and computation is vectorized across all tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnlab.llm.arrays import bloom_slots
from txnlab.llm.fitting import minimize

_SLOT_BITS = 18
_PRIOR_BIAS = -6.0
_MAX_SCORE = 40.0
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Marginals:
    """Per-token P(tag = 1), P(tag = 1 and previous tag = 1), and contribution to log Z."""

    single: np.ndarray
    with_previous: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Marginals:
    """Compute marginals from emission scores with the forward-backward algorithm."""
    odds = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    has_prev = _has_predecessor(offsets)
    forward = _propagate_odds(odds, transition_factor, has_prev)
    backward = _propagate_odds(odds[::-1].copy(), transition_factor, has_prev[::-1])[
        ::-1
    ]
    posterior_odds = forward * backward / odds
    probs = posterior_odds / (1 + posterior_odds)
    prev_odds = transition_factor * np.roll(forward, 1) * has_prev[:-1]
    return Marginals(probs, probs * prev_odds / (1 + prev_odds), np.log1p(forward))


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of tokens with a predecessor in their sequence, plus a trailing False."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev


def _propagate_odds(
    odds: np.ndarray, transition_factor: float, has_prev: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of tag 1, given that token and the preceding ones.

    The recurrence is applied to all tokens at once, then reapplied to those whose predecessor
    changed, until convergence. This matches a sequential pass in only a few vectorized steps.
    """
    result = odds.copy()
    pending = np.flatnonzero(has_prev)
    while len(pending):
        prev_odds = result[pending - 1]
        updated = odds[pending] * (1 + transition_factor * prev_odds) / (1 + prev_odds)
        changed = np.abs(updated / result[pending] - 1) > _CONVERGENCE_TOLERANCE
        result[pending] = updated
        pending = pending[changed] + 1
        pending = pending[has_prev[pending]]
    return result


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with weights in a fixed-size hash table. Collisions keep the larger absolute weight."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        sequence_weights: np.ndarray,
        penalty: float = 0.1,
    ) -> ChainCrf:
        """Maximise the L2-regularized likelihood of ``tags``, weighted by ``sequence_weights``.

        ``features`` holds unsigned hashes, with one row per template and one column per token.
        """
        keys, feature_ids = np.unique(features, return_inverse=True)
        feature_ids = feature_ids.reshape(features.shape)
        token_weights = np.repeat(sequence_weights, np.diff(offsets))
        pair_tags = tags * np.roll(tags, 1) * _has_predecessor(offsets)[:-1]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = _PRIOR_BIAS + params[0] + params[2:][feature_ids].sum(axis=0)
            coupling = params[1]
            expected = forward_backward(emissions, coupling, offsets)
            score = tags * np.minimum(emissions, _MAX_SCORE) + pair_tags * min(
                coupling, _MAX_SCORE
            )
            errors = token_weights * (expected.single - tags)
            gradient = np.concatenate(
                [
                    [
                        errors.sum(),
                        token_weights @ (expected.with_previous - pair_tags),
                    ],
                    np.bincount(
                        feature_ids.ravel(),
                        np.tile(errors, len(feature_ids)),
                        len(keys),
                    ),
                ]
            )
            loss = (
                token_weights @ (expected.log_partition - score)
                + penalty * (params @ params) / 2
            )
            return loss, gradient + penalty * params

        best_params = minimize(objective, np.zeros(len(keys) + 2))
        magnitude_order = np.argsort(-np.abs(best_params[2:]), kind="stable")
        slots, first_indices = np.unique(
            _hash_to_slots(keys[magnitude_order]), return_index=True
        )
        table_keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        table_weights = np.zeros(1 << _SLOT_BITS)
        table_keys[slots] = keys[magnitude_order[first_indices]]
        table_weights[slots] = best_params[2:][magnitude_order[first_indices]]
        return cls(
            table_keys, table_weights, _PRIOR_BIAS + best_params[0], best_params[1]
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability of tag 1, given its whole sequence."""
        emissions = np.full(features.shape[1], self.bias)
        for hashes in features:
            slots = _hash_to_slots(hashes)
            emissions += self.weights[slots] * (self.keys[slots] == hashes)
        return forward_backward(emissions, self.coupling, offsets).single


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return bloom_slots(hashes, _SLOT_BITS, probes=1)[0]
