"""Logistic regression on hashed n-gram features, with probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from tidemark.llm.kernels.arrays import reduce_lists
from tidemark.llm.kernels.words import (
    EncodedWords,
    character_ngrams,
    hash_strings,
    shingles,
    hash_to_slots,
)

FEATURE_BITS = 18
CHAR_NGRAM_SIZES = (1, 2, 3)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class HashedNgrams:
    """Implicit sparse feature matrix for a batch of texts.

    Features are counts of hashed word unigrams, word bigrams and character n-grams, normalised by each text's word
    count. The matrix is never materialised: word-level features are scored once per vocabulary entry, regardless of
    how often the word occurs.
    """

    def __init__(self, words: EncodedWords) -> None:
        vocab_hashes = hash_strings(words.vocabulary)
        bigram_hashes, self._pair_offsets = shingles(
            vocab_hashes[words.ids], words.offsets, 2
        )
        char_ngram_hashes, self._gram_offsets = character_ngrams(
            words.vocabulary, CHAR_NGRAM_SIZES
        )
        self._spellings, self._pairs, self._grams = (
            hash_to_slots(hashes, FEATURE_BITS).astype(np.int32)
            for hashes in (vocab_hashes, bigram_hashes, char_ngram_hashes)
        )
        self._words = words
        self._scale = 1 / np.maximum(words.counts, 1)

    def __len__(self) -> int:
        return len(self._scale)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, returning one value per text."""
        vocab_scores = weights[self._spellings] + reduce_lists(
            np.add, weights.take(self._grams), self._gram_offsets
        )
        bigram_scores = reduce_lists(
            np.add, weights.take(self._pairs), self._pair_offsets
        )
        return (self._words.total(vocab_scores) + bigram_scores) * self._scale

    def transposed_times(self, text_values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ text_values``, returning one value per feature."""
        scaled = text_values * self._scale
        n_features = 1 << FEATURE_BITS
        vocab_totals = np.bincount(
            self._words.ids, np.repeat(scaled, self._words.counts), len(self._spellings)
        )
        return (
            np.bincount(self._spellings, vocab_totals, n_features)
            + np.bincount(
                self._grams,
                np.repeat(vocab_totals, np.diff(self._gram_offsets)),
                n_features,
            )
            + np.bincount(
                self._pairs, np.repeat(scaled, np.diff(self._pair_offsets)), n_features
            )
        )


def minimise_lbfgs(
    objective: Objective, x0: np.ndarray, tolerance: float, history_size: int = 6
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search, until relative improvement is within ``tolerance``."""
    x, (loss, gradient), history = x0, objective(x0), deque(maxlen=history_size)
    while True:
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        if history:
            direction *= history[-1][2] / (history[-1][1] @ history[-1][1])
        for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - gradient_delta @ direction / curvature) * step
        for _ in range(40):
            next_loss, next_gradient = objective(x + direction)
            if next_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return x
        gradient_delta = next_gradient - gradient
        if direction @ gradient_delta <= 0 or (
            len(history) == history_size and loss - next_loss <= tolerance * loss
        ):
            return x + direction
        history.append((direction, gradient_delta, direction @ gradient_delta))
        x = x + direction
        loss = next_loss
        gradient = next_gradient


def _log_loss(
    margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    return sample_weights @ (
        np.logaddexp(0, margins) - targets * margins
    ), sample_weights * (sigmoid(margins) - targets)


def compute_margins(batches: Sequence[HashedNgrams], weights: np.ndarray) -> np.ndarray:
    """Return the raw score of each text. The last entry of ``weights`` is the intercept."""
    return np.concatenate([batch.times(weights) for batch in batches]) + weights[-1]


def fit_logistic(
    batches: Sequence[HashedNgrams],
    labels: np.ndarray,
    train_mask: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit L2-regularised logistic regression on the texts in ``train_mask``. Return the weights, with the intercept last."""
    batch_ends = np.cumsum([len(batch) for batch in batches])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            compute_margins(batches, params), labels, train_mask / train_mask.sum()
        )
        weight_gradient = sum(
            batch.transposed_times(chunk)
            for batch, chunk in zip(batches, np.split(residuals, batch_ends))
        )
        gradient = np.append(weight_gradient, residuals.sum())
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    return minimise_lbfgs(objective, np.zeros((1 << FEATURE_BITS) + 1), tolerance=2e-3)


def calibrate(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999), so that ``sigmoid(slope * margin + intercept)`` is the probability of label 1.

    If the margins are uninformative or negatively correlated with the labels, the slope is zero and the calibrated
    probability is the base rate.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    normalised_weights = sample_weights / sample_weights.sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            params[0] * margins + params[1], targets, normalised_weights
        )
        return loss, np.array([residuals @ margins, residuals.sum()])

    prior_log_odds = float(
        np.log(normalised_weights @ targets)
        - np.log(normalised_weights @ (1 - targets))
    )
    slope, intercept = minimise_lbfgs(
        objective, np.array([0.0, prior_log_odds]), tolerance=1e-10
    )
    return (float(slope), float(intercept)) if slope > 0 else (0.0, prior_log_odds)
