"""Quality filtering: two fixed rules, then a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.corpus import (
    ROW_KEY,
    TEXT,
    map_texts,
    split_batches,
    texts,
    drop_by_row_keys,
)
from tidemark.llm.kernels.arrays import parent_indices, run_starts, mix64
from tidemark.llm.kernels.logistic import (
    FEATURE_BITS,
    HashedNgrams,
    calibrate,
    fit_logistic,
    compute_margins,
    sigmoid,
)
from tidemark.llm.kernels.words import EncodedWords, rolling_hashes, split_words
from tidemark.llm.labelled import bounded_sample, join_labels

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# Minimum quality probabilities for keeping a document and for assigning it to the high tier.
KEEP_FROM, HIGH_FROM = 0.5, 0.9

NUM_FOLDS = 3

_SCORES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights indexed by feature hash, calibrated so that the sigmoid of a text's score is its quality probability."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, words: EncodedWords) -> np.ndarray:
        return sigmoid(HashedNgrams(words).times(self.weights) + self.intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit the classifier to ``labels.quality`` (1 is good) on a sample of at most ``max_rows`` and ``max_bytes``.

    Training uses only texts that pass the fixed rules, since the rest are rejected regardless of their score. One
    model is fitted per fold, and their mean is calibrated on the out-of-fold scores. If either class has fewer than
    two examples, the model always predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    sample = bounded_sample(join_labels(docs, labels, "quality"), max_rows, max_bytes)
    tokenized_batches = [
        (batch, split_words(batch["text"]))
        for batch in split_batches(sample.to_batches())
    ]
    valid_batches = [
        batch.filter(~_fails_rules(words.counts, _count_repeated_words(words)))
        for batch, words in tokenized_batches
    ]
    sample = pa.Table.from_batches(valid_batches, sample.schema).sort_by("label")
    y = sample["label"].to_numpy()
    if min(y.sum(), (1 - y).sum()) < 2:
        return QualityModel(
            np.zeros(1 << FEATURE_BITS),
            float(np.log((y.sum() + 1) / ((1 - y).sum() + 1))),
        )
    features = [
        HashedNgrams(split_words(batch["text"]))
        for batch in split_batches(sample.to_batches())
    ]
    folds = np.arange(len(y)) % NUM_FOLDS
    fold_coefs = [
        fit_logistic(features, y, folds != fold, penalty) for fold in range(NUM_FOLDS)
    ]
    out_of_fold_margins = np.choose(
        folds, [compute_margins(features, coefs) for coefs in fold_coefs]
    )
    slope, intercept = calibrate(out_of_fold_margins, y, np.ones(len(y)))
    scaled_coefs = slope * np.mean(fold_coefs, axis=0)
    return QualityModel(scaled_coefs[:-1], scaled_coefs[-1] + intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_FROM
) -> DataFrame:
    """Score every input row, including duplicates and null ids, without a shuffle. Other columns are ignored.

    Words are delimited by ASCII whitespace. ``n_words`` counts them, ``word_chars`` their code points, ``n_symbols``
    the ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` is set if a text has fewer than 50 words (including null and empty texts) or
    more than half of its words are repeated. Any other text is ``kept`` if its ``quality``, the model's probability,
    is at least ``threshold``. ``tier`` is high, medium or rejected.
    """
    return _with_quality_scores(texts(docs), model, threshold).selectExpr(
        "*",
        f"CASE WHEN NOT kept THEN 'rejected' WHEN quality >= {HIGH_FROM} THEN 'high' ELSE 'medium' END AS tier",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_FROM
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all input columns."""
    scores = _with_quality_scores(
        docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text"), model, threshold
    )
    return drop_by_row_keys(docs, scores.filter("NOT kept"))


def _with_quality_scores(
    df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    def score_batch(batch: pa.Array) -> dict:
        words = split_words(batch)
        n_repeat_words = _count_repeated_words(words)
        quality = model.probabilities(words)
        failed_rules = _fails_rules(words.counts, n_repeat_words)
        return {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()
            ),
            "n_dup_lines": _count_duplicate_lines(batch),
            "n_repeat_words": n_repeat_words,
            "base_failed": failed_rules,
            "kept": ~failed_rules & (quality >= threshold),
            "quality": quality,
        }

    return map_texts(df, score_batch, _SCORES_SCHEMA)


def _fails_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    text_indices = parent_indices(words.counts)
    # Hash each word with its text index so that trigrams from different texts, or spanning two texts, never match.
    trigram_hashes = rolling_hashes(mix64(text_indices << 32 | words.ids), 3)
    order = np.argsort(trigram_hashes)
    duplicate_positions = np.flatnonzero(~run_starts(trigram_hashes[order]))
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(3):
        is_repeated[order[duplicate_positions] + offset] = is_repeated[
            order[duplicate_positions - 1] + offset
        ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(batch: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(batch, "\n")
    lines = line_lists.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    is_nonblank = pc.match_substring_regex(
        lines.dictionary, r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)
    line_keys = np.sort(
        (parent_indices(pc.list_value_length(line_lists).to_numpy()) << 32 | line_ids)[
            is_nonblank[line_ids]
        ]
    )
    return np.bincount(line_keys[~run_starts(line_keys)] >> 32, minlength=len(batch))
