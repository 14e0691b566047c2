"""Score toxicity with a bidirectional GRU and attention pooling over all overlapping windows of a text.

Each word is represented both as a whole and by its character n-grams, which generalise to unseen spellings. Each
representation provides a learned hashed embedding and one *evidence* feature, a lower confidence bound on the toxic
rate of labelled documents containing that word or n-gram. Spark aggregates the evidence over all labelled documents
after removing near duplicates, and the network is trained in NumPy on a bounded sample of them.

Labels are per document while toxic content is usually local, so a document takes the maximum score of its windows,
in both training and inference (multiple-instance learning). Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import map_texts, split_batches, texts
from tidemark.llm.kernels import recurrent
from tidemark.llm.kernels.arrays import (
    chunk_by_size,
    distinct_per_list,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    mix64,
    to_list_array,
)
from tidemark.llm.kernels.logistic import calibrate, sigmoid
from tidemark.llm.kernels.words import (
    EncodedWords,
    character_ngrams,
    hash_strings,
    split_normalised_words,
    shingles,
    hash_to_slots,
)
from tidemark.llm.labelled import bounded_sample, join_labels
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure

TOXICITY_THRESHOLD = 0.3

WINDOW, STRIDE = 32, 24
WINDOWS_PER_BATCH = 512
CHAR_NGRAM_SIZES = (4, 6, 8)
HIDDEN, EMBEDDING = 8, 4

# Words hash to the lower half of the evidence slots and n-grams to the upper; 64 adjacent slots share an embedding.
HALF_BITS = 21
NUM_SLOTS = 2 << HALF_BITS
EMBEDDING_SHIFT = 6
MIN_TOXIC_COUNT = 2

# Near duplicates match on at least this fraction of their MinHash values. Candidates are found by LSH banding.
NEAR_DUPLICATE_THRESHOLD = 0.8
MIN_HASHES, BAND = 64, 4

EPOCHS = 3
STEPS_PER_EPOCH = 80
WINDOWS_PER_LABEL = 48
NETWORK_RATE, EMBEDDING_RATE = 0.02, 0.03
# Gaussian noise added to the embeddings during training, so the network cannot use them to memorise examples.
EMBEDDING_NOISE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, embedding and evidence tables looked up by hash slot, and logit calibration parameters."""

    network: recurrent.Weights
    embeddings: np.ndarray
    evidence: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, batch: pa.Array) -> dict:
        words = split_normalised_words(batch)
        features = _VocabularyFeatures(words.vocabulary)
        windows = _Windows(words.offsets)
        vocab_ids = np.arange(len(words.vocabulary))
        vectors = _build_input_vectors(
            features.embed(self.embeddings, vocab_ids), features.evidence(self.evidence)
        )
        logits, top_windows = windows.worst(
            windows.logits(self.network, vectors, np.append(words.ids, -1))
        )
        score = sigmoid(self.slope * logits.astype(np.float64) + self.intercept)
        return {
            "score": score * (words.counts > 0),
            "worst_word": windows.starts[top_windows] - words.offsets[:-1],
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``labels.toxic``, capping the network's sample at ``max_rows`` and ``max_bytes``, half per class.

    Near duplicates with the same label count once; otherwise every word of a heavily duplicated toxic text would look
    toxic. Documents that only share a passage are all kept. Training needs both classes: without them all texts
    score 0, or 1 if every example is toxic.
    """
    examples, class_counts = checkpoint_and_measure(
        _drop_near_duplicates(join_labels(docs, labels, "toxic")),
        clean="count_if(label = 0)",
        toxic="count_if(label = 1)",
    )
    rng = np.random.default_rng(seed)
    slot_counts = _count_slot_occurrences(examples)
    model = ToxicityModel(
        recurrent.init_weights(2 * EMBEDDING + 3, HIDDEN, rng),
        np.zeros((NUM_SLOTS >> EMBEDDING_SHIFT, EMBEDDING), np.float32),
        _wilson_lower_bound(*slot_counts),
    )
    sample = pa.concat_tables(
        bounded_sample(
            examples.filter(f"label = {label}"), max_rows // 2, max_bytes // 2
        )
        for label in (0, 1)
    )
    doc_labels = sample["label"].to_numpy()
    if len(np.unique(doc_labels)) < 2:
        return replace(model, intercept=np.inf if doc_labels.any() else -np.inf)
    logits = _fit(
        model, split_normalised_words(sample["text"]), doc_labels, slot_counts, rng
    )
    class_weights = np.array(
        [class_counts["clean"], class_counts["toxic"]]
    ) / np.bincount(doc_labels)
    slope, intercept = calibrate(logits, doc_labels, class_weights[doc_labels])
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every input row, including duplicates and null ids, without a shuffle. Other columns are ignored.

    Returns ``doc_id``, the probability ``score``, ``predicted`` (1 if ``score >= threshold``, else 0) and
    ``worst_word``, the word offset of the highest-scoring window (the first on ties). A null text or one without
    words scores 0.
    """
    scores = map_texts(texts(docs), model.scores, "score double, worst_word bigint")
    return scores.selectExpr(
        "doc_id",
        "score",
        f"int(score >= {float(threshold)}D) AS predicted",
        "worst_word",
    )


class _VocabularyFeatures:
    """Hash slots for each vocabulary word and its character n-grams."""

    def __init__(self, vocabulary: pa.Array) -> None:
        ngrams, self.offsets = character_ngrams(vocabulary, CHAR_NGRAM_SIZES)
        self.words = hash_to_slots(hash_strings(vocabulary), HALF_BITS)
        self.grams = hash_to_slots(ngrams, HALF_BITS) + NUM_SLOTS // 2
        self.gram_counts = np.diff(self.offsets)

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.grams[
                concat_ranges(self.offsets[word_ids], self.gram_counts[word_ids])
            ],
            self.gram_counts[word_ids],
        )

    def embed(self, embeddings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its n-grams."""
        ngram_slots, counts = self.grams_of(word_ids)
        ngram_sums = reduce_lists(
            np.add,
            embeddings.take(ngram_slots >> EMBEDDING_SHIFT, axis=0),
            lengths_to_offsets(counts),
        )
        word_embeddings = embeddings.take(
            self.words[word_ids] >> EMBEDDING_SHIFT, axis=0
        )
        return np.hstack(
            [word_embeddings, ngram_sums / np.maximum(counts, 1)[:, None]],
            dtype=np.float32,
        )

    def shift(
        self, embeddings: np.ndarray, word_ids: np.ndarray, delta: np.ndarray
    ) -> None:
        """Backpropagate ``delta`` from the output of ``embed``, updating the embedding table in place."""
        ngram_slots, counts = self.grams_of(word_ids)
        ngram_delta = (
            delta[:, EMBEDDING:] / np.maximum(counts, 1).astype(np.float32)[:, None]
        )
        rows = np.append(self.words[word_ids], ngram_slots) >> EMBEDDING_SHIFT
        updates = np.vstack(
            [delta[:, :EMBEDDING], np.repeat(ngram_delta, counts, axis=0)]
        )
        for dim in range(EMBEDDING):
            np.add.at(embeddings[:, dim], rows, updates[:, dim])

    def evidence(self, table: np.ndarray) -> np.ndarray:
        """Return each word's evidence and the maximum evidence of its n-grams."""
        return np.stack(
            [
                table[self.words],
                reduce_lists(np.maximum, table[self.grams], self.offsets),
            ],
            axis=1,
        )


class _Windows:
    """Sliding windows over a batch of texts, at least one per text, padded past the end of each text."""

    def __init__(self, offsets: np.ndarray) -> None:
        counts = np.maximum(-(-(np.diff(offsets) - WINDOW) // STRIDE), 0) + 1
        self.texts = parent_indices(counts)
        self._offsets = lengths_to_offsets(counts)
        self.starts, self._ends = (
            offsets[self.texts] + concat_ranges(0, counts) * STRIDE,
            offsets[self.texts + 1],
        )

    def places(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word positions of the selected windows, with shape (steps, windows) and -1 for padding."""
        positions = self.starts[window_indices] + np.arange(WINDOW)[:, None]
        return np.where(positions < self._ends[window_indices], positions, -1)

    def logits(
        self,
        network: recurrent.Weights,
        vectors: np.ndarray,
        vector_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute the logit of every window. ``vector_indices`` maps word positions to rows of ``vectors``."""
        chunks = (
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, len(self.starts), WINDOWS_PER_BATCH)
        )
        inputs = (
            vectors.take(vector_indices[self.places(chunk)], axis=0) for chunk in chunks
        )
        return np.concatenate([recurrent.logits(network, batch) for batch in inputs])

    def worst(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum value and the index of the first window with that value."""
        top_windows = np.lexsort((-values, self.texts))[self._offsets[:-1]]
        return values[top_windows], top_windows


def _build_input_vectors(embeddings: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Build the network's input vectors, with a constant bias feature and a final padding row."""
    vectors = np.zeros((len(embeddings) + 1, 2 * EMBEDDING + 3), np.float32)
    vectors[:-1, :-3], vectors[:-1, -3:-1], vectors[:, -1] = (
        embeddings,
        evidence * np.float32(2 / 255),
        1,
    )
    return vectors


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that have no words or are exact or near duplicates of one with a lower hash (``draw``).

    Uses MinHash LSH: each example's full signature is compared with that of the lowest-hash example in its bucket.
    """
    hashed = examples.selectExpr("xxhash64(text, label) AS draw", "label", "text")
    signatures = checkpoint(
        map_texts(
            hashed, _minhash_signatures, "has_words boolean, signature array<int>"
        )
    )
    band_keys = (
        f"xxhash64(label, {start}, slice(signature, {start + 1}, {BAND}))"
        for start in range(0, MIN_HASHES, BAND)
    )
    bands = signatures.filter("has_words").selectExpr(
        "draw", f"explode(array({', '.join(band_keys)})) AS band", "signature"
    )
    buckets = bands.groupBy("band").agg(
        *named_columns(leader="min(draw)", last="max(draw)", members="count(*)")
    )
    buckets = Lookup(
        buckets.filter("leader != last").drop("last"), ["band"], weight="members"
    )
    member_counts = buckets.table.groupBy("leader").agg(
        *named_columns(members="sum(members)")
    )
    representatives = (
        signatures.selectExpr("draw AS leader", "signature AS leading")
        .distinct()
        .join(member_counts, "leader")
    )
    match_count_expr = "size(filter(zip_with(signature, `leading`, (own, other) -> own = other), same -> same))"
    duplicates = (
        Lookup(representatives, ["leader"], weight="members")
        .join(buckets.join(bands).drop("members").filter("draw != leader"))
        .filter(f"{match_count_expr} >= {NEAR_DUPLICATE_THRESHOLD * MIN_HASHES}")
    )
    excluded_hashes = (
        duplicates.select("draw")
        .union(signatures.filter("NOT has_words").select("draw"))
        .distinct()
    )
    filtered_examples = Lookup(excluded_hashes, ["draw"]).join(hashed, "left_anti")
    return (
        filtered_examples.groupBy("draw", "label")
        .agg(*named_columns(text="min(text)"))
        .drop("draw")
    )


def _minhash_signatures(batch: pa.Array) -> dict:
    """Compute ``MIN_HASHES`` MinHash values per text. The fraction that match estimates shingle Jaccard similarity."""
    words = split_normalised_words(batch)
    hashes, offsets = shingles(words.hashes(), words.offsets, 5)
    multipliers = mix64(np.arange(1, MIN_HASHES + 1)) | 1
    minhashes = np.stack(
        [
            reduce_lists(np.minimum, hashes * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = to_list_array(
        minhashes.ravel().astype(np.int32), np.arange(len(batch) + 1) * MIN_HASHES
    )
    return {"has_words": words.counts > 0, "signature": signatures}


def _count_slot_occurrences(examples: DataFrame) -> np.ndarray:
    """Count each slot's occurrences in toxic examples and in all examples, using each example's distinct words."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_SLOTS), np.int32)
        for batch in split_batches(batches):
            words = split_normalised_words(batch["text"])
            features, (word_ids, offsets) = _VocabularyFeatures(
                words.vocabulary
            ), distinct_per_list(words.ids, words.offsets)
            toxic_mask = np.repeat(batch["label"].to_numpy() == 1, np.diff(offsets))
            for table, selected_ids in zip(counts, (word_ids[toxic_mask], word_ids)):
                doc_freq = np.bincount(
                    selected_ids, minlength=len(words.vocabulary)
                ).astype(np.int32)
                np.add.at(table, features.words, doc_freq)
                np.add.at(
                    table, features.grams, np.repeat(doc_freq, features.gram_counts)
                )
        slots = np.flatnonzero(counts[1])
        yield pa.record_batch(
            {
                "slot": slots.astype(np.int32),
                "toxic": counts[0, slots],
                "seen": counts[1, slots],
            }
        )

    totals = (
        examples.mapInArrow(count_partition, "slot int, toxic int, seen int")
        .groupBy("slot")
        .agg(*named_columns(toxic="float(sum(toxic))", seen="float(sum(seen))"))
        .filter(f"toxic >= {MIN_TOXIC_COUNT}")
        .toArrow()
    )
    counts = np.zeros((2, NUM_SLOTS), np.float32)
    counts[:, totals["slot"].to_numpy()] = (
        totals["toxic"].to_numpy(),
        totals["seen"].to_numpy(),
    )
    return counts


def _wilson_lower_bound(n_toxic: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    """Return the Wilson lower bound (z = 2) of the toxic rate, quantised to 0-255."""
    evidence = np.zeros(len(n_toxic), np.uint8)
    has_support = n_toxic >= MIN_TOXIC_COUNT
    n_toxic = n_toxic[has_support]
    n_total = n_total[has_support]
    evidence[has_support] = (
        255
        * (n_toxic + 2 - 2 * np.sqrt(n_toxic * (n_total - n_toxic) / n_total + 1))
        / (n_total + 4)
    )
    return evidence


def _leave_one_out_evidence(
    words: EncodedWords,
    features: _VocabularyFeatures,
    doc_labels: np.ndarray,
    slot_counts: np.ndarray,
) -> np.ndarray:
    """Compute evidence per word occurrence, excluding its own document from the counts to mimic unseen text."""

    def compute_evidence(doc_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
        _, inverse, own_counts = np.unique(
            doc_indices * NUM_SLOTS + slots, return_inverse=True, return_counts=True
        )
        return _wilson_lower_bound(
            slot_counts[0, slots] - own_counts[inverse] * doc_labels[doc_indices],
            slot_counts[1, slots] - own_counts[inverse],
        )

    word_to_doc = parent_indices(words.counts)
    chunks = []
    for start_doc, end_doc in chunk_by_size(words.counts, WINDOW * WINDOWS_PER_BATCH):
        span = slice(words.offsets[start_doc], words.offsets[end_doc])
        doc_word_keys, inverse = np.unique(
            word_to_doc[span] << 32 | words.ids[span], return_inverse=True
        )
        doc_indices, word_ids = doc_word_keys >> 32, doc_word_keys & 0xFFFFFFFF
        ngram_slots, lengths = features.grams_of(word_ids)
        ngram_max = reduce_lists(
            np.maximum,
            compute_evidence(np.repeat(doc_indices, lengths), ngram_slots),
            lengths_to_offsets(lengths),
        )
        chunks.append(
            np.stack(
                [compute_evidence(doc_indices, features.words[word_ids]), ngram_max],
                axis=1,
            )[inverse]
        )
    return np.concatenate(chunks)


def _fit(
    model: ToxicityModel,
    words: EncodedWords,
    doc_labels: np.ndarray,
    slot_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train the network and embeddings in place, and return each text's final logit.

    Each epoch trains on the top-scoring window of each toxic text, and on every window that has ever scored highest
    in a clean text (hard negative mining). The first epoch ranks windows by their maximum evidence.
    """
    features = _VocabularyFeatures(words.vocabulary)
    windows = _Windows(words.offsets)
    evidence = _leave_one_out_evidence(words, features, doc_labels, slot_counts)
    optimiser = recurrent.Adam(model.network)
    total_evidence = np.append(evidence.sum(axis=1, dtype=np.int16), 0)
    _, top_windows = windows.worst(
        total_evidence[windows.places(slice(None))].max(axis=0)
    )
    batch_labels, hard_negatives = np.repeat([0, 1], WINDOWS_PER_LABEL), np.zeros(
        0, np.int64
    )
    for epoch in range(EPOCHS):
        hard_negatives = np.union1d(hard_negatives, top_windows[doc_labels == 0])
        for _ in range(STEPS_PER_EPOCH):
            batch_windows = [
                rng.choice(pool, WINDOWS_PER_LABEL)
                for pool in (hard_negatives, top_windows[doc_labels == 1])
            ]
            positions = windows.places(np.concatenate(batch_windows))
            mask = positions >= 0
            word_ids = words.ids[positions[mask]]
            vector_indices = np.where(mask, np.cumsum(mask).reshape(mask.shape) - 1, -1)
            noise = rng.normal(0, EMBEDDING_NOISE, (len(word_ids), 2 * EMBEDDING))
            inputs = _build_input_vectors(
                features.embed(model.embeddings, word_ids) + noise,
                evidence[positions[mask]],
            )[vector_indices]
            weight_grads, input_grads = recurrent.compute_gradients(
                model.network, inputs, batch_labels
            )
            optimiser.step(weight_grads, NETWORK_RATE / 2**epoch)
            features.shift(
                model.embeddings,
                word_ids,
                -EMBEDDING_RATE * input_grads[mask][:, : 2 * EMBEDDING],
            )
        vocab_embeddings = features.embed(
            model.embeddings, np.arange(len(words.vocabulary))
        )
        vectors = _build_input_vectors(vocab_embeddings[words.ids], evidence)
        logits, top_windows = windows.worst(
            windows.logits(model.network, vectors, np.arange(len(vectors)))
        )
    return logits
