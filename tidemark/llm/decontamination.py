"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

Each sliding window of a document gets a SimHash fingerprint of its word bigrams, at the window sizes the items need.
Sizes grow by about 1.5x per step. Each item is indexed by all its windows of the largest size for which any copy that
meets the similarity threshold must contain an intact window. A multi-index Hamming search then finds all indexed
fingerprints within the radius. Each candidate is verified by exact weighted containment: the fraction of the item's
shingle weight present in the document. Surrounding text does not lower the score.

Every copy that meets the threshold is therefore found, regardless of case, punctuation and whitespace, and of where
words were substituted, inserted or deleted.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import (
    ROW_BYTES,
    ROW_KEY,
    TEXT,
    map_texts,
    split_batches,
    drop_by_row_keys,
)
from tidemark.llm.kernels.arrays import (
    distinct_per_list,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from tidemark.llm.kernels.simhash import MAX_WINDOW_SIZE, BitPrefixCounts, HammingIndex
from tidemark.llm.kernels.words import split_normalised_words, rolling_hashes, shingles
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure
from tidemark.session import create_scratch_folder

# Measured in word bigrams. Sizes are odd to avoid ties in SimHash's per-bit majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 17, 25, 39, 59, 89, MAX_WINDOW_SIZE)
WINDOW_BATCH_SIZE = 1 << 13
SHARD_BYTES = 2 << 20

_INDEXED_ITEMS_SCHEMA = (
    "shard bigint, item_id bigint, words array<bigint>, stock array<struct<shingle: bigint, holders: bigint>>, "
    "window_size bigint, fingerprints array<bigint>"
)
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)
_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A leak contains at least the fraction ``similarity``, by weight, of the item's ``shingle_words``-word shingles.
    ``radius`` is the maximum Hamming distance between 64-bit fingerprints. Items shorter than one shingle are never
    matched, because they would occur by chance.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 2 or self.radius < 0:
            raise ValueError(
                "similarity must lie in (0, 1], a shingle needs two words, and no radius is negative"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``similarity`` and the ``first_word`` offset per document and leaked item.

    ``benchmark`` has ``item_id`` and ``text``. Items are deduplicated, and null or empty texts on either side never
    match. Shingles are IDF-weighted by ``ln(1 + total items / items with the shingle)`` to discount common phrases.
    Documents are scanned once and never shuffled. A benchmark larger than ``shard_bytes`` is written to the shared
    scratch folder in shards of that size, which tasks read one at a time with PyArrow.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{TEXT} AS text"
    ).distinct()
    items = items.selectExpr(
        "*",
        "xxhash64(item_id, text) AS draw",
        f"octet_length(text) + {ROW_BYTES} AS size",
    )
    items, metrics = checkpoint_and_measure(
        map_texts(
            items,
            lambda batch: _hash_items(batch, rule),
            "words array<bigint>, shingles array<bigint>",
        ),
        items="count(*)",
        size="coalesce(sum(size), 1)",
    )
    total_items = metrics["items"]
    num_shards = math.ceil(metrics["size"] / shard_bytes)
    item_shingles = items.selectExpr("draw", "explode(shingles) AS shingle")
    shingle_counts = (
        item_shingles.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    shared_shingles = Lookup(shingle_counts, ["shingle"], weight="holders").join(
        item_shingles
    )
    indexed_items = (
        items.filter(f"size(words) >= {rule.shingle_words}")
        .join(
            shared_shingles.groupBy("draw").agg(
                *named_columns(stock="collect_list(struct(shingle, holders))")
            ),
            "draw",
            "left",
        )
        .selectExpr(f"pmod(draw, {num_shards}) AS shard", "item_id", "words", "stock")
        .mapInArrow(
            lambda batches: (
                _fingerprint_items(batch, total_items, rule) for batch in batches
            ),
            _INDEXED_ITEMS_SCHEMA,
        )
    )
    readers = _shard_readers(indexed_items, num_shards)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_index = lru_cache(1)(
            lambda reader: _ItemIndex(reader(), total_items, rule)
        )
        for batch in batches:
            for reader in readers:
                for chunk in split_batches([batch]):
                    yield pa.record_batch(
                        {"row_key": chunk["row_key"]}
                        | load_index(reader).matches(chunk["text"])
                    )

    keyed_docs = docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text")
    matches = keyed_docs.mapInArrow(
        scan_partition,
        f"row_key {dict(keyed_docs.dtypes)['row_key']}, {_MATCHES_SCHEMA}",
    )
    return checkpoint(matches.selectExpr("row_key", "inline(matches)").distinct())


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a contamination flag for each input row, including duplicates and null ids. Extra columns are ignored.

    The output has ``doc_id``, ``contaminated``, ``n_items`` (the number of leaked items), and ``best_item`` with its
    ``similarity``, which is 0 for a clean document. Ties for the best item are broken by lowest id.
    """
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            *named_columns(
                n_items="count(*)", best="min(struct(-similarity AS lack, item_id))"
            )
        )
    )
    return (
        Lookup(leaks, ["row_key"])
        .join(docs.selectExpr(f"{ROW_KEY} AS row_key"), "left")
        .selectExpr(
            "row_key.doc_id AS doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id AS best_item",
            "coalesce(-best.lack, 0) AS similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    return drop_by_row_keys(docs, find_leaks(docs, benchmark, rule))


def _hash_items(batch: pa.Array, rule: LeakRule) -> dict:
    words = split_normalised_words(batch)
    hashes = words.hashes()
    distinct_shingles, offsets = distinct_per_list(
        *shingles(hashes, words.offsets, rule.shingle_words)
    )
    return {
        "words": to_list_array(hashes.view(np.int64), words.offsets),
        "shingles": to_list_array(distinct_shingles.view(np.int64), offsets),
    }


def _window_size(weights: Sequence[float], rule: LeakRule) -> int:
    """Return the largest window size guaranteed intact in any leak of an item with these shingle ``weights``."""
    cumulative_weights = np.cumsum(np.sort(weights))
    max_missing = int(
        np.searchsorted(
            cumulative_weights[:-1],
            (1 - rule.similarity + 1e-9) * cumulative_weights[-1],
            "right",
        )
    )
    # Inserting a word is the cheapest way to split a run: only the shingles spanning the insertion point are lost.
    max_runs = max_missing // (rule.shingle_words - 1) + 1
    intact_bigrams = (
        math.ceil((len(weights) - max_missing) / max_runs) + rule.shingle_words - 2
    )
    return max(size for size in WINDOW_SIZES if size <= intact_bigrams)


def _fingerprint_items(
    items: pa.RecordBatch, total_items: int, rule: LeakRule
) -> pa.RecordBatch:
    """Add columns for each item's window size and the fingerprints of all its windows."""
    (words, lengths), window_sizes = (
        flatten_list_array(items["words"]),
        _BenchmarkItems(items, total_items, rule).window_sizes(),
    )
    bit_counts = BitPrefixCounts(rolling_hashes(words.view(np.uint64), 2))
    starts = lengths_to_offsets(lengths)
    offsets = lengths_to_offsets(lengths - window_sizes)
    fingerprints = np.empty(offsets[-1], np.uint64)
    for size in np.unique(window_sizes).tolist():
        item_indices = np.flatnonzero(window_sizes == size)
        window_counts = lengths[item_indices] - size
        fingerprints[concat_ranges(offsets[item_indices], window_counts)] = (
            bit_counts.fingerprints(size)[
                concat_ranges(starts[item_indices], window_counts)
            ]
        )
    new_columns = {
        "window_size": window_sizes,
        "fingerprints": to_list_array(fingerprints.view(np.int64), offsets),
    }
    return pa.record_batch(dict(zip(items.schema.names, items.columns)) | new_columns)


def _shard_readers(
    indexed_items: DataFrame, num_shards: int
) -> list[Callable[[], pa.Table]]:
    """Return a reader function for each non-empty shard. A single shard is shipped in the task closure."""
    if num_shards == 1:
        shard = indexed_items.toArrow()
        return [lambda: shard] if len(shard) else []
    folder = create_scratch_folder(indexed_items.sparkSession) / "benchmark"
    indexed_items.repartition("shard").write.parquet(folder.path, partitionBy="shard")
    return [
        partial(_read_shard, (folder / name).uri()) for name in folder.names("shard=*")
    ]


def _read_shard(uri: str) -> pa.Table:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )
    return pq.read_table(path, filesystem=filesystem, partitioning=None)


class _BenchmarkItems:
    """A subset of the benchmark items. The ``stock`` column holds the item count of each shared shingle."""

    def __init__(
        self, items: pa.Table | pa.RecordBatch, total_items: int, rule: LeakRule
    ) -> None:
        words, lengths = flatten_list_array(items["words"])
        self._ids = items["item_id"].to_pylist()
        self._words = words.view(np.uint64)
        self._offsets = lengths_to_offsets(lengths)
        shared_shingles = (
            entry for entries in items["stock"].to_pylist() for entry in entries or ()
        )
        self._weights = {
            entry["shingle"]: math.log1p(total_items / entry["holders"])
            for entry in shared_shingles
        }
        self._rule = rule
        self._full_weight = math.log1p(total_items)

    def window_sizes(self) -> np.ndarray:
        item_shingles = (
            self._bag(self._words_of(item_idx)) for item_idx in range(len(self._ids))
        )
        return np.array(
            [_window_size(self._weigh(counts), self._rule) for counts in item_shingles],
            np.int64,
        )

    def _bag(self, words: np.ndarray) -> Counter:
        return Counter(
            rolling_hashes(words, self._rule.shingle_words).view(np.int64).tolist()
        )

    def _words_of(self, item_idx: int) -> np.ndarray:
        return self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]

    def _weigh(self, shingle_counts: Counter) -> list[float]:
        return [
            self._weights.get(shingle, self._full_weight)
            for shingle in shingle_counts.elements()
        ]

    def _containment(self, item_shingles: Counter, doc_shingles: Counter) -> float:
        return round(
            sum(self._weigh(item_shingles & doc_shingles))
            / sum(self._weigh(item_shingles)),
            12,
        )

    def _first_word(
        self, item_idx: int, doc_words: np.ndarray, starts: set[int]
    ) -> int:
        """Return the earliest offset in ``starts`` with the most position-wise word matches, clamped to 0."""
        item_words = self._words_of(item_idx)

        def count_aligned_words(start: int) -> int:
            passage = doc_words[max(start, 0) : start + len(item_words)]
            return np.count_nonzero(
                passage == item_words[max(-start, 0) :][: len(passage)]
            )

        return max(max(sorted(starts), key=count_aligned_words), 0)


class _ItemIndex(_BenchmarkItems):
    """One shard of the indexed items, with a Hamming index for each window size."""

    def __init__(self, shard: pa.Table, total_items: int, rule: LeakRule) -> None:
        super().__init__(shard, total_items, rule)
        fingerprints, window_counts = flatten_list_array(shard["fingerprints"])
        item_indices = parent_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        self._by_size = {}
        window_sizes = shard["window_size"].to_numpy()[item_indices]
        for size in np.unique(window_sizes).tolist():
            mask = window_sizes == size
            self._by_size[size] = (
                HammingIndex(fingerprints[mask].view(np.uint64), rule.radius),
                item_indices[mask],
                window_offsets[mask],
            )

    def matches(self, batch: pa.Array) -> dict:
        words = split_normalised_words(batch)
        hashes = words.hashes()
        doc_offsets = words.offsets.tolist()
        doc_matches = [[] for _ in range(len(batch))]
        candidates = defaultdict(lambda: defaultdict(set))
        for doc_idx, item_idx, start in self._candidates(hashes, words.offsets):
            candidates[doc_idx][item_idx].add(start - doc_offsets[doc_idx])
        for doc_idx, starts_by_item in candidates.items():
            doc_words = hashes[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]]
            doc_shingles = self._bag(doc_words)
            for item_idx, starts in starts_by_item.items():
                similarity = self._containment(
                    self._bag(self._words_of(item_idx)), doc_shingles
                )
                if similarity >= self._rule.similarity:
                    doc_matches[doc_idx].append(
                        (
                            self._ids[item_idx],
                            similarity,
                            self._first_word(item_idx, doc_words, starts),
                        )
                    )
        return {"matches": pa.array(doc_matches, pa.list_(_MATCH_TYPE))}

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, implied item start offset) for each window within the Hamming radius."""
        bigrams = rolling_hashes(hashes, 2)
        for batch_start in range(0, len(bigrams), WINDOW_BATCH_SIZE):
            bit_counts = BitPrefixCounts(
                bigrams[
                    batch_start : batch_start + WINDOW_BATCH_SIZE + MAX_WINDOW_SIZE - 1
                ]
            )
            for size, (index, item_indices, window_offsets) in self._by_size.items():
                windows, entries = index.search(
                    bit_counts.fingerprints(size)[:WINDOW_BATCH_SIZE]
                )
                doc_indices = (
                    np.searchsorted(offsets, windows + batch_start, "right") - 1
                )
                candidates = np.stack(
                    [
                        doc_indices,
                        item_indices[entries],
                        windows + batch_start - window_offsets[entries],
                    ],
                    axis=1,
                )
                yield from candidates[
                    windows + batch_start + size < offsets[doc_indices + 1]
                ].tolist()
