"""Exact substring deduplication across documents using a distributed suffix sort.

A *window* is the first ``min_bytes`` bytes of a suffix. Sorting suffixes groups equal windows, and only those in the
earliest document are kept (Lee et al., 2022). Three steps make this scale:

1. Equal windows have the same *anchor*, so anchors are counted first, and only passages whose anchors occur in
   another document become candidates.
2. Candidates are partitioned to co-locate equal windows while avoiding skew. Passages shared by a small group of
   documents are shuffled whole, those with a common anchor are partitioned by anchor, and those with a hot anchor by
   window. Equal passages within a block are deduplicated before the shuffle, keeping the earliest.
3. Each partition's suffixes are merge-sorted per anchor. Comparisons binary-search prefix hashes for the longest
   common extension, and the final order is verified against the bytes, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.frequencies import BLOCK_BYTES, DocumentBlocks, SharedKeys
from tidemark.llm.kernels.arrays import (
    flatten_binary_array,
    distinct_per_list,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    run_starts,
    mix64,
    to_list_array,
)
from tidemark.llm.kernels.suffixes import SuffixSorter, find_fragments
from tidemark.llm.kernels.words import hash_strings

SMALL_GROUP_DOCUMENTS = 32
HOT_KEY_DOCUMENTS = 10_000
PARTITIONS_PER_BLOCK = 2

# Partitioning strategies for an anchor's passages. Larger values identify a document group, shuffled as a unit.
_BY_ANCHOR, _BY_WINDOW = 1, 2

_SPANS_SCHEMA = "block bigint, row bigint, start bigint, length bigint"
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, route bigint, doc_id bigint, passage binary"
_RESULT_SCHEMA = "doc_id bigint, repeats bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_SPAN_COLUMNS = ["block", "row", "start", "length"]
_INT64_MAX = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = HOT_KEY_DOCUMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive)
    and the ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Substrings are matched against the original input and never cross document boundaries. A null text is treated as
    empty. Rows with the same id are not deduplicated against each other, and null ids sort last. Other columns are
    ignored. ``crowded`` is the document frequency above which an anchor is split as a hot key. Both it and
    ``block_bytes`` control task size without affecting the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    blocks = DocumentBlocks(docs, block_bytes)
    num_partitions = blocks.count * PARTITIONS_PER_BLOCK

    def choose_strategy(counts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return np.where(
            counts > crowded,
            _BY_WINDOW,
            np.where(counts > SMALL_GROUP_DOCUMENTS, _BY_ANCHOR, group_ids | 4),
        )

    passages = blocks.visit_with_shared_keys(
        lambda block: _anchor_keys(block, min_bytes),
        lambda block, shared_keys: _partition_passages(
            block, shared_keys, min_bytes, num_partitions
        ),
        _PASSAGES_SCHEMA,
        choose_strategy,
    )
    spans = blocks.group(passages, "route").applyInArrow(
        lambda partition: _find_duplicate_spans(partition, min_bytes), _SPANS_SCHEMA
    )
    return blocks.repeat(blocks.visit(spans, _remove_spans, _RESULT_SCHEMA))


def _anchor_keys(block: pa.Table, width: int) -> np.ndarray:
    fragments = find_fragments(*flatten_binary_array(block["text"]), width)
    return distinct_per_list(fragments.keys, run_offsets(run_starts(fragments.texts)))[
        0
    ]


def _partition_passages(
    block: pa.Table, shared_keys: SharedKeys, width: int, num_partitions: int
) -> pa.Table:
    """Assign a block's candidate passages to partitions. Known duplicates are emitted with a null ``passage``."""
    data, offsets = flatten_binary_array(block["text"])
    raw = data.tobytes()
    doc_ids = block["doc_id"].fill_null(_INT64_MAX).to_numpy()

    def extract_passages(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the passages and a mask of those that also occur in an earlier document of this block."""
        passages = pa.array(
            [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        ids = doc_ids[_text_indices_at(offsets, starts)]
        return passages, ids > _min_per_group(
            ids, passages.dictionary_encode().indices.to_numpy()
        )

    def build_table(
        starts: np.ndarray,
        ends: np.ndarray,
        partition_keys: np.ndarray,
        passages: pa.Array,
    ) -> pa.Table:
        rows = _text_indices_at(offsets, starts)
        span_arrays = [
            pa.repeat(block["block"][0], len(rows)),
            rows,
            starts - offsets[rows],
            ends - starts,
        ]
        partition_ids = (mix64(partition_keys) % num_partitions).view(np.int64)
        return pa.table(
            [*span_arrays, partition_ids, doc_ids[rows], passages],
            [*_SPAN_COLUMNS, "route", "doc_id", "passage"],
        )

    starts, window_counts, partition_keys, strategies = _find_shared_runs(
        data, offsets, shared_keys, width
    )
    ends = starts + window_counts + width - 1
    passages, is_duplicate = extract_passages(starts, ends)
    should_split = (strategies == _BY_WINDOW) & ~is_duplicate
    window_starts = concat_ranges(starts[should_split], window_counts[should_split])
    windows, is_duplicate_window = extract_passages(
        window_starts, window_starts + width
    )
    duplicate_starts, duplicate_ends = _merge_spans(
        offsets,
        np.append(starts[is_duplicate], window_starts[is_duplicate_window]),
        np.append(ends[is_duplicate], window_starts[is_duplicate_window] + width),
    )
    return pa.concat_tables(
        [
            build_table(starts, ends, partition_keys, passages).filter(
                ~(is_duplicate | should_split)
            ),
            build_table(
                window_starts, window_starts + width, hash_strings(windows), windows
            ).filter(~is_duplicate_window),
            build_table(
                duplicate_starts,
                duplicate_ends,
                duplicate_starts,
                pa.nulls(len(duplicate_starts), pa.binary()),
            ),
        ]
    )


def _find_shared_runs(
    data: np.ndarray, offsets: np.ndarray, shared_keys: SharedKeys, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, partition key and strategy of each run of windows that is shuffled as a unit."""
    fragments = find_fragments(data, offsets, width)
    strategies = shared_keys.look_up(fragments.keys)
    fragments = fragments.take(strategies > 0)
    strategies = strategies[strategies > 0]
    partition_keys = np.where(
        strategies > _BY_WINDOW, strategies.astype(np.uint64), fragments.keys
    )
    skipped_bytes = fragments.starts - lengths_to_offsets(fragments.windows)[:-1]
    runs = run_offsets(
        run_starts(fragments.texts, skipped_bytes, partition_keys, strategies)
    )
    first_indices = runs[:-1]
    return (
        fragments.starts[first_indices],
        reduce_lists(np.add, fragments.windows, runs),
        partition_keys[first_indices],
        strategies[first_indices],
    )


def _find_duplicate_spans(partition: pa.Table, width: int) -> pa.Table:
    """Sort a partition's suffixes and return the spans that also occur in an earlier document.

    The first pass sorts one suffix per fragment, up to the fragment's length. If a fragment is a duplicate, so are
    all its windows. The second pass sorts every suffix of the remaining fragments.
    """
    known_duplicates = partition.filter(pc.is_null(partition["passage"]))
    partition = partition.filter(pc.is_valid(partition["passage"]))
    data, offsets = flatten_binary_array(partition["passage"])
    sorter = SuffixSorter(data)
    doc_ids = partition["doc_id"].to_numpy()

    def flag_duplicates(starts, depths, keys, anchors, text_indices) -> np.ndarray:
        order, runs = sorter.sort(
            starts, depths, keys + (anchors - starts).view(np.uint64)
        )
        group_ids = np.empty_like(order)
        group_ids[order] = parent_indices(np.diff(runs))
        return doc_ids[text_indices] > _min_per_group(doc_ids[text_indices], group_ids)

    fragments = find_fragments(data, offsets, width)
    lengths = fragments.windows + width - 1
    is_duplicate = flag_duplicates(
        fragments.starts, lengths, fragments.keys, fragments.anchors, fragments.texts
    )

    remaining = fragments.take(~is_duplicate)
    _, anchor_indices, anchor_counts = np.unique(
        remaining.keys, return_inverse=True, return_counts=True
    )
    remaining = remaining.take(anchor_counts[anchor_indices] > 1)
    suffixes = concat_ranges(remaining.starts, remaining.windows)
    parents = remaining.take(parent_indices(remaining.windows))
    duplicate_starts = suffixes[
        flag_duplicates(
            suffixes,
            np.full(len(suffixes), width),
            parents.keys,
            parents.anchors,
            parents.texts,
        )
    ]

    starts, ends = _merge_spans(
        offsets,
        np.append(fragments.starts[is_duplicate], duplicate_starts),
        np.append((fragments.starts + lengths)[is_duplicate], duplicate_starts + width),
    )
    passage_indices = _text_indices_at(offsets, starts)
    passage_spans = partition.select(_SPAN_COLUMNS).take(passage_indices)
    starts_in_doc = (
        passage_spans["start"].to_numpy() + starts - offsets[passage_indices]
    )
    spans = pa.table(
        [passage_spans["block"], passage_spans["row"], starts_in_doc, ends - starts],
        _SPAN_COLUMNS,
    )
    return pa.concat_tables([known_duplicates.select(_SPAN_COLUMNS), spans])


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = flatten_binary_array(block["text"])
    starts = offsets[spans["row"].to_numpy()] + spans["start"].to_numpy()
    starts, ends = _merge_spans(offsets, starts, starts + spans["length"].to_numpy())
    rows = _text_indices_at(offsets, starts)
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
    kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    kept_bytes = b"".join(data[start:end].data for start, end in kept_ranges)
    kept_offsets = (offsets - lengths_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    span_structs = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "repeats": block["repeats"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(span_structs, span_offsets),
            "kept": pa.Array.from_buffers(pa.binary(), len(block), buffers),
        }
    )


def _text_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(values), _INT64_MAX)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _merge_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent within the same text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_starts(_text_indices_at(offsets, starts))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    runs = run_offsets(is_new_span)
    return starts[runs[:-1]], max_ends[runs[1:] - 1]
