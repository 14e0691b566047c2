"""Compute corpus-wide document frequencies for the keys that each document shares with others.

Deduplication generates about one key per word, and most keys are unique. To find the shared ones cheaply, documents
are hash-partitioned into *blocks* of a few megabytes and keys into the same number of *buckets*. Each block sends its
pre-aggregated key counts to the buckets and receives only the shared keys back. A hot key found in a third of the
corpus therefore costs one entry per block, and no task handles more than about a block of data.

Entries are shuffled as packed binary payloads, many per row. Above about a thousand blocks they are routed through
intermediate shuffle stages so that each row still holds hundreds of entries. One intermediate stage scales to
terabytes and two to petabytes.

Within a bucket, a key is identified by 32 bits. The bucket count grows with the corpus, so about one key in 5,000
collides with another at any scale. Counts are therefore upper bounds that are consistent across documents, and
operators use them only to order and route work.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import DOC_ID, RAW_TEXT, ROW_BYTES
from tidemark.llm.kernels.arrays import run_offsets, run_starts, mix64
from tidemark.plans.layout import repeat_rows
from tidemark.session import get_fixed_partition_count

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK, MOST_TASKS = 4, 1 << 16
FAN_OUT = 1024

# A payload is a four-row matrix of 32-bit values. The first row holds the destination bucket or block ids.
_PAYLOAD_SCHEMA = "target bigint, origin bigint, entries binary"
_ENTRY_ROWS = 4


class SharedKeys:
    """Lookup of one block's keys that occur in more than one document."""

    def __init__(self, payloads: pa.Table, num_buckets: int) -> None:
        _, bucket_ids, low_bits, summaries = _unpack_payloads(payloads)
        codes = bucket_ids.astype(np.int64) << 32 | low_bits
        order = np.argsort(codes)
        # Append a sentinel greater than every code. Lookups of unshared keys resolve to it.
        self._codes = np.append(codes[order], np.iinfo(np.int64).max)
        self._summaries = np.append(summaries[order], 0)
        self._buckets = num_buckets

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the summary of each key, or 0 if it occurs in no other document."""
        codes = _codes(keys, self._buckets)
        indices = np.searchsorted(self._codes, codes)
        indices[self._codes[indices] != codes] = -1
        return self._summaries[indices]


class DocumentBlocks:
    """The distinct documents of a table, hash-partitioned into blocks by id and text.

    Callbacks receive a block as an Arrow table of ``doc_id``, ``text``, ``text_hash``, ``repeats`` (the number of
    identical rows) and ``block``. Its rows and their order are deterministic, so a retried task sees the same block.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        rows = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{RAW_TEXT} AS text")
        total_bytes, self.has_repeats = (
            rows.groupBy(*named_columns(row_hash="xxhash64(doc_id, text)"))
            .agg(
                *named_columns(
                    size=f"max(octet_length(text)) + {ROW_BYTES}L", repeats="count(*)"
                )
            )
            .selectExpr("coalesce(sum(size), 0)", "count_if(repeats > 1) > 0")
            .first()
        )
        if self.has_repeats:
            rows = rows.groupBy("doc_id", "text").agg(
                *named_columns(repeats="count(*)")
            )
        else:
            rows = rows.selectExpr("*", "1L AS repeats")
        min_partitions = get_fixed_partition_count(docs.sparkSession)
        self.count = max(
            math.ceil(total_bytes / block_bytes), min_partitions * BLOCKS_PER_TASK
        )
        self.tasks = min(self.count // BLOCKS_PER_TASK, max(min_partitions, MOST_TASKS))
        docs_with_block = rows.selectExpr(
            "*",
            "xxhash64(text) AS text_hash",
            f"pmod(xxhash64(doc_id, text), {self.count}L) AS block",
        )
        self._blocks = self.group(docs_with_block, "block")

    def group(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Repartition and group by ``keys``, whose cardinality should be close to the number of blocks."""
        return rows.repartition(self.tasks, *keys).groupBy(*keys)

    def visit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on the ``block`` column and apply ``func`` to each pair."""

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(
                block.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                side_rows,
            )

        return self._blocks.cogroup(self.group(side_input, "block")).applyInArrow(
            process_block, schema
        )

    def visit_with_shared_keys(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, SharedKeys], pa.Table],
        schema: str,
        summarise: Callable[
            [np.ndarray, np.ndarray], np.ndarray
        ] = lambda counts, block_set_hashes: counts,
    ) -> DataFrame:
        """Count keys over the whole corpus, then call ``func`` with each block and its shared keys.

        ``extract_keys`` returns a block's uniformly hashed 64-bit keys, each once per document that contains it. For
        each shared key, blocks receive a positive 32-bit summary that ``summarise`` computes from the key's count and
        a hash of the set of blocks in which it occurs. The default summary is the count.
        """
        num_buckets = self.count
        num_hops = next(
            hops for hops in itertools.count(1) if FAN_OUT**hops >= self.count
        )
        fan_out = math.ceil(self.count ** (1 / num_hops))
        max_range_width = fan_out ** (num_hops - 1)

        def count_block_keys(block: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            codes, counts = np.unique(
                _codes(extract_keys(block), num_buckets), return_counts=True
            )
            return _pack_payloads(
                [
                    codes >> 32,
                    np.full(len(codes), block_id),
                    codes & 0xFFFFFFFF,
                    counts,
                ],
                block_id,
                max_range_width,
            )

        def aggregate_bucket(payloads: pa.Table) -> pa.Table:
            bucket_ids, block_ids, low_bits, counts = _unpack_payloads(payloads)
            distinct_keys, key_indices = np.unique(low_bits, return_inverse=True)
            totals = (
                np.bincount(key_indices, counts)
                .clip(max=np.iinfo(np.int32).max)
                .astype(np.uint32)
            )
            block_set_hashes = np.zeros(len(distinct_keys), np.uint32)
            np.add.at(
                block_set_hashes, key_indices, mix64(block_ids + 1).astype(np.uint32)
            )
            entries = (
                block_ids,
                bucket_ids,
                low_bits,
                summarise(totals, block_set_hashes)[key_indices],
            )
            is_shared = totals[key_indices] > 1
            return _pack_payloads(
                [row[is_shared] for row in entries], int(bucket_ids[0]), max_range_width
            )

        def route_payloads(payloads: DataFrame) -> DataFrame:
            """Run the intermediate shuffles: merge adjacent origins per destination range, then split the range."""
            for remaining_hops in reversed(range(num_hops - 1)):
                rekeyed = payloads.selectExpr(
                    "target", f"origin DIV {fan_out} AS origin", "entries"
                )
                payloads = self.group(rekeyed, "target", "origin").applyInArrow(
                    _make_payload_router(fan_out**remaining_hops), _PAYLOAD_SCHEMA
                )
            return payloads

        partial_counts = route_payloads(
            self._blocks.applyInArrow(count_block_keys, _PAYLOAD_SCHEMA)
        )
        shared_keys = route_payloads(
            self.group(partial_counts, "target").applyInArrow(
                aggregate_bucket, _PAYLOAD_SCHEMA
            )
        )
        side_input = shared_keys.selectExpr("target AS block", "entries")
        return self.visit(
            side_input,
            lambda block, payloads: func(block, SharedKeys(payloads, num_buckets)),
            schema,
        )

    def repeat(self, results: DataFrame) -> DataFrame:
        """Expand one result per distinct document into one per input row, using the ``repeats`` column."""
        return (
            repeat_rows(results, "repeats")
            if self.has_repeats
            else results.drop("repeats")
        )


def _codes(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each key as an int64 with its bucket id in the upper half and its low 32 bits in the lower half."""
    return ((keys >> 32) * num_buckets & 0xFFFFFFFF00000000 | keys & 0xFFFFFFFF).view(
        np.int64
    )


def _pack_payloads(
    rows: Sequence[np.ndarray], origin: int, range_width: int
) -> pa.Table:
    """Pack entries into one payload per range of ``range_width`` destination ids."""
    entries = np.array(rows, np.uint32).take(np.argsort(rows[0], kind="stable"), axis=1)
    targets = entries[0].astype(np.int64) // range_width
    offsets = run_offsets(run_starts(targets))
    packed = pa.array(
        [entries[:, start:end].tobytes() for start, end in itertools.pairwise(offsets)],
        pa.binary(),
    )
    return pa.table(
        {
            "target": targets[offsets[:-1]],
            "origin": np.full(len(packed), origin),
            "entries": packed,
        }
    )


def _unpack_payloads(payloads: pa.Table) -> np.ndarray:
    packed = [b"", *payloads["entries"].to_pylist()]
    return np.hstack(
        [
            np.frombuffer(payload, np.uint32).reshape(_ENTRY_ROWS, -1)
            for payload in packed
        ]
    )


def _make_payload_router(range_width: int) -> Callable[[pa.Table], pa.Table]:
    return lambda payloads: _pack_payloads(
        _unpack_payloads(payloads), payloads["origin"][0].as_py(), range_width
    )
