"""Sort, deduplicate and serialize a task's rows in bounded-size chunks to avoid spilling to disk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

CHUNK_BYTES = 48 * 1024 * 1024


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each value as a compact integer type, with nulls first."""
    encoded = column.combine_chunks().dictionary_encode()
    ranks = pc.rank(encoded.dictionary).take(encoded.indices).fill_null(0)
    return ranks.to_numpy().astype(np.min_scalar_type(len(encoded.dictionary)))


def _sort_and_group(
    rows: pa.Table, keys: Sequence[str], sort_by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows by ``keys`` then ``sort_by``, and the key group boundaries in that order."""
    ranks = [_ranks(rows[name]) for name in (*keys, *sort_by)]
    order = np.lexsort(ranks[::-1])
    key_changed = np.any(
        [np.diff(rank[order]) != 0 for rank in ranks[: len(keys)]], axis=0
    )
    return order, np.flatnonzero(np.r_[True, key_changed, True])


def thin(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], highest: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk by ``keys``, keeping the greatest row by ``highest`` and adding a ``copies`` count."""
    for rows in _iter_chunks(batches):
        order, bounds = _sort_and_group(rows, keys, highest)
        deduplicated = rows.take(order[bounds[1:] - 1]).append_column(
            "copies", pa.array(np.diff(bounds), pa.int64())
        )
        yield from deduplicated.to_batches(10_000)


def tally(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each chunk by ``keys`` into a row count, non-null value count and value sum, sorted by key."""
    for rows in _iter_chunks(batches):
        order, bounds = _sort_and_group(rows, keys, ())
        starts, values = bounds[:-1], rows["value"].take(order)
        aggregates = {
            "row_count": np.diff(bounds),
            "value_count": np.add.reduceat(
                values.is_valid().to_numpy(), starts, dtype=np.int64
            ),
            "value_sum": np.add.reduceat(values.fill_null(0).to_numpy(), starts),
        }
        yield from pa.table(
            {key: rows[key].take(order[starts]) for key in keys} | aggregates
        ).to_batches(10_000)


def pack(
    batches: Iterable[pa.RecordBatch], key: str, sort_by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk and ``key``, with its ``row_count`` and its sorted rows as Parquet bytes in ``parcel``."""
    for rows in _iter_chunks(batches):
        order, bounds = _sort_and_group(rows, [key], sort_by)
        sorted_rows = rows.take(order)
        payloads = pa.array(
            [
                _serialize_rows(sorted_rows[start:end], sort_by[:1])
                for start, end in pairwise(bounds)
            ],
            pa.binary(),
        )
        keys = sorted_rows[key].take(bounds[:-1])
        yield from pa.table(
            {key: keys, "row_count": np.diff(bounds), "parcel": payloads}
        ).to_batches()


def _serialize_rows(rows: pa.Table, sorted_columns: Sequence[str]) -> bytes:
    """Serialize rows to Parquet. ``sorted_columns`` skip dictionary encoding, as runs compress better without it."""
    sink = pa.BufferOutputStream()
    dictionary_columns = [
        name for name in rows.column_names if name not in sorted_columns
    ]
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the Parquet bytes in the ``parcel`` column into record batches."""
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                10_000, use_threads=False
            )
