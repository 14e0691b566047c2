"""Shared helpers for corpus operators: reading text, processing it in bounded batches, and filtering rows by key.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Either may be null or duplicated, so
filter results identify rows by ``row_key``, a composite of the id and a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.kernels.arrays import chunk_by_size
from tidemark.plans.joins import Lookup

DOC_ID = "CAST(doc_id AS bigint)"
RAW_TEXT = "coalesce(CAST(text AS string), '')"
TEXT = f"make_valid_utf8({RAW_TEXT})"
ROW_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({RAW_TEXT}))"
WORD_COUNT = rf"CAST(regexp_count({RAW_TEXT}, r'[^\x20\x09-\x0D]+') AS bigint)"

BATCH_BYTES = 1 << 20
ROW_BYTES = 64


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, max_bytes
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow would otherwise retain the memory of its largest batch.
    pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.Array], dict],
    result_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``result_schema`` columns that ``compute`` returns for each batch of texts."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            passthrough_columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough_columns | compute(batch["text"]))

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in rows.dtypes if name != "text"
    ]
    return rows.mapInArrow(
        process_batches, ", ".join([*passthrough_fields, result_schema])
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``document`` struct to avoid column name collisions."""
    return docs.selectExpr("struct(*) AS document", f"{ROW_KEY} AS row_key")


def drop_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` is in ``row_keys``, preserving all columns."""
    excluded_keys = Lookup(row_keys.select("row_key").distinct(), ["row_key"])
    return excluded_keys.join(with_row_key(docs), "left_anti").select("document.*")
