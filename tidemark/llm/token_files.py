"""Write a corpus as compressed token id files and read them back.

A folder holds ``.pfor`` files whose names sort in document order, and a Parquet ``manifest`` that lists them. The
manifest is written last, so a folder without one is incomplete. The file layout is little-endian::

    blocks        token ids of all documents, in patched frame-of-reference (PFOR) blocks of 128
    block index   i64 byte offset of each block, followed by the end offset
    token index   i64 token offset of each document, followed by the total token count
    documents     i64 doc_id of each document, then a null mask with one byte per document (1 = null)
    footer        i64 block count, i64 document count, 8 magic bytes

The two indexes let a training job read any document or token range without decoding the rest of the file.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.corpus import split_batches, texts
from tidemark.llm.kernels.arrays import chunk_by_size, lengths_to_offsets
from tidemark.llm.kernels.packing import BLOCK_SIZE, pack, unpack
from tidemark.llm.tokenizer import BATCH_BYTES, Tokenizer
from tidemark.plans.layout import sort_with_salt
from tidemark.session import get_fixed_partition_count
from tidemark.sources.folders import Folder
from tidemark.sources.inputs import read_parquet

FORMAT_MAGIC = b"TMPFOR01"
MANIFEST = "manifest"
TOKENS_PER_FILE = 1 << 28
TOKENS_PER_BATCH = 2048 * BLOCK_SIZE

_FOOTER_FORMAT = "<qq8s"
_FILE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    eos_id: int,
    percentile: float = 90,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be new or empty, on a file system that all executors can access through PyArrow. Each block is
    packed at the bit width that fits ``percentile`` percent of its values, and a file is closed once it reaches
    ``file_tokens`` tokens. Files are written to a temporary path and renamed when complete. Task retries are
    idempotent: they write identical bytes.

    Every row is written, including duplicates. A null or empty text is stored as just ``eos_id``. Null ``doc_id``
    values sort last, and ties are broken by a hash of the text. An empty input produces no token files. Other
    columns are ignored.
    """
    output_dir = Folder(docs.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = output_dir.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches, min(BATCH_BYTES, file_tokens))
        for file_index, first_batch in enumerate(batch_iter):
            filename = (
                f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}.pfor"
            )
            fs, path = _resolve_filesystem(f"{uri}/{filename}")
            temp_path = f"{path}.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                writer = _FileWriter(stream, percentile)
                for batch in chain([first_batch], batch_iter):
                    token_ids, lengths = tokenizer.encode(batch["text"])
                    writer.add(
                        batch["doc_id"],
                        np.insert(token_ids, np.cumsum(lengths), eos_id),
                        lengths + 1,
                    )
                    if writer.tokens >= file_tokens:
                        break
                file_stats = writer.finish()
            fs.move(temp_path, path)
            yield pa.RecordBatch.from_pylist([{"file": filename, **file_stats}])

    output_dir.create()
    keyed_docs = texts(docs).selectExpr(
        "*", "doc_id IS NULL AS unnamed", "xxhash64(text) AS text_hash"
    )
    files = (
        sort_with_salt(keyed_docs, "unnamed", "doc_id", "text_hash")
        .select("doc_id", "text")
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    manifest = files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    manifest.write.parquet(str(output_dir / MANIFEST))
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``, with its size statistics and ``start``, its global token offset."""
    return read_parquet(
        spark, Folder(spark, folder) / MANIFEST, f"{_FILE_STATS_SCHEMA}, start bigint"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. Decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{uri}/{entry['file']}")
            with fs.open_input_file(path) as stream:
                yield from TokenFile(stream).documents(entry["start"])

    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartitionByRange(get_fixed_partition_count(spark), "file")
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Document ``i`` spans tokens ``[starts[i], starts[i + 1])``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        footer_start = stream.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(FORMAT_MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        n_int64s = n_blocks + 2 * n_documents + 2
        metadata = stream.read_at(
            8 * n_int64s + n_documents, footer_start - 8 * n_int64s - n_documents
        )
        sections = np.split(
            np.frombuffer(metadata, "<i8", n_int64s),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self._stream, (self._block_starts, self.starts, doc_ids) = stream, sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(metadata, bool, offset=8 * n_int64s)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        offsets = self._block_starts[first_block : -(-end // BLOCK_SIZE) + 1]
        packed = np.frombuffer(
            self._stream.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack(packed, offsets[:-1] - offsets[0])[
            start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE
        ]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        for start_doc, end_doc in chunk_by_size(np.diff(self.starts), TOKENS_PER_BATCH):
            starts = self.starts[start_doc : end_doc + 1]
            byte_offsets = (4 * (starts - starts[0])).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(self.ids(starts[0], starts[-1])),
            ]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:end_doc],
                    "start": starts[:-1] + token_offset,
                    "n_tokens": np.diff(starts),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), end_doc - start_doc, buffers
                    ),
                }
            )


class _FileWriter:
    """Streaming writer that packs and flushes blocks as they fill, accumulating only the indexes in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self.tokens = 0
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes = []
        self._counts = []
        self._doc_ids = []
        self._unnamed = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        # Copy, because a view would keep the whole batch of texts in memory.
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._unnamed.append(doc_ids.is_null().to_numpy(zero_copy_only=False))
        self._counts.append(token_counts)
        self.tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict:
        self._write_blocks(self._waiting)
        block_sizes = np.concatenate(self._block_sizes)
        token_counts = np.concatenate(self._counts)
        self._stream.write(
            np.concatenate(
                [
                    lengths_to_offsets(block_sizes),
                    lengths_to_offsets(token_counts),
                    *self._doc_ids,
                ]
            ).astype("<i8")
        )
        self._stream.write(np.concatenate(self._unnamed).tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT, len(block_sizes), len(token_counts), FORMAT_MAGIC
            )
        )
        return {
            "n_documents": len(token_counts),
            "n_tokens": self.tokens,
            "n_bytes": self._stream.tell(),
        }

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), TOKENS_PER_BATCH):
            packed, block_sizes = pack(
                token_ids[start : start + TOKENS_PER_BATCH], self._percentile
            )
            self._stream.write(packed)
            self._block_sizes.append(block_sizes)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
