"""Batch word tokenisation, and hashing of word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.kernels.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    mix64,
    to_list_array,
    combine_chunks,
)

_MULTIPLIER = 0x9E3779B97F4A7C15

# Spaces and punctuation in the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return reduce_lists(np.add, vocab_values[self.ids], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split each text on ASCII whitespace. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(combine_chunks(texts))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.intp)
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    counts = reduce_lists(
        np.add, non_empty, lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    )
    return EncodedWords(encoded.dictionary, ids[non_empty], lengths_to_offsets(counts))


def split_normalised_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Lowercase each text and split it on whitespace and punctuation."""
    data, offsets = flatten_binary_array(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    normalised = pa.py_buffer(data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalised)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def rolling_hashes(items: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` 64-bit items."""
    num_windows = max(len(items) - window_size + 1, 0)
    hashes = items[:num_windows].copy()
    for step in range(1, window_size):
        hashes *= _MULTIPLIER
        hashes += items[step : step + num_windows]
    return mix64(hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's ``size``-word shingles. A shorter non-empty text yields one."""
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return rolling_hashes(padded, size)[
        concat_ranges(starts[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def character_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each word's character n-grams, padding the word with a space on each side."""
    joined = pc.binary_join(
        to_list_array(vocabulary.cast(pa.string()), np.array([0, len(vocabulary)])), " "
    )[0].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    starts = lengths_to_offsets(lengths + 1)[:-1]
    counts = [np.maximum(lengths + 3 - size, 0) for size in sizes]
    offsets = lengths_to_offsets(sum(counts))
    hashes = np.empty(offsets[-1], np.uint64)
    write_offsets = offsets[:-1]
    for size, count in zip(sizes, counts):
        hashes[concat_ranges(write_offsets, count)] = rolling_hashes(code_points, size)[
            concat_ranges(starts, count)
        ]
        write_offsets = write_offsets + count
    return hashes, offsets


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slot indices in a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)
