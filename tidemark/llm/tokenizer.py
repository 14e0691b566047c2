"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from tidemark.llm.kernels.arrays import concat_ranges
from tidemark.llm.kernels.words import split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_BPE_FILENAME = "word_bpe_49k.json"

BATCH_BYTES = 4 << 20
REMEMBERED_TOKENS = 8 << 20
WORDS_PER_CALL = 4096


class Tokenizer:
    """A tokenizer that is read on the driver, broadcast, and loaded once per Python worker. Adds no special tokens.

    Set ``by_word`` only for a vocabulary that drops whitespace and never merges across it. Each worker then
    encodes a word once and caches its token ids, which gives the same result several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, by_word: bool = False
    ) -> None:
        self.version = Path(path).stem
        self._by_word = by_word
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        # Workers reuse a broadcast value across tasks, so anything cached in it persists too.
        state = self._shared.value
        if "loaded" not in state:
            state["loaded"] = tokenizers.Tokenizer.from_str(state["definition"])
            state["loaded"].no_truncation()
            state["loaded"].no_padding()
        if not self._by_word:
            encoded = [
                state["loaded"].encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
                map(len, encoded), np.int64
            )
        if "memory" not in state or state["memory"].is_full:
            state["memory"] = _WordCache(state["loaded"])
        return state["memory"].encode(texts)


def load_word_bpe(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        spark,
        Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / WORD_BPE_FILENAME,
        by_word=True,
    )


class _WordCache:
    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer, self._words = tokenizer, []
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    @property
    def is_full(self) -> bool:
        return len(self._ids) + len(self._offsets) > REMEMBERED_TOKENS

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._entries(words.vocabulary)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        return self._ids[
            concat_ranges(starts[words.ids], lengths[words.ids])
        ], words.total(lengths)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        matches = pc.index_in(
            pa.chunked_array(self._words, vocabulary.type), value_set=vocabulary
        )
        vocab_indices = matches.fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(vocab_indices) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
            ids.append(np.array(encoding.ids, np.uint32))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._words, self._ids, self._offsets = (
            [*self._words, words],
            np.concatenate(ids),
            np.concatenate(offsets),
        )
