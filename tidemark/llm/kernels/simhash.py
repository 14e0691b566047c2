"""SimHash fingerprints of sliding windows (Charikar, 2002) and exact search by Hamming distance."""

from __future__ import annotations

import numpy as np

from tidemark.llm.kernels.arrays import lengths_to_offsets, concat_ranges

MAX_WINDOW_SIZE = 127
FINGERPRINT_BLOCKS = 4

_BYTE_LSB_MASK = 0x0101010101010101
_LANES = np.arange(8, dtype=np.uint64)[:, None]


class BitPrefixCounts:
    """Prefix sums of each of the 64 bits over a sequence of feature hashes, stored as one byte per bit."""

    def __init__(self, features: np.ndarray) -> None:
        self._sums = np.zeros((len(_LANES), len(features) + 1), np.uint64)
        np.cumsum(features >> _LANES & _BYTE_LSB_MASK, axis=1, out=self._sums[:, 1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of each sliding window. A bit is set if more than half of the features have it set."""
        # Carries between bytes cancel in the subtraction. Adding the bias sets a byte's top bit on a majority.
        votes = self._sums[:, window_size:] - self._sums[:, :-window_size]
        votes += (MAX_WINDOW_SIZE - window_size // 2) * _BYTE_LSB_MASK
        votes &= _BYTE_LSB_MASK << 7
        votes >>= _LANES[::-1]
        return np.bitwise_or.reduce(votes, axis=0)


class HammingIndex:
    """Multi-index hashing to find all fingerprints within ``radius`` bits (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four 16-bit blocks. Any pair within the radius differs by at most ``radius // 4``
    bits in some block. Each block is indexed under all values within that distance, so a query needs four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        values = np.arange(1 << 16)
        flip_masks = values[np.bitwise_count(values) <= radius // FINGERPRINT_BLOCKS]
        self._radius, self._tables = radius, []
        for block in _blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=len(values))
            entries = np.argsort(bucket_keys) // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )
        self._fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all distinct pairs within the radius."""
        matches = []
        for block, (non_empty, offsets, entries) in zip(_blocks(queries), self._tables):
            query_ids = np.flatnonzero(non_empty[block])
            starts = offsets[block[query_ids]]
            counts = offsets[block[query_ids] + 1] - starts
            query_ids = np.repeat(query_ids, counts)
            candidate_ids = entries[concat_ranges(starts, counts)]
            hits = np.flatnonzero(
                np.bitwise_count(
                    queries[query_ids] ^ self._fingerprints.take(candidate_ids)
                )
                <= self._radius
            )
            matches.append(query_ids[hits] << 32 | candidate_ids[hits])
        pairs = np.unique(np.concatenate(matches))
        return pairs >> 32, pairs & 0xFFFFFFFF


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16)
        .reshape(-1, FINGERPRINT_BLOCKS)
        .T.astype(np.intp, order="C")
    )
