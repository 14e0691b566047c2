"""Suffix sorting with polynomial hashes, and anchor selection to determine which suffixes must be compared."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.kernels.arrays import concat_ranges, run_offsets, run_starts, mix64

ANCHOR_BASE = 0xD6E8FEB86659FD93
SLICE_SIZE = 1 << 15


def modular_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers ``2..count+1`` of an odd ``base`` and ``1..count+1`` of its inverse, modulo ``2 ** 64``."""
    powers, inverse_powers = (
        np.cumprod(np.full(count + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    return powers[1:], inverse_powers


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, which give the hash of any substring in constant time."""

    def __init__(self, data: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> None:
        base_powers, self._falling = powers
        self._data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * base_powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._falling[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._falling[
            : len(self._sums) - length
        ]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Find the longest common prefix length of each suffix pair by binary search, capped at ``depths``."""
        lcp_lengths = depths.copy()
        mismatches = np.flatnonzero(self.of(left, depths) != self.of(right, depths))
        left = left[mismatches]
        right = right[mismatches]
        low = np.zeros_like(mismatches)
        high = depths[mismatches]
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            mid = (low + high) >> 1
            is_equal = self.of(left, mid) == self.of(right, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp_lengths[mismatches] = low
        return lcp_lengths

    def compare(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Compare ``depths`` bytes at ``left`` and ``right``, returning -1 (less), 0 (equal) or 1 (greater)."""
        diff_offsets = np.minimum(
            self.common_extension(left, right, depths), depths - 1
        )
        return np.sign(
            self._data[left + diff_offsets].astype(np.int16)
            - self._data[right + diff_offsets]
        )


def merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, depths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the suffixes within each list. ``depths`` must be constant within a list.

    Merges are vectorised per level: each suffix in a right run is positioned in the left run by binary search.
    """
    order, width = np.arange(len(starts)), 1
    list_starts, list_ends = offsets[:-1], offsets[1:]
    while (unsorted := list_ends - list_starts > width).any():
        list_starts = list_starts[unsorted]
        list_ends = list_ends[unsorted]
        merge_counts = (list_ends - list_starts + width - 1) // (2 * width)
        mids = (
            np.repeat(list_starts, merge_counts)
            + concat_ranges(0, merge_counts) * 2 * width
            + width
        )
        right_sizes = np.minimum(np.repeat(list_ends, merge_counts) - mids, width)
        needs_merge = (
            hashes.compare(starts[order[mids - 1]], starts[order[mids]], depths[mids])
            > 0
        )
        mids = mids[needs_merge]
        right_sizes = right_sizes[needs_merge]

        right_indices = concat_ranges(mids, right_sizes)
        repeated_mids = np.repeat(mids, right_sizes)
        right_starts = starts[order[right_indices]]
        right_depths = depths[right_indices]
        insert_at = repeated_mids - width
        for step in [width >> shift for shift in range(1, width.bit_length())] + [1]:
            insert_at += step * (
                hashes.compare(
                    starts[order[insert_at + step - 1]], right_starts, right_depths
                )
                <= 0
            )
        # Insertion points only decrease after a hash collision; the running maximum keeps the permutation valid.
        targets = np.maximum.accumulate(insert_at) + right_indices - repeated_mids

        merged_indices = concat_ranges(mids - width, right_sizes + width)
        left_order = order[concat_ranges(mids - width, np.full(len(mids), width))]
        right_order = order[right_indices]
        (
            order[np.delete(merged_indices, np.searchsorted(merged_indices, targets))],
            order[targets],
        ) = (left_order, right_order)
        width *= 2
    return order


class SuffixSorter:
    """Sorts suffixes using hashes, verifies the result against the bytes, and retries with a new base on collision."""

    def __init__(self, data: np.ndarray, bases: Iterable[int] | None = None) -> None:
        self._data = data
        self._bases = iter(
            bases
            or (
                int(mix64(np.array([attempt]))[0]) | 1 for attempt in itertools.count(1)
            )
        )
        self._rehash()

    def sort(
        self, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by bucket, depth and first ``depths`` bytes, and the run offsets of equal suffixes."""
        group_order = np.lexsort((depths, buckets))
        starts = starts[group_order]
        depths = depths[group_order]
        is_run_start = run_starts(buckets[group_order], depths)
        inner_indices = np.flatnonzero(~is_run_start)
        while True:
            order = merge_sort(self._hashes, starts, depths, run_offsets(is_run_start))
            adjacent_pairs = (
                starts[order[inner_indices - 1]],
                starts[order[inner_indices]],
                depths[inner_indices],
            )
            signs = self._hashes.compare(*adjacent_pairs)
            if (signs <= 0).all() and np.array_equal(
                signs, self._compare_bytes(*adjacent_pairs)
            ):
                is_run_start[inner_indices] = signs < 0
                return group_order[order], run_offsets(is_run_start)
            self._rehash()

    def _rehash(self) -> None:
        self._hashes = PrefixHashes(
            self._data, modular_powers(next(self._bases), len(self._data))
        )

    def _compare_bytes(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        max_depth = int(depths.max(initial=1))
        suffixes = sliding_window_view(np.pad(self._data, (0, max_depth)), max_depth)
        diff_offsets = np.empty(len(left), np.int64)
        for chunk_start in range(0, len(left), SLICE_SIZE):
            chunk = slice(chunk_start, chunk_start + SLICE_SIZE)
            differs = suffixes[left[chunk]] != suffixes[right[chunk]]
            differs[np.arange(len(differs)), depths[chunk] - 1] = True
            diff_offsets[chunk] = differs.argmax(axis=1)
        return np.sign(
            self._data[left + diff_offsets].astype(np.int16)
            - self._data[right + diff_offsets]
        )


class Fragments(NamedTuple):
    """Runs of consecutive windows with the same anchor. Positions are offsets into the concatenated texts."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> Fragments:
        return self._make(column[selection] for column in self)


def find_fragments(data: np.ndarray, offsets: np.ndarray, width: int) -> Fragments:
    """Group the ``width``-byte windows of each text into fragments.

    A window's anchor is its minimizer (Roberts et al., 2004): the substring with the smallest hash among those three
    fifths of its length. It depends only on the window's bytes, so equal windows share an anchor and its offset.
    """
    anchor_length = max(width * 3 // 5, 1)
    num_candidates = width - anchor_length + 1
    powers = modular_powers(ANCHOR_BASE, SLICE_SIZE + width)
    positions = np.arange(SLICE_SIZE + width, dtype=np.uint64)
    chunks = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)]
    for chunk_start in range(0, len(data) - width + 1, SLICE_SIZE):
        hashes = PrefixHashes(
            data[chunk_start : chunk_start + SLICE_SIZE + width - 1], powers
        ).of_all(anchor_length)
        minimizers = hashes & 0xFFFFFFFF00000000 | positions[: len(hashes)]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        is_run_start = run_starts(minimizers)
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        bounds = run_offsets(is_run_start) + chunk_start
        text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
        window_counts = (
            np.minimum(bounds[1:], offsets[text_ids + 1] - width + 1) - bounds[:-1]
        )
        valid = np.flatnonzero(window_counts > 0)
        anchors = (minimizers[bounds[valid] - chunk_start] & 0xFFFFFFFF).view(np.int64)
        chunks.append(
            (
                text_ids[valid],
                bounds[valid],
                window_counts[valid],
                anchors + chunk_start,
                mix64(hashes[anchors]),
            )
        )
    return Fragments(*map(np.concatenate, zip(*chunks)))
