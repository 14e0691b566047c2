"""Prefix-filtered Jaccard join of a few hundred sets (PPJoin+; Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

import numpy as np

from tidemark.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)

SUFFIX_PARTS = 8


def prefix_length(size, stored_count, threshold_pct: int):
    """Return the number of stored tokens in a set's prefix, assuming its omitted tokens are rarer and sort first."""
    return stored_count - (size * threshold_pct + 99) // 100 + 1


class PrefixIndex:
    """Inverted index over the prefix tokens of the sets in ``indexed_ids``.

    ``sizes`` holds the full size of each set. ``tokens`` stores only the tokens that may also occur in another set,
    in ascending order per set, and ``stored_counts`` gives the number stored for each set.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        stored_counts: np.ndarray,
        indexed_ids: np.ndarray,
        threshold_pct: int,
    ):
        unique_tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._sizes = sizes
        self._listed = stored_counts
        self._percent = threshold_pct
        self._offsets = lengths_to_offsets(stored_counts)
        self._holders = parent_indices(stored_counts)
        self._prefixes = prefix_length(sizes, stored_counts, threshold_pct)
        positions = concat_ranges(
            self._offsets[indexed_ids], self._prefixes[indexed_ids]
        )
        self._postings = positions[np.argsort(self._ranks[positions])]
        self._posting_counts = np.bincount(
            self._ranks[positions], minlength=len(unique_tokens)
        )
        self._posting_offsets = lengths_to_offsets(self._posting_counts)
        self._by_set_and_rank = self._holders * len(unique_tokens) + self._ranks
        self._marks = np.zeros(len(unique_tokens), bool)

    def matches(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexed sets before ``probe`` that meet the Jaccard threshold, and their intersection sizes."""
        probe_ranks = self._ranks[self._offsets[probe] : self._offsets[probe + 1]]
        candidates, probe_starts, candidate_starts = self._sharing_a_prefix_token(
            probe, probe_ranks
        )
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        min_overlaps = -(
            -(probe_size + candidate_sizes) * self._percent // (100 + self._percent)
        )
        length_mask = 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self._percent * np.maximum(probe_size, candidate_sizes)
        position_mask = (
            np.minimum(
                len(probe_ranks) - probe_starts,
                self._offsets[candidates + 1] - candidate_starts,
            )
            >= min_overlaps
        )
        remaining = np.flatnonzero(length_mask & position_mask)
        if not len(remaining):
            return remaining, remaining
        remaining = remaining[
            self._suffix_bound(
                probe_ranks,
                candidates[remaining],
                probe_starts[remaining],
                candidate_starts[remaining],
            )
            >= min_overlaps[remaining]
        ]
        overlaps = self._overlaps(probe_ranks, candidates[remaining])
        is_match = overlaps >= min_overlaps[remaining]
        return candidates[remaining][is_match], overlaps[is_match]

    def _sharing_a_prefix_token(
        self, probe: int, probe_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unique candidates and their rarest shared token's index in ``probe_ranks`` and in ``_ranks``."""
        prefix = probe_ranks[: self._prefixes[probe]]
        hits = self._postings[
            concat_ranges(self._posting_offsets[prefix], self._posting_counts[prefix])
        ]
        hits = hits[hits < self._offsets[probe]]
        first_hits = np.full(probe, len(self._ranks))
        np.minimum.at(first_hits, self._holders[hits], hits)
        candidates = np.flatnonzero(first_hits < len(self._ranks))
        return (
            candidates,
            np.searchsorted(probe_ranks, self._ranks[first_hits[candidates]]),
            first_hits[candidates],
        )

    def _suffix_bound(
        self, probe_ranks, candidates, probe_starts, candidate_starts
    ) -> np.ndarray:
        """Return an upper bound on the overlap with each candidate.

        Both suffixes are split at the same pivots, and each pair of parts overlaps by at most the shorter length.
        """
        probe_splits = np.arange(SUFFIX_PARTS + 1) * len(probe_ranks) // SUFFIX_PARTS
        pivots = np.append(probe_ranks[probe_splits[:-1]], probe_ranks[-1] + 1)
        candidate_splits = np.searchsorted(
            self._by_set_and_rank, candidates[:, None] * len(self._marks) + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_starts[:, None]))
        candidate_part_sizes = np.diff(
            np.maximum(candidate_splits, candidate_starts[:, None])
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _overlaps(self, probe_ranks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        self._marks[probe_ranks] = True
        is_shared = self._marks[
            self._ranks[
                concat_ranges(self._offsets[candidates], self._listed[candidates])
            ]
        ]
        self._marks[probe_ranks] = False
        return reduce_lists(
            np.add, is_shared, lengths_to_offsets(self._listed[candidates])
        )
