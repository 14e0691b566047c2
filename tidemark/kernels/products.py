"""Pairwise statistics and nearest-neighbour search, using matrix products to avoid enumerating row pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.kernels.blocks import to_list_array

MAX_MATRIX_SIDE = 512
KMEANS_ITERATIONS = 8

# Cosine similarities that match to this many decimal places are treated as equal.
DECIMALS = 12
ROUNDING_TOLERANCE = 10.0**-DECIMALS


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def market_pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial correlation sums per batch and market pair. Each row lists one point's ``scores`` by market."""
    for batch in batches:
        entries = batch["scores"].flatten()
        markets = entries.field("dma_name").dictionary_encode()
        if len(markets.dictionary) > MAX_MATRIX_SIDE and len(batch) > 1:
            yield from market_pair_sums(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
            continue
        max_scores = np.full((len(batch), len(markets.dictionary)), -np.inf)
        indices = (
            np.repeat(np.arange(len(batch)), batch["scores"].value_lengths()),
            markets.indices.to_numpy(),
        )
        np.maximum.at(max_scores, indices, entries.field("score").to_numpy())
        present = 1.0 * np.isfinite(max_scores)
        scores = np.where(np.isfinite(max_scores), max_scores, 0)
        pair_counts = present.T @ present
        products = scores.T @ scores
        sums = scores.T @ present
        sum_squares = (scores * scores).T @ present
        a, b = np.nonzero(np.triu(pair_counts, 1))
        name_ranks = np.argsort(
            np.argsort(markets.dictionary.to_numpy(zero_copy_only=False))
        )
        a, b = np.where(name_ranks[a] < name_ranks[b], (a, b), (b, a))
        yield pa.record_batch(
            {
                "dma_a": markets.dictionary.take(a),
                "dma_b": markets.dictionary.take(b),
                "n": pair_counts[a, b],
                "x": sums[a, b],
                "y": sums[b, a],
                "xx": sum_squares[a, b],
                "yy": sum_squares[b, a],
                "xy": products[a, b],
            }
        )


def nearest_centroids(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest centroids, by descending cosine similarity."""
    nearest = []
    for start in range(0, len(vectors), MAX_MATRIX_SIDE):
        distances = -vectors[start : start + MAX_MATRIX_SIDE] @ centres.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        nearest.append(
            np.take_along_axis(
                top_k, np.argsort(np.take_along_axis(distances, top_k, 1), axis=1), 1
            )
        )
    return np.concatenate(nearest)


def fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors, using the first ``n_clusters`` as initial centroids."""
    centres = sample[:n_clusters]
    for _ in range(KMEANS_ITERATIONS):
        sums = ROUNDING_TOLERANCE * centres
        np.add.at(sums, nearest_centroids(sample, centres, 1)[:, 0], sample)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def assign_cells(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, probes: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``cells`` column with the ``probes`` cells nearest to each ``vector``, starting with its own cell."""
    for batch in filter(len, batches):
        yield batch.append_column(
            "cells",
            to_list_array(
                nearest_centroids(to_matrix(batch["vector"]), centres, probes).T
            ),
        )


def _top_k_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int, above: float
) -> tuple[np.ndarray, ...]:
    """Find each query's ``k`` nearest candidates with cosine similarity greater than ``above``, including ties."""
    similarities = queries @ candidates.T
    kth = -min(k, len(candidates))
    threshold = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - ROUNDING_TOLERANCE,
        above + ROUNDING_TOLERANCE,
    )
    query_idx, neighbour_idx = np.nonzero(similarities >= threshold)
    return (
        query_idx,
        neighbour_idx,
        np.round(similarities[query_idx, neighbour_idx], DECIMALS),
    )


def probes_needed(
    batches: Iterable[pa.RecordBatch],
    trials: np.ndarray,
    centres: np.ndarray,
    k: int,
    above: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each trial vector's nearest neighbours per batch, with the number of cells to probe to find each one."""
    cell_ranks = np.argsort(np.argsort(-trials @ centres.T, axis=1), axis=1)
    for batch in filter(len, batches):
        vectors = to_matrix(batch["vector"])
        trial_idx, neighbour_idx, similarities = _top_k_neighbours(
            trials, vectors, k + 1, above
        )
        probes = (
            cell_ranks[
                trial_idx, nearest_centroids(vectors, centres, 1)[neighbour_idx, 0]
            ]
            + 1
        )
        yield pa.record_batch(
            {"trial": trial_idx, "correlation": similarities, "probes": probes}
        ).filter(similarities < 1)


def find_nearest_neighbours(tile: pa.Table, k: int, above: float) -> pa.Table:
    """Find the nearest candidate rows (``is_member`` true) for each query row (``is_member`` false)."""
    queries = tile.filter(pc.invert(tile["is_member"]))
    candidates = tile.filter(tile["is_member"])
    query_idx = np.zeros(0, int)
    neighbour_idx = np.zeros(0, int)
    similarities = np.zeros(0)
    if len(queries) and len(candidates):
        query_idx, neighbour_idx, similarities = _top_k_neighbours(
            to_matrix(queries["vector"]), to_matrix(candidates["vector"]), k, above
        )
    terms = candidates["terms"].take(neighbour_idx).cast(pa.list_(pa.string()))
    return pa.table(
        {
            "shape": queries["shape"].take(query_idx),
            "terms": terms,
            "correlation": similarities,
        }
    )
