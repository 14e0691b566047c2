"""Vectorized operations on blocks: matrices with one row per week and one column per series, aligned on the last row.

Shorter series are padded with leading zeros. Sums accumulate in strict row order, so a series' result is bitwise
identical regardless of padding or the other series in the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_CELLS = 150_000


def map_blocks(
    batches: Iterable[pa.RecordBatch],
    compute: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Append the columns of ``compute(values, live)`` for the list column ``values``. ``live`` masks out padding."""
    for batch in batches:
        lengths = batch["values"].value_lengths().to_numpy()
        pending_idx = np.argsort(-lengths, kind="stable")
        while len(pending_idx):
            n_weeks = max(lengths[pending_idx[0]], 1)
            series_idx, pending_idx = np.split(
                pending_idx, [max(BLOCK_CELLS // n_weeks, 1)]
            )
            rows = batch.take(series_idx)
            live = np.arange(n_weeks)[:, None] >= n_weeks - lengths[series_idx]
            values = np.zeros(live.shape)
            values.T[live.T] = rows["values"].flatten().to_numpy(zero_copy_only=False)
            with np.errstate(all="ignore"):
                for name, column in compute(values, live).items():
                    rows = rows.append_column(name, column)
            yield rows


def column_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the column-wise dot product."""
    if left.shape[1] == 1:
        return np.cumsum(left * right, axis=0)[-1]
    return np.einsum(
        "tn,tn->n",
        np.ascontiguousarray(left, float),
        np.ascontiguousarray(right, float),
    )


def lagged(values: np.ndarray, max_lag: int) -> list[np.ndarray]:
    """Return ``values`` lagged by 1 to ``max_lag`` weeks, padded with zeros."""
    padded = np.concatenate(
        [np.zeros((max_lag, *values.shape[1:]), values.dtype), values]
    )
    return [padded[max_lag - lag : len(padded) - lag] for lag in range(1, max_lag + 1)]


def regress(
    target: np.ndarray, regressors: list[np.ndarray], damping: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute least-squares coefficients for each column, one row per regressor, with optional ridge damping."""
    gram = np.empty((target.shape[1], len(regressors), len(regressors)))
    for i, left in enumerate(regressors):
        gram[:, i, i] = column_dot(left, left) * (1 + damping + 1e-10) + 1e-12
        for j, right in enumerate(regressors[:i]):
            gram[:, i, j] = gram[:, j, i] = column_dot(left, right)
    moments = np.stack(
        [column_dot(regressor, target) for regressor in regressors], axis=1
    )
    return np.linalg.solve(gram, moments[..., None])[..., 0].T.copy()


def to_list_array(
    matrix: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each column to an Arrow list, truncated to ``lengths`` if given."""
    lengths = np.full(matrix.shape[1], len(matrix)) if lengths is None else lengths
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.T[np.arange(len(matrix)) < lengths[:, None]]
    )
