"""Estimate the ARIMA(0,1,1) coefficient of each series in a block by searching the full parameter range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.kernels.blocks import lagged

THETA_LIMIT = 0.99
GRID_POINTS = 199
MAX_LOCAL_MINIMA = 3
REFINEMENT_STEPS = 24


def _evaluate_theta(
    diffs: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared residuals and the last residual for each row of coefficients."""
    residual = np.zeros(theta.shape)
    loss = np.zeros(theta.shape)
    for diff in diffs:
        residual = diff - theta * residual
        loss += residual * residual
    return loss, residual


def fit_theta(values: np.ndarray, live: np.ndarray) -> dict[str, pa.Array]:
    """Fit theta by grid search. The loss can have several local minima, so each of the lowest is then refined."""
    has_previous = lagged(live, 1)[0]
    diffs = (values - lagged(values, 1)[0]) * has_previous
    grid, step = np.linspace(-THETA_LIMIT, THETA_LIMIT, GRID_POINTS, retstep=True)
    loss = _evaluate_theta(diffs, np.repeat(grid[:, None], values.shape[1], axis=1))[0]
    padded_loss = np.pad(loss, [(1, 1), (0, 0)], constant_values=np.inf)
    local_minima = np.where(
        (loss <= padded_loss[:-2]) & (loss <= padded_loss[2:]), loss, np.inf
    )
    theta = grid[np.argsort(local_minima, axis=0, kind="stable")[:MAX_LOCAL_MINIMA]]

    def select_best_theta(candidates: np.ndarray) -> np.ndarray:
        return np.take_along_axis(
            candidates,
            _evaluate_theta(diffs, candidates)[0].argmin(axis=0)[None],
            axis=0,
        )[0]

    for _ in range(REFINEMENT_STEPS):
        step /= 2
        theta = select_best_theta(
            np.clip([theta, theta - step, theta + step], -THETA_LIMIT, THETA_LIMIT)
        )
    theta = np.where(diffs.any(axis=0), select_best_theta(theta), 0.0)
    loss, residual = _evaluate_theta(diffs, theta)
    return {
        "theta": pa.array(theta),
        "variance": pa.array(loss / has_previous.sum(axis=0)),
        "residual": pa.array(residual),
    }
