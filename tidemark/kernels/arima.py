"""Least-squares estimation of ARIMA candidates for a block of series. Model selection is done in Spark.

The model of a differenced series ``w`` is ``ar(B) (w - mean) = ma(B) e``, with all pre-sample values set
to zero (Box and Jenkins, 1970). All candidates for a series are therefore scored on the same weeks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.kernels.blocks import to_list_array, column_dot, lagged, regress

SEASON_WEEKS = 52
HARMONICS = 4
KPSS_CRITICAL_VALUE = 0.463
ROOT_LIMIT = 0.99
# Convergence tolerance on the relative change in loss. Fits that reach SAFETY_STOP iterations are marked unconverged.
MIN_GAIN = 1e-5
SAFETY_STOP = 1000
PERFECT_LOSS = 1e-20


def estimate_yearly_seasonality(values: np.ndarray, live: np.ndarray) -> np.ndarray:
    """Estimate each series' next 52 weekly seasonal offsets; zero if it is non-seasonal or shorter than two years.

    Fourier terms and a linear trend are fitted after removing first-order autocorrelation (Cochrane and Orcutt,
    1949), so that a stochastic trend is not mistaken for seasonality. The number of harmonics is selected by BIC.
    """
    weeks = np.arange(1 - len(values), SEASON_WEEKS + 1)[:, None]
    fourier_terms = [
        trig_fn(2 * np.pi * k * weeks / SEASON_WEEKS)
        for k in range(1, HARMONICS + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    basis = [
        component[: len(values)] * live
        for component in (np.ones(weeks.shape), weeks / SEASON_WEEKS, *fourier_terms)
    ]
    n_obs = live.sum(axis=0)
    has_previous = lagged(live, 1)[0]

    def fit_ols(target, regressors):
        weights = regress(target, regressors)
        return weights, target - sum(
            weight * regressor for weight, regressor in zip(weights, regressors)
        )

    season = np.zeros((SEASON_WEEKS, values.shape[1]))
    best_bic = None
    for n_params in range(2, len(basis) + 1, 2):
        errors = fit_ols(values, basis[:n_params])[1]
        rho = column_dot(errors, lagged(errors, 1)[0]) / (
            column_dot(errors, errors) + 1e-12
        )
        target, *regressors = [
            (x - rho * lagged(x, 1)[0]) * has_previous
            for x in (values, *basis[:n_params])
        ]
        weights, errors = fit_ols(target, regressors)
        bic = n_obs * np.log(column_dot(errors, errors) + 1e-9) + n_params * np.log(
            n_obs
        )
        best_bic = bic if best_bic is None else best_bic
        improved = (bic < best_bic) & (n_obs >= 2 * SEASON_WEEKS)
        offsets = sum(
            weight * component[len(values) :]
            for weight, component in zip(weights[2:], fourier_terms)
        )
        season = np.where(improved, offsets, season)
        best_bic = np.where(improved, bic, best_bic)
    return season


def has_unit_root(values: np.ndarray, live: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test (Kwiatkowski et al., 1992) rejects level stationarity at 5% significance."""
    n_obs = live.sum(axis=0)
    centred = (values - column_dot(values, live) / n_obs) * live
    n_lags = np.floor(3 * np.sqrt(n_obs) / 13)
    autocov_sum = column_dot(centred, centred)
    for lag, shifted in enumerate(lagged(centred, int(n_lags.max())), start=1):
        autocov_sum += (
            2 * np.maximum(1 - lag / (n_lags + 1), 0) * column_dot(centred, shifted)
        )
    partial_sums = np.cumsum(centred, axis=0)
    return column_dot(partial_sums, partial_sums) > KPSS_CRITICAL_VALUE * n_obs * (
        autocov_sum + 1e-12
    )


def invert_moving_average(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``y[t] + ma[0] * y[t-1] + ma[1] * y[t-2] + ... = values[t]``."""
    solution = values.copy()
    weeks, weights = list(solution), list(ma)
    for t in range(1, len(weeks) if weights else 0):
        for lag, weight in enumerate(weights[:t], start=1):
            weeks[t] -= weight * weeks[t - lag]
    return solution


def is_stable(weights: np.ndarray) -> np.ndarray:
    """Return whether a recurrence with these coefficients is stable, based on its partial autocorrelations."""
    stable = np.ones(weights.shape[1], bool)
    while len(weights):
        pacf, remaining = weights[-1], weights[:-1]
        stable &= np.abs(pacf) <= ROOT_LIMIT
        weights = (remaining + pacf * remaining[::-1]) / (1 - pacf**2)
    return stable


def residuals(
    values: np.ndarray, mean_mask: np.ndarray, params: np.ndarray, p: int
) -> np.ndarray:
    """Compute one-step-ahead errors. The rows of ``params`` are the mean, ``p`` AR weights and the MA weights."""
    centred = values - params[0] * mean_mask
    predicted = sum(
        weight * shifted
        for weight, shifted in zip(params[1 : p + 1], lagged(centred, p))
    )
    return invert_moving_average(centred - predicted, params[p + 1 :])


def negative_residual_jacobian(
    values: np.ndarray,
    mean_mask: np.ndarray,
    errors: np.ndarray,
    params: np.ndarray,
    p: int,
) -> list[np.ndarray]:
    """Compute the negative partial derivative of the residuals with respect to each parameter."""
    ar, ma = params[1 : p + 1], params[p + 1 :]
    stacked = np.stack([mean_mask, values - params[0] * mean_mask, errors], axis=1)
    mean_mask, centred, errors = invert_moving_average(stacked, ma).swapaxes(0, 1)
    mean_derivative = mean_mask - sum(
        weight * shifted for weight, shifted in zip(ar, lagged(mean_mask, p))
    )
    return [mean_derivative, *lagged(centred, p), *lagged(errors, len(ma))]


def least_squares(
    values: np.ndarray, mean_mask: np.ndarray, start: np.ndarray, p: int
) -> tuple[np.ndarray, ...]:
    """Run Levenberg-Marquardt from the initial parameters ``start``, within the stationary, invertible region.

    Returns the parameters, the residuals, and whether each fit converged.
    """
    params = start.copy()
    errors = residuals(values, mean_mask, start, p)
    loss = column_dot(errors, errors)
    damping = np.full(values.shape[1], 1e-3 if len(start) > p + 1 else 1e-9)
    active = np.flatnonzero(loss > PERFECT_LOSS)
    for _ in range(SAFETY_STOP):
        if not len(active):
            break
        active_values, active_mean_mask, active_errors, active_params = (
            x.take(active, axis=1) for x in (values, mean_mask, errors, params)
        )
        trial_params = active_params + regress(
            active_errors,
            negative_residual_jacobian(
                active_values, active_mean_mask, active_errors, active_params, p
            ),
            damping[active],
        )
        trial_errors = residuals(active_values, active_mean_mask, trial_params, p)
        trial_loss = column_dot(trial_errors, trial_errors)
        gain = 1 - trial_loss / loss[active]
        accepted = (
            (gain > 0)
            & is_stable(trial_params[1 : p + 1])
            & is_stable(-trial_params[p + 1 :])
        )
        updated = active[accepted]
        params[:, updated], errors[:, updated], loss[updated] = (
            trial_params[:, accepted],
            trial_errors[:, accepted],
            trial_loss[accepted],
        )
        damping[active] = np.where(
            accepted, damping[active] / 4, np.maximum(damping[active] * 10, 1e-2)
        )
        active = active[
            ~(np.abs(gain) < MIN_GAIN)
            & (damping[active] < 1e3)
            & (loss[active] > PERFECT_LOSS)
        ]
    return params, errors, ~np.isin(np.arange(len(loss)), active)


def fit_candidates(
    values: np.ndarray,
    live: np.ndarray,
    orders: list[tuple[int, int]],
    differences: int | None,
    seasonal: bool,
) -> dict[str, pa.Array]:
    """Fit every ``(p, q)`` in ``orders``, smallest first, to every series, with and without a mean where both apply.

    Each series has its last value subtracted and is seasonally adjusted; ``last_values`` is returned on that scale.
    """
    values = (values - values[-1]) * live
    season = (
        estimate_yearly_seasonality(values, live)
        if seasonal
        else np.zeros((SEASON_WEEKS, values.shape[1]))
    )
    values = values - season[np.arange(-len(values), 0) % SEASON_WEEKS] * live
    last_values = values[::-1][: max(p for p, _ in orders) + 2]

    d = np.zeros(values.shape[1], np.int64)
    for diff_order in range(2):
        needs_diff = (d == diff_order) & (
            has_unit_root(values, live)
            if differences is None
            else diff_order < differences
        )
        live = np.where(needs_diff, lagged(live, 1)[0], live)
        values = np.where(needs_diff, values - lagged(values, 1)[0], values) * live
        d = d + needs_diff

    series_idx = np.concatenate([np.flatnonzero(d < 2), np.flatnonzero(d > 0)])
    has_mean = np.arange(len(series_idx)) < np.count_nonzero(d < 2)
    values = values.take(series_idx, axis=1)
    live = live.take(series_idx, axis=1)
    mean_mask = 1.0 * live * has_mean
    fits = {}
    candidates = []
    for p, q in orders:
        start = np.zeros((1 + p + q, len(series_idx)))
        previous_variance = np.inf
        for nested_order, new_param_idx in (((p - 1, q), p), ((p, q - 1), p + q)):
            if nested_order in fits:
                params, variance = fits[nested_order]
                start = np.where(
                    variance < previous_variance,
                    np.insert(params, new_param_idx, 0, axis=0),
                    start,
                )
                previous_variance = variance
        params, errors, converged = least_squares(values, mean_mask, start, p)
        variance = column_dot(errors, errors) / live.sum(axis=0)
        fits[p, q] = params, variance
        fields = {
            "has_mean": has_mean,
            "mean": params[0],
            "variance": variance,
            "ar": to_list_array(params[1 : p + 1]),
            "ma": to_list_array(params[p + 1 :]),
            "last_residuals": to_list_array(errors[::-1][:q]),
            "converged": converged,
        }
        candidates.append(pa.record_batch(fields).to_struct_array())

    candidate_series_idx = np.tile(series_idx, len(orders))
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(candidate_series_idx))]
    ).astype(np.int32)
    sorted_candidates = pa.concat_arrays(candidates).take(
        np.argsort(candidate_series_idx, kind="stable")
    )
    return {
        "differences": pa.array(d),
        "season": to_list_array(season, SEASON_WEEKS * season.any(axis=0)),
        "last_values": to_list_array(last_values),
        "candidates": pa.ListArray.from_arrays(offsets, sorted_candidates),
    }
