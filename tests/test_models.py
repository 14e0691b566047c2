import math
import subprocess
import sys
from datetime import timedelta

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.support import (
    group_by_key,
    index_by_key,
    make_panel_df,
    collect_records,
    make_series_df,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tidemark.kernels import arima, blocks, products, smoothing
from tidemark.operators import models, series
from tidemark.operators.models import ModelConfig
from tidemark.plans.rows import create_literal_df
from tidemark.queries import models as model_queries
from tidemark.queries import standard


def simulate_arima(seed, ar=(), ma=(), weeks=400):
    noise = np.random.default_rng(seed).normal(0, 2, weeks + 2)
    y = np.zeros(weeks + 2)
    for t in range(2, weeks + 2):
        y[t] = (
            noise[t]
            + np.dot(ar, y[t - 1 :: -1][: len(ar)])
            + np.dot(ma, noise[t - 1 :: -1][: len(ma)])
        )
    return y[2:]


def mean_squared_residual(observations, mean, ar, ma):
    centred, residuals = [], []
    for observation in observations:
        predicted = sum(w * x for w, x in zip(ar, centred)) + sum(
            w * e for w, e in zip(ma, residuals)
        )
        centred.insert(0, observation - mean)
        residuals.insert(0, observation - mean - predicted)
    return np.mean(np.square(residuals))


def test_series_average_duplicate_weeks_and_interpolate_only_interior_gaps(spark):
    midweek_rows = [("South", "a", nth_sunday(1) + timedelta(days=6), 1, 30)]
    panel_df = make_panel_df(
        spark,
        make_weekly_rows("a", [None, 10]),
        midweek_rows,
        make_weekly_rows("a", [None, 50, None], start=3),
    )
    weekly_df = series.unpack_series(series.pack_series(series.weekly_means(panel_df)))
    expected = [
        (nth_sunday(1), 20.0, False),
        (nth_sunday(2), 30.0, True),
        (nth_sunday(3), 40.0, True),
        (nth_sunday(4), 50.0, False),
    ]
    assert values(weekly_df, "week", "score", "is_filled") == expected


@pytest.mark.parametrize("period", [52, 13])
def test_decomposition_recovers_trend_and_seasonality(spark, period):
    weeks = np.arange(2 * period)
    trend = 20 + weeks / 4
    seasonal = 8 * np.sin(2 * np.pi * weeks / period)
    series_df = make_series_df(
        spark, {"a": trend + seasonal, "one week short": (trend + seasonal)[1:]}
    )
    components_df = series.decompose_series(series_df, period=period)
    assert values(components_df, "seasonal") == pytest.approx(seasonal, abs=1e-9)
    assert values(components_df.dropna(), "trend") == pytest.approx(
        trend[period // 2 : -(period // 2)]
    )


@pytest.mark.parametrize(
    ("ar", "ma"),
    [([0.7], []), ([], [-0.5]), ([0.5, -0.3], []), ([0.8], [0.4]), ([], [0.6, 0.3])],
)
def test_fixed_order_fit_recovers_parameters_at_least_squares_optimum(spark, ar, ma):
    samples = {
        f"sample {seed}": 50 + simulate_arima(seed, ar, ma) for seed in range(30)
    }
    fits = collect_records(
        models.fit_series(
            make_series_df(spark, samples), ModelConfig(order=(len(ar), 0, len(ma)))
        )
    )
    assert np.mean([fit["ar"] + fit["ma"] for fit in fits], axis=0) == pytest.approx(
        ar + ma, abs=0.03
    )
    assert np.mean([fit["last_value"] + fit["mean"] for fit in fits]) == pytest.approx(
        50, abs=0.5
    )

    def loss(scores, params):
        return mean_squared_residual(
            scores - scores[-1],
            params[0],
            params[1 : 1 + len(ar)],
            params[1 + len(ar) :],
        )

    for fit in fits:
        scores, params = samples[fit["term"]], np.array(
            [fit["mean"], *fit["ar"], *fit["ma"]]
        )
        perturbed_params = [
            params + step * direction
            for direction in np.eye(len(params))
            for step in (-0.03, 0.03)
        ]
        assert fit["variance"] == pytest.approx(loss(scores, params))
        assert all(
            loss(scores, candidate) > fit["variance"] for candidate in perturbed_params
        )


def test_order_search_detects_differencing_drift_and_seasonality(spark):
    weeks = np.arange(200)
    seasonal = 10 * np.sin(2 * np.pi * np.arange(252) / 52)
    samples = {
        "noise": 50 + simulate_arima(2, weeks=200),
        "walk": 50 + np.cumsum(simulate_arima(3, weeks=200)),
        "trend": 20 + weeks / 4 + simulate_arima(4, weeks=200),
        "curve": weeks**2 / 20 + simulate_arima(5, weeks=200),
        "season": 50 + seasonal[:200] + simulate_arima(6, weeks=200),
    }
    fits = index_by_key(models.fit_series(make_series_df(spark, samples)), "term")
    assert [fits[term]["non_seasonal_d"] for term in samples] == [0, 1, 1, 2, 0]
    assert [term for term in samples if fits[term]["has_drift"]] == ["trend"]
    assert fits["trend"]["mean"] == pytest.approx(0.25, abs=0.03)
    assert [term for term in samples if fits[term]["season"]] == ["season"]
    assert fits["season"]["season"] == pytest.approx(seasonal[200:], abs=1)


def test_degenerate_series_do_not_fail_the_job(spark):
    samples = {
        "unscored": [None] * 9,
        "four weeks": [1, 2, 3, 5],
        "five weeks": [1, 9, 3, 5, 2],
        "constant": [100 / 3] * 120,
        "line": [10] + [None] * 118 + [80],
        "enormous": [9e18, 0, -9e18, 5, 9e18, 0] * 20,
    }
    fits = index_by_key(
        models.evaluate_model(models.fit_series(make_series_df(spark, samples))), "term"
    )
    assert {term: fit["n_obs"] for term, fit in fits.items() if fit["error"]} == {
        "unscored": 0,
        "four weeks": 4,
    }
    assert all(
        fits["four weeks"][column] is None for column in models.DIAGNOSTIC_COLUMNS
    )
    assert [
        (fits[term]["variance"], fits[term]["aic"]) for term in ("constant", "line")
    ] == [(0, None)] * 2
    assert math.isfinite(fits["five weeks"]["aic"]) and math.isfinite(
        fits["enormous"]["aic"]
    )


def test_fit_is_independent_of_arrow_batching(spark, setting):
    series_df = make_series_df(
        spark,
        {
            f"term {i}": 50 + simulate_arima(i, [0.5], [0.3], weeks=20 + 3 * i)
            for i in range(64)
        },
    )
    batched_fits = index_by_key(models.fit_series(series_df), "term")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert index_by_key(models.fit_series(series_df), "term") == batched_fits


def test_kernels_unpickle_without_tidemark_installed(tmp_path):
    pickled_kernels = cloudpickle.dumps(
        [
            blocks.map_blocks,
            arima.fit_candidates,
            smoothing.fit_theta,
            products.assign_cells,
        ]
    )
    script = "import pickle, sys; sys.modules['tidemark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )


def test_arima_fit_matches_closed_form_for_random_walk_with_drift(spark):
    series_df = make_series_df(spark, {"a": [10, 12, 16, 18, 24]})
    for model_df in (
        models.fit_drift(series_df),
        models.fit_series(series_df, ModelConfig(order=(0, 1, 0), drift=True)),
    ):
        assert values(model_df, "mean", "variance", "aic") == [
            pytest.approx((3.5, 2.75, 19.3979), abs=1e-4)
        ]
    no_drift_df = models.fit_series(
        series_df, ModelConfig(order=(0, 1, 0), drift=False)
    )
    assert values(no_drift_df, "has_drift", "variance") == [(False, 15.0)]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_grid_respects_order_bounds_and_wider_range_never_increases_aic(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    grid_fits = index_by_key(
        model_queries.fit_model_grid(spark, data_dir), "model_name", "term"
    )
    default_fits = index_by_key(
        model_queries.fit_term_models(spark, data_dir).filter("error IS NULL"), "term"
    )
    assert set(grid_fits) == {
        (name, term) for name in models.GRID_NAMES for term in default_fits
    }
    for term, default_fit in default_fits.items():
        for config in models.GRID:
            fit = grid_fits[config.name, term]
            order = fit["non_seasonal_p"] + fit["non_seasonal_q"]
            assert (
                config.min_order <= order <= config.max_order
                and fit["horizon"] == config.horizon
            )
            assert fit["non_seasonal_d"] == 1 or not fit["has_drift"]
            assert (fit["aic"] is None) == (fit["variance"] == 0)
            assert fit["aic"] is None or round(
                fit["aic"] / 2 + fit["log_likelihood"] - order, 6
            ) in (1, 2)
        baseline_aic, wide_aic, narrow_aic, long_aic = (
            grid_fits[name, term]["aic"] or 0 for name in models.GRID_NAMES
        )
        assert wide_aic <= baseline_aic <= narrow_aic and baseline_aic == long_aic == (
            default_fit["aic"] or 0
        )

    ranking = index_by_key(model_queries.best_model(spark, data_dir), "model_name")
    for name, row in ranking.items():
        aics = [
            grid_fits[name, term]["aic"]
            for term in default_fits
            if grid_fits[name, term]["aic"] is not None
        ]
        assert (row["n_terms"], row["avg_aic"]) == (
            len(default_fits),
            pytest.approx(np.mean(aics)),
        )
    assert [name for name, row in ranking.items() if row["is_best"]] == [
        "model_tuned_1"
    ]


def test_selects_lowest_aic_candidate_for_short_series(spark):
    series_df = make_series_df(
        spark,
        {
            f"term {i}": 50 + simulate_arima(i, [0.5], weeks=5 + i % 6)
            for i in range(120)
        },
    )
    selected_fits = index_by_key(
        models.fit_series(series_df, ModelConfig(max_order=5)), "term"
    )
    for row in collect_records(models.fit_candidates(series_df, max_order=5)):
        n_residuals = row["n_obs"] - row["differences"]
        aics = []
        for fit in row["candidates"]:
            n_params = len(fit["ar"]) + len(fit["ma"]) + 1 + fit["has_mean"]
            log_variance = (
                math.log(fit["variance"])
                if fit["variance"] >= models.ZERO_VARIANCE
                else -math.inf
            )
            aics.append(
                2 * n_params + n_residuals * (math.log(2 * math.pi) + log_variance + 1)
            )
        assert selected_fits[row["term"]]["aic"] == (
            None if -math.inf in aics else pytest.approx(min(aics))
        )


def test_fit_is_marked_not_converged_at_iteration_limit(spark, monkeypatch):
    series_df = make_series_df(spark, {"a": 50 + simulate_arima(1, [0.8], [0.4])})
    config = ModelConfig(order=(1, 0, 1))
    assert values(models.fit_series(series_df, config), "converged") == [True]
    monkeypatch.setattr(arima, "SAFETY_STOP", 1)
    assert values(models.fit_series(series_df, config), "converged") == [False]


def test_residual_variance_is_plausible_relative_to_weekly_changes(spark, medium_dir):
    series_by_term = index_by_key(
        standard.load_features(spark, medium_dir).series(), "term"
    )
    fits = values(
        model_queries.fit_term_models(spark, medium_dir).filter("variance > 0"),
        "term",
        "variance",
    )
    assert (
        0.4
        <= np.median(
            [
                variance / np.mean(np.diff(series_by_term[term]["values"]) ** 2)
                for term, variance in fits
            ]
        )
        <= 1
    )


def test_components_are_retained_only_when_configured(spark):
    fits = index_by_key(
        models.fit_grid(
            make_series_df(spark, {"a": 50 + simulate_arima(1, weeks=110)})
        ),
        "model_name",
    )
    assert [len(fits[name]["components"] or []) for name in models.GRID_NAMES] == [
        110,
        110,
        110,
        0,
    ]


def test_rank_models_breaks_ties_by_name_and_sorts_null_aic_last(spark):
    rows = [
        ("a", 9, None),
        ("c", 9, 0.1),
        ("c", 9, 0.2),
        ("c", 9, 0.3),
        ("b", 9, 0.3),
        ("b", 9, 0.2),
        ("b", 9, 0.1),
    ]
    ranked_df = models.rank_models(
        create_literal_df(spark, rows, "model_name string, n_obs bigint, aic double"),
        list("abcd"),
    )
    expected = [("b", 3, True), ("c", 3, False), ("a", 1, False), ("d", 0, False)]
    assert values(ranked_df, "model_name", "n_terms", "is_best") == expected


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_smoothing_loss_is_no_worse_than_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fits = index_by_key(model_queries.fit_fixed_order(spark, data_dir), "term")
    rows_by_term = group_by_key(
        series.unpack_series(standard.load_features(spark, data_dir).series()), "term"
    )
    assert set(fits) == {term for term, rows in rows_by_term.items() if len(rows) >= 5}
    for term, fit in fits.items():
        scores = [row["score"] for row in rows_by_term[term]]
        thetas = np.append(np.linspace(-0.99, 0.99, 4001), fit["theta"])
        residual = 0
        loss = 0
        for diff in np.diff(scores):
            residual = diff - thetas * residual
            loss = loss + residual**2 / (len(scores) - 1)
        assert fit["variance"] == pytest.approx(loss[-1]) and loss[-1] <= loss.min() * (
            1 + 1e-9
        )
        assert fit["forecast_value"] == pytest.approx(
            scores[-1] + fit["theta"] * residual[-1]
        )
