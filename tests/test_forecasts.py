from datetime import datetime, time, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    collect_records,
    run_sql,
    make_series_df,
    nth_sunday,
    values,
    make_weekly_df,
)
from tidemark.operators import forecasts, shocks
from tidemark.operators.forecasts import FORECAST_VALUE_COLUMNS, forecast
from tidemark.operators.models import GRID_NAMES, ModelConfig, fit_series
from tidemark.operators.series import pair_series
from tidemark.plans.rows import create_literal_df
from tidemark.queries import forecasts as queries
from tidemark.queries.growth import RECENT_MEAN_SQL
from tidemark.queries.ingest import FEATURE_TABLE_SQL
from tidemark.queries.models import WEEKLY_SERIES_SQL
from tidemark.queries.standard import load_features


def to_column_arrays(rows, *columns):
    return [np.array([row[column] for row in rows]) for column in columns]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir):
    return group_by_key(run_sql(data_dir, f"{WEEKLY_SERIES_SQL} ORDER BY week"), "term")


@pytest.fixture(scope="module")
def ahead(spark, data_dir):
    return group_by_key(queries.forecast_terms(spark, data_dir), "term")


@pytest.mark.parametrize("order", [(0, 0, 0), (2, 0, 1), (1, 1, 2), (1, 2, 1)])
def test_forecasts_match_reference_arima_recursion(spark, order):
    scores = 50 + np.cumsum(np.random.default_rng(8).normal(0.2, 2, 90))
    model = fit_series(
        make_series_df(spark, {"a": scores}), ModelConfig(order=order, horizon=6)
    )
    [fit] = collect_records(model)

    def simulate_forecast(impulse):
        centred, residuals = [], []
        observed = np.diff(scores - scores[-1], order[1]) - fit["mean"]
        for t in range(len(observed) + 6):
            predicted = sum(w * x for w, x in zip(fit["ar"], centred)) + sum(
                w * e for w, e in zip(fit["ma"], residuals)
            )
            residuals.insert(
                0,
                (
                    observed[t] - predicted
                    if t < len(observed)
                    else impulse * (t == len(observed))
                ),
            )
            centred.insert(0, predicted + residuals[0])
        path = np.array(centred[5::-1]) + fit["mean"]
        for diff_order in reversed(range(order[1])):
            path = np.diff(scores - scores[-1], diff_order)[-1] + np.cumsum(path)
        return scores[-1] + path

    value, lower, upper = to_column_arrays(
        collect_records(forecast(model, confidence=0.8, estimation_error=False)),
        *FORECAST_VALUE_COLUMNS,
    )
    margin = 1.2815515655 * np.sqrt(
        fit["variance"] * np.cumsum((simulate_forecast(1) - simulate_forecast(0)) ** 2)
    )
    assert value == pytest.approx(simulate_forecast(0))
    assert upper - value == pytest.approx(margin) and value - lower == pytest.approx(
        margin
    )
    _, _, adjusted_upper = to_column_arrays(
        collect_records(forecast(model, confidence=0.8)), *FORECAST_VALUE_COLUMNS
    )
    assert adjusted_upper - value == pytest.approx(
        margin * np.sqrt(1 + np.arange(1, 7) / len(scores))
    )


def test_seasonality_repeats_beyond_one_year_horizon(spark):
    seasonal_signal = 50 + 10 * np.sin(2 * np.pi * np.arange(200) / 52)
    model = fit_series(
        make_series_df(
            spark,
            {"a": seasonal_signal[:130] + np.random.default_rng(2).normal(0, 0.5, 130)},
        )
    )
    assert values(forecast(model, 70), "forecast_value") == pytest.approx(
        seasonal_signal[130:], abs=1
    )


def test_only_seasonal_terms_have_peaks(spark):
    noise = np.random.default_rng(2).normal(0, 0.2, 120)
    series_by_term = {
        "seasonal": 50 + 10 * np.sin(2 * np.pi * np.arange(120) / 52) + noise,
        "flat": 50 + noise,
    }
    peaks_df = forecasts.seasonal_peaks(
        fit_series(
            make_series_df(
                spark, {**series_by_term, "constant": [5] * 120, "none": [None]}
            )
        )
    )
    expected_effects = pytest.approx(10, abs=0.2), pytest.approx(-10, abs=0.2)
    assert values(peaks_df) == [
        (
            "seasonal",
            nth_sunday(169),
            expected_effects[0],
            nth_sunday(143),
            expected_effects[1],
        )
    ]


def test_series_with_at_least_five_weeks_get_valid_twelve_week_forecasts(
    history, ahead
):
    assert set(ahead) == {term for term, weeks in history.items() if len(weeks) >= 5}
    plausible = []
    for term, rows in ahead.items():
        value, lower, upper = to_column_arrays(rows, *FORECAST_VALUE_COLUMNS)
        [scores] = to_column_arrays(history[term], "score")
        last_timestamp = datetime.combine(history[term][-1]["week"], time())
        assert [row["forecast_timestamp"] for row in rows] == [
            last_timestamp + timedelta(weeks=h) for h in range(1, 13)
        ]
        assert (
            (lower <= value).all()
            and (value <= upper).all()
            and (np.diff(upper - lower) >= 0).all()
        )
        assert (
            np.ptp(scores) > 0
            or (lower == scores[0]).all()
            and (upper == scores[0]).all()
        )
        rms_change = np.sqrt(np.mean(np.diff(scores) ** 2))
        plausible.append(
            abs(value[0] - scores[-1]) <= 3 * rms_change
            and rms_change <= upper[0] - lower[0] <= 5 * rms_change
        )
    assert np.mean(plausible) >= 0.9


def test_levels_and_summaries_are_consistent_with_forecasts(spark, data_dir, ahead):
    levels = group_by_key(queries.forecast_levels(spark, data_dir), "term")
    summary = index_by_key(queries.forecast_summary(spark, data_dir), "term")
    outlook = index_by_key(queries.forecast_outlook(spark, data_dir), "term")
    recent_means = dict(values(run_sql(data_dir, RECENT_MEAN_SQL)))
    assert set(levels) == set(summary) == set(outlook) == set(ahead)
    for term, rows in ahead.items():
        value, lower, upper = to_column_arrays(rows, *FORECAST_VALUE_COLUMNS)
        mean = value.mean()
        span = upper.max() - lower.min()
        expected_levels = np.array(["LOW", "MEDIUM", "HIGH", "VERY_HIGH"])[
            np.searchsorted([30, 50, 70], value)
        ]
        actual_levels = [
            (row["forecast_value"], row["predicted_interest_level"])
            for row in levels[term]
        ]
        assert actual_levels == list(zip(value, expected_levels))
        assert_same_rows(
            [tuple(summary[term].values())], [(term, mean, np.mean(upper - lower), 12)]
        )
        labels = (
            ["low", "moderate", "high", "very high"][
                np.searchsorted([30, 50, 70], mean)
            ],
            ["high", "moderate", "low"][np.searchsorted([15, 30], span)]
            + " confidence",
            ["stable", "increasing", "decreasing"][
                (
                    0
                    if recent_means[term] is None
                    else int(np.sign(mean - recent_means[term]))
                )
            ],
        )
        expected = (
            term,
            mean,
            lower.min(),
            upper.max(),
            span,
            recent_means[term],
            *labels,
        )
        assert_same_rows([tuple(outlook[term].values())], [expected])


def test_history_with_forecast_includes_all_observations_and_forecasts(
    spark, data_dir, ahead
):
    observed = values(
        run_sql(data_dir, FEATURE_TABLE_SQL), "term", "timestamp", "score"
    )
    expected = [
        (term, "HISTORICAL", timestamp, score, None, None, None)
        for term, timestamp, score in observed
    ] + [
        (
            term,
            "FORECAST",
            row["forecast_timestamp"],
            None,
            *[row[column] for column in FORECAST_VALUE_COLUMNS],
        )
        for term, rows in ahead.items()
        for row in rows
    ]
    assert_same_rows(queries.history_with_forecast(spark, data_dir), expected)


def test_errors_compare_one_step_forecast_with_latest_actuals(spark, data_dir, ahead):
    expected = []
    for term, timestamp, actual in values(
        run_sql(data_dir, queries.LATEST_ACTUALS_SQL)
    ):
        if term in ahead:
            value = ahead[term][0]["forecast_value"]
            abs_error = None if actual is None else abs(actual - value)
            expected.append(
                (
                    term,
                    timestamp,
                    actual,
                    value,
                    abs_error,
                    abs_error and abs_error**2,
                    abs_error / actual if actual else None,
                )
            )
    assert_same_rows(queries.forecast_errors(spark, data_dir), expected)

    abs_errors, squared_errors, pct_errors = (
        [row[i] for row in expected if row[i] is not None] for i in (4, 5, 6)
    )
    metrics = index_by_key(queries.error_metrics(spark, data_dir), "model_name")
    assert set(metrics) == set(GRID_NAMES)
    expected_baseline = (
        "model_baseline",
        len(abs_errors),
        np.mean(abs_errors),
        np.sqrt(np.mean(squared_errors)),
        np.mean(pct_errors),
    )
    assert_same_rows([tuple(metrics["model_baseline"].values())], [expected_baseline])


def test_zero_actual_is_excluded_from_mape_only(spark):
    actuals_df = create_literal_df(
        spark,
        [("a", 40), ("a", 60), ("a", 0), ("a", None)],
        "term string, actual_score bigint",
    )
    metrics_df = forecasts.error_metrics(
        actuals_df,
        fit_series(make_series_df(spark, {"a": [50] * 6})),
        ["model", "untrained"],
    )
    expected = [
        ("model", 3, 70 / 3, 30.0, (10 / 40 + 10 / 60) / 2),
        ("untrained", 0, None, None, None),
    ]
    assert_same_rows(metrics_df, expected)


def reference_forecasts(spark, data_dir, sql):
    """Fit and forecast the weekly mean series returned by the SQL query."""
    rows_by_key = group_by_key(run_sql(data_dir, sql), "name")
    weekly_scores = {
        key: {row["week_no"]: row["score"] for row in rows}
        for key, rows in rows_by_key.items()
    }
    return forecast(
        fit_series(
            make_series_df(
                spark,
                {
                    key: map(weeks.get, range(200))
                    for key, weeks in weekly_scores.items()
                },
            )
        )
    )


def test_forecasts_for_pairs_with_over_a_year_of_scores_match_reference(
    spark, data_dir
):
    result_df = queries.forecast_pairs(spark, data_dir).selectExpr(
        "term || '/' || dma_name", "* EXCEPT (term, dma_name)"
    )
    assert_same_rows(
        result_df, reference_forecasts(spark, data_dir, queries.PAIR_WEEKLY_MEANS_SQL)
    )


def test_single_series_forecast_matches_reference(spark, small_dir):
    result_df = queries.forecast_single_series(spark, small_dir)
    expected_df = reference_forecasts(
        spark, small_dir, queries.OVERALL_WEEKLY_MEANS_SQL
    )
    assert_same_rows(result_df.drop("n_obs", "last_value"), expected_df.drop("term"))
    assert abs(result_df.first().forecast_value - result_df.first().last_value) < 10


def test_single_series_keeps_auto_selected_model_and_logs_large_jump(
    spark, odd_dir, caplog
):
    result_df = queries.forecast_single_series(spark, odd_dir)
    expected_df = reference_forecasts(spark, odd_dir, queries.OVERALL_WEEKLY_MEANS_SQL)
    assert_same_rows(result_df.drop("n_obs", "last_value"), expected_df.drop("term"))
    assert (
        abs(expected_df.first().forecast_value - result_df.first().last_value) > 10
        and "leaps from" in caplog.text
    )


def test_most_pair_forecasts_start_near_last_value_with_plausible_intervals(
    spark, medium_dir
):
    pairs = index_by_key(
        pair_series(load_features(spark, medium_dir).rows), "term", "dma_name"
    )
    plausible = []
    for pair, rows in group_by_key(
        queries.forecast_pairs(spark, medium_dir), "term", "dma_name"
    ).items():
        scores, (value, lower, upper) = pairs[pair]["values"], (
            rows[0][column] for column in FORECAST_VALUE_COLUMNS
        )
        rms_change = np.sqrt(np.mean(np.diff(scores) ** 2))
        plausible.append(
            abs(value - scores[-1]) <= 3 * rms_change
            and rms_change <= upper - lower <= 5 * rms_change
        )
    assert len(plausible) == len(pairs) > 50 and np.mean(plausible) >= 0.9


def test_forecast_beats_naive_baseline_on_holdout(spark, medium_dir):
    backtest_rows = collect_records(queries.forecast_backtest(spark, medium_dir))
    actual, naive, value, lower, upper = to_column_arrays(
        backtest_rows, "actual_score", "naive_forecast", *FORECAST_VALUE_COLUMNS
    )
    mae = np.mean(abs(actual - value))
    coverage = np.mean((lower <= actual) & (actual <= upper))
    assert (
        len(backtest_rows) > 1000
        and mae < np.mean(abs(actual - naive))
        and 0.85 < coverage < 0.99
    )

    accuracy = collect_records(queries.backtest_accuracy(spark, medium_dir))
    horizons, counts, *metrics = to_column_arrays(
        accuracy, "weeks_ahead", "n_terms", "mean_absolute_error", "coverage"
    )
    assert horizons.tolist() == list(range(1, 13))
    assert np.average(metrics, axis=1, weights=counts) == pytest.approx([mae, coverage])


def test_backtest_covers_all_scored_weeks_after_cutoff(spark, data_dir):
    backtest_df = queries.forecast_backtest(spark, data_dir).drop(
        *FORECAST_VALUE_COLUMNS
    )
    assert_same_rows(backtest_df, run_sql(data_dir, queries.HELD_OUT_WEEKS_SQL))


def test_backtest_does_not_leak_holdout_data(spark):
    train_scores = list(50 + np.random.default_rng(4).normal(0, 3, 52))
    series_by_term = {
        "calm": train_scores + [50, None, 51],
        "wild": train_scores + [0, None, 100],
        "unscored at the cutoff": train_scores[:-1] + [None, 50],
        "too short": [None] + train_scores[1:] + [50],
        "ended": train_scores[:30],
    }
    rows_by_term = group_by_key(
        forecasts.backtest(make_series_df(spark, series_by_term), nth_sunday(51)),
        "term",
    )
    assert set(rows_by_term) == {"calm", "wild"}
    assert [(row["week"], row["actual_score"]) for row in rows_by_term["wild"]] == [
        (nth_sunday(52), 0),
        (nth_sunday(54), 100),
    ]
    for stable_row, volatile_row in zip(rows_by_term["calm"], rows_by_term["wild"]):
        assert stable_row["naive_forecast"] == train_scores[-1] and all(
            stable_row[column] == volatile_row[column]
            for column in FORECAST_VALUE_COLUMNS
        )


def test_shocks_are_reported_without_biasing_forecast(spark):
    weeks = np.arange(120)
    noise = np.random.default_rng(6).normal(0, 1, 120)
    series_by_term = {
        "shocked": 30
        + noise
        + 40 * (weeks == 20)
        - 25 * (weeks == 50)
        + 20 * (weeks >= 80)
        + 45 * (weeks == 119),
        "steep season": 50 + 30 * np.sin(2 * np.pi * weeks / 52) + noise,
        "steep trend": 0.8 * weeks + noise,
        "constant": [40] * 120,
        "too short": [1, 90, 1],
    }
    result_df = shocks.forecast_shock_adjusted(make_weekly_df(spark, series_by_term))
    shocks_df = result_df.filter("kind != 'FORECAST'").orderBy("week")
    expected_shocks = [(20, "SPIKE"), (50, "DIP"), (80, "LEVEL_SHIFT"), (119, "SPIKE")]
    assert values(shocks_df, "term", "week", "kind") == [
        ("shocked", nth_sunday(week), kind) for week, kind in expected_shocks
    ]
    assert values(shocks_df, "shock_size") == pytest.approx([40, -25, 20, 45], abs=3)

    forecasts_by_term = group_by_key(result_df.filter("kind = 'FORECAST'"), "term")
    value, lower, upper = to_column_arrays(
        forecasts_by_term["shocked"], *FORECAST_VALUE_COLUMNS
    )
    assert set(forecasts_by_term) == set(series_by_term) - {"too short"}
    assert value == pytest.approx([50] * 12, abs=1.5) and (upper - lower).max() < 8


def test_recent_level_shift_is_detected_once_and_persists_in_forecast(spark):
    weeks = np.arange(120)
    noise = np.random.default_rng(6).normal(0, 1, 120)
    series_by_term = {
        str(age): 30 + noise + 30 * (weeks >= 120 - age) for age in (2, 3, 4, 5, 7, 8)
    }
    result_df = shocks.forecast_shock_adjusted(make_weekly_df(spark, series_by_term))
    detected_shocks = values(
        result_df.filter("kind != 'FORECAST'").orderBy("term"),
        "term",
        "week",
        "kind",
        "shock_size",
    )
    assert detected_shocks == [
        (str(age), nth_sunday(120 - age), "LEVEL_SHIFT", pytest.approx(30, abs=3))
        for age in (3, 4, 5, 7, 8)
    ]
    forecast_values = values(
        result_df.filter("kind = 'FORECAST' AND term != '2'"), "forecast_value"
    )
    assert forecast_values == pytest.approx([60] * 60, abs=2)


def test_decaying_spike_at_series_end_is_not_a_level_shift(spark):
    baseline = 30 + np.random.default_rng(6).normal(0, 1, 100)
    assert (
        shocks.detect_shocks(make_weekly_df(spark, {"a": [*baseline, 80, 55, 38]}))
        .filter("shift != 0")
        .count()
        == 0
    )


def test_random_walks_rarely_trigger_false_level_shifts(spark):
    random_walks = 50 + np.cumsum(
        np.random.default_rng(3).normal(0, 3, (40, 144)), axis=1
    )
    shocks_df = shocks.detect_shocks(
        make_weekly_df(
            spark, {f"walk {i}": walk for i, walk in enumerate(random_walks)}
        )
    )
    assert shocks_df.filter("shift != 0").count() <= 4


def test_shock_adjustment_reduces_holdout_mae(spark, medium_dir):
    weekly_df = load_features(spark, medium_dir).weeks()
    cutoffs = ", ".join(f"DATE '{nth_sunday(week_no)}'" for week_no in (105, 118, 131))
    splits_df = weekly_df.selectExpr("*", f"explode(array({cutoffs})) AS cutoff")
    splits_df = splits_df.selectExpr(
        "term || cutoff AS term",
        "week",
        "row_count",
        "avg_score",
        "week > cutoff AS held_out",
    )

    def compute_holdout_mae(rule):
        forecast_df = shocks.forecast_shock_adjusted(
            splits_df.filter("NOT held_out"), rule=rule
        )
        joined_df = forecast_df.join(splits_df.filter("held_out"), ["term", "week"])
        return joined_df.selectExpr("avg(abs(avg_score - forecast_value))").first()[0]

    assert compute_holdout_mae(shocks.ShockRule()) < compute_holdout_mae(
        shocks.ShockRule(min_points=1000)
    )
