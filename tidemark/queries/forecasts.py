"""Queries for 12-week interest forecasts, their uncertainty and their accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import training
from tidemark.operators import forecasts, growth, shocks
from tidemark.operators.feature_sets import FeatureSet, WeeklyFeatureSet
from tidemark.operators.forecasts import FORECAST_VALUE_COLUMNS, forecast
from tidemark.operators.models import fit_drift, fit_grid, fit_series
from tidemark.operators.series import pair_series
from tidemark.queries.standard import (
    FEATURES_CTE,
    REPORT_DATE,
    SERIES_CTE,
    load_features,
    panel,
)
from tidemark.sources.workspace import Workspace

HORIZON = 12
BACKTEST_CUTOFF = REPORT_DATE - timedelta(weeks=HORIZON)


def _term_forecasts(feature_set: FeatureSet) -> DataFrame:
    return forecast(fit_series(feature_set.series()), HORIZON)


def forecast_terms(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Train and save a model for each term, and return its forecast with 95% prediction intervals."""
    term_series = load_features(spark, data_dir).series()
    return forecast(
        training.train_model(
            Workspace.scratch(spark), term_series, training.PRODUCTION_CONFIG
        ),
        horizon,
    )


def forecast_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of overall interest, aggregating all rows into one series, and return its forecast."""
    model = training.train_overall_model(
        Workspace.scratch(spark), load_features(spark, data_dir)
    )
    model_cols = ("n_obs", "last_value")
    return forecast(model, HORIZON, keep=model_cols).select(
        "forecast_timestamp", *model_cols, *FORECAST_VALUE_COLUMNS
    )


OVERALL_WEEKLY_MEANS_SQL = f"""WITH {FEATURES_CTE}
SELECT 'all' AS name, (week - DATE '2023-01-01') // 7 AS week_no, avg(score) AS score FROM features GROUP BY week_no"""


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each term-market pair that has more than a year of weekly scores."""
    model = fit_series(
        pair_series(load_features(spark, data_dir).rows), keys=growth.PAIR
    )
    return forecast(model, HORIZON, keep=growth.PAIR)


PAIR_WEEKLY_MEANS_SQL = f"""WITH {FEATURES_CTE}
SELECT term || '/' || dma_name AS name, (week - DATE '2023-01-01') // 7 AS week_no, avg(score) AS score
FROM features WHERE score IS NOT NULL AND dma_name IS NOT NULL GROUP BY name, week_no
QUALIFY count(*) OVER (PARTITION BY name) > 52"""


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each term as a random walk with drift, the baseline for evaluating the automatically selected models."""
    model = fit_drift(load_features(spark, data_dir).series()).selectExpr(
        "*", "mean AS drift"
    )
    return forecast(
        model, HORIZON, keep=("term", "drift", "variance"), estimation_error=False
    ).select("term", "forecast_timestamp", "drift", "variance", *FORECAST_VALUE_COLUMNS)


DRIFT_FORECAST_SQL = f"""WITH {SERIES_CTE},
changes AS (SELECT *, score - lag(score) OVER (PARTITION BY term ORDER BY week) AS change FROM series),
walks AS (
    SELECT term, max(week) AS last_week, arg_max(score, week) AS last_value, avg(change) AS drift,
           var_pop(change) AS variance, CAST(unnest(range(1, 13)) AS INTEGER) AS h
    FROM changes GROUP BY term HAVING count(*) >= 5
)
SELECT term, CAST(last_week + 7 * h AS TIMESTAMP) AS forecast_timestamp, drift, variance,
       last_value + h * drift AS forecast_value,
       forecast_value - 1.959963984540054 * sqrt(variance * h) AS confidence_interval_lower_bound,
       forecast_value + 1.959963984540054 * sqrt(variance * h) AS confidence_interval_upper_bound
FROM walks"""


def forecast_shock_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's spikes, dips and level shifts, and its forecast after removing them from its history."""
    return shocks.forecast_shock_adjusted(load_features(spark, data_dir).weeks())


def forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each term's forecast weeks by predicted interest level, for the forecast dashboard."""
    return forecasts.forecast_levels(_term_forecasts(load_features(spark, data_dir)))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean forecast value and mean prediction interval width for each term."""
    return forecasts.forecast_summary(_term_forecasts(load_features(spark, data_dir)))


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each term's forecast to business labels for level, confidence and direction."""
    feature_set = WeeklyFeatureSet(panel(spark, data_dir))
    envelope_df = forecasts.forecast_envelope(_term_forecasts(feature_set))
    return forecasts.forecast_outlook(envelope_df, growth.recent_mean(feature_set))


def seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing and size in points of each seasonal term's next peak and trough, for campaign planning."""
    return forecasts.seasonal_peaks(fit_series(load_features(spark, data_dir).series()))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each term's observations and forecast into one long-format table for charts."""
    feature_set = load_features(spark, data_dir)
    return forecasts.history_with_forecast(
        feature_set.rows, _term_forecasts(feature_set)
    )


def latest_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations from each term's latest week, for forecast evaluation."""
    return forecasts.latest_actuals(load_features(spark, data_dir))


LATEST_ACTUALS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, CAST(week AS TIMESTAMP) AS timestamp, score AS actual_score
FROM features QUALIFY week = max(week) OVER (PARTITION BY term)"""


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's one-step-ahead forecast with every observation from its latest week."""
    feature_set = WeeklyFeatureSet(panel(spark, data_dir))
    return forecasts.forecast_errors(
        forecasts.latest_actuals(feature_set), fit_series(feature_set.series())
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE of each configuration's one-step-ahead forecasts against the latest observations."""
    feature_set = WeeklyFeatureSet(panel(spark, data_dir))
    return forecasts.error_metrics(
        forecasts.latest_actuals(feature_set), fit_grid(feature_set.series())
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-sample accuracy by holding out and forecasting the last 12 weeks of each term."""
    return forecasts.backtest(load_features(spark, data_dir).series(), BACKTEST_CUTOFF)


HELD_OUT_WEEKS_SQL = f"""WITH {SERIES_CTE},
cutoff AS (
    SELECT term, score AS naive_forecast FROM series
    QUALIFY week = DATE '2025-07-06' AND NOT is_filled AND row_number() OVER (PARTITION BY term ORDER BY week) >= 52
)
SELECT term, week, score AS actual_score, naive_forecast FROM series JOIN cutoff USING (term)
WHERE week BETWEEN DATE '2025-07-13' AND DATE '2025-09-28' AND NOT is_filled"""


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error and prediction interval coverage for each forecast horizon from 1 to 12 weeks."""
    return forecasts.backtest_accuracy(
        forecast_backtest(spark, data_dir), BACKTEST_CUTOFF
    )
