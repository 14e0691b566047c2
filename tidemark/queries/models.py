"""Queries for time series preparation and forecast model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import names, training
from tidemark.operators import models, series
from tidemark.operators.feature_sets import PanelFeatureSet
from tidemark.operators.forecasts import FORECAST_VALUE_COLUMNS
from tidemark.plans.rows import union_by_name
from tidemark.queries.standard import (
    BASKET,
    SERIES_CTE,
    load_features,
    panel,
    create_workspace_with_table,
)
from tidemark.sources.workspace import Workspace


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each term to a regular weekly series, filling gaps by linear interpolation."""
    return series.unpack_series(load_features(spark, data_dir).series())


WEEKLY_SERIES_SQL = f"WITH {SERIES_CTE} SELECT term, week, score, is_filled FROM series"


def decompose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series with at least two years of data into trend, yearly seasonality and remainder."""
    return series.decompose_series(load_features(spark, data_dir).series())


DECOMPOSITION_SQL = f"""WITH {SERIES_CTE},
trended AS (
    SELECT term, week, score, (week - DATE '2023-01-01') // 7 % 52 AS slot,
           (sum(score) OVER (own ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
               + (lag(score, 26) OVER own + lead(score, 26) OVER own) / 2) / 52 AS trend
    FROM series WINDOW own AS (PARTITION BY term ORDER BY week) QUALIFY count(*) OVER (PARTITION BY term) >= 104
),
seasons AS (
    SELECT term, slot, avg(score - trend) - avg(avg(score - trend)) OVER (PARTITION BY term) AS seasonal
    FROM trended GROUP BY term, slot
)
SELECT term, week, score, trend, seasonal, score - trend - seasonal AS remainder
FROM trended JOIN seasons USING (term, slot)"""


def fit_term_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an auto-ARIMA model for each term and return its diagnostics."""
    term_series = load_features(spark, data_dir).series()
    return models.evaluate_model(
        training.train_model(
            Workspace.scratch(spark), term_series, training.PRODUCTION_CONFIG
        )
    )


def fit_fixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(0,1,1) to every term by least squares, without an order search."""
    return models.fit_smoothing(load_features(spark, data_dir).series())


def fit_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save four model configurations per term and return the union of their diagnostics."""
    trained_models = training.train_grid(
        Workspace.scratch(spark), load_features(spark, data_dir).series()
    )
    return models.union_diagnostics(trained_models.values())


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four model configurations by mean AIC across all terms and flag the best one."""
    return models.rank_models(
        models.model_diagnostics(
            models.fit_grid(load_features(spark, data_dir).series())
        )
    )


def train_basket_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial model on the default basket, or on fallback terms, and return its evaluation metrics."""
    return training.train_basket_model(
        Workspace.scratch(spark), load_features(spark, data_dir), BASKET
    )


def tune_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four configurations on the top three terms and forecast twelve weeks with the best one."""
    forecasts_df = training.tune_and_forecast(
        Workspace.scratch(spark), load_features(spark, data_dir)
    )
    return forecasts_df.select(
        "term", "forecast_timestamp", "model_name", "avg_aic", *FORECAST_VALUE_COLUMNS
    )


def ensure_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request the production model twice: the first call trains and saves it, and the second reuses it."""
    workspace = Workspace.scratch(spark)
    feature_set = load_features(spark, data_dir)

    def request_model(call_number: int) -> DataFrame:
        action = training.ensure_production_model(workspace, feature_set, BASKET)
        model_df = workspace.model(names.PRODUCTION_MODEL).read()
        return model_df.selectExpr(
            f"{call_number}L AS call_no",
            "term",
            f"'{action}' AS action",
            "horizon",
            "n_obs",
            "aic",
        )

    return union_by_name([request_model(1), request_model(2)])


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the models for the three most frequent terms and record the run in a copy of the retraining log."""
    workspace = create_workspace_with_table(spark, data_dir, names.RETRAIN_LOG_TABLE)
    model_df = training.retrain_models(workspace, load_features(spark, data_dir))
    latest_status_expr = f"max_by(status, start_time) FILTER (WHERE procedure_name = '{names.RETRAINING}')"
    status, log_row_count = (
        workspace.table(names.RETRAIN_LOG_TABLE)
        .read()
        .selectExpr(latest_status_expr, "count(*)")
        .first()
    )
    log_columns = {
        "log_status": F.lit(status),
        "log_rows": F.lit(log_row_count).cast("bigint"),
    }
    return model_df.select("term", "row_count", "n_obs", "aic").withColumns(log_columns)


def retrain_changed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per term, then add the panel updates and retrain only the affected terms."""
    workspace = Workspace.scratch(spark)
    training.train_model(
        workspace, load_features(spark, data_dir).series(), training.PRODUCTION_CONFIG
    )
    updated_panel_df = union_by_name(
        [panel(spark, data_dir), panel(spark, data_dir, "panel_updates")]
    )
    return training.retrain_changed_terms(workspace, PanelFeatureSet(updated_panel_df))
