"""Jobs that train forecast models and store them by name."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.functions.columns import named_columns
from tidemark.jobs import names
from tidemark.operators import models
from tidemark.operators.feature_sets import FeatureSet
from tidemark.operators.forecasts import forecast
from tidemark.operators.logs import CLOSED_LOG, closing_record
from tidemark.operators.models import GRID, ModelConfig
from tidemark.operators.rankings import (
    distinct_terms,
    forecast_candidates,
    frequent_terms,
)
from tidemark.operators.series import single_series
from tidemark.operators.totals import POOLED_ROWS
from tidemark.plans.concurrency import run_best_effort
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure
from tidemark.sources import schemas
from tidemark.sources.workspace import Workspace

SIMPLE_CONFIG = ModelConfig(names.SIMPLE_MODEL)
PRODUCTION_CONFIG = ModelConfig(names.PRODUCTION_MODEL)
FALLBACK_HORIZON = 8
TUNING_TERM_COUNT = 3
FORECAST_JUMP_THRESHOLD = 10

logger = logging.getLogger(__name__)


def collect_terms(top_terms: DataFrame) -> list[str]:
    """Collect the terms of a top-k result to the driver, so that filters on them can use predicate pushdown."""
    return [row.term for row in top_terms.collect()]


def _store_model(workspace: Workspace, name: str, fitted: DataFrame) -> DataFrame:
    model_table = workspace.model(name)
    model_table.replace(fitted.filter(F.col("model_name") == name))
    return model_table.read()


def train_model(
    workspace: Workspace, series: DataFrame, config: ModelConfig
) -> DataFrame:
    """Fit one model per series, store the models under ``config.name``, and read them back."""
    return _store_model(workspace, config.name, models.fit_series(series, config))


def train_frequent_terms(
    workspace: Workspace, features: FeatureSet, config: ModelConfig = SIMPLE_CONFIG
) -> DataFrame:
    """Train and store a model for the terms with the most feature rows."""
    training_terms = collect_terms(frequent_terms(features.terms(), TUNING_TERM_COUNT))
    return train_model(workspace, features.of_terms(training_terms).series(), config)


def train_overall_model(
    workspace: Workspace, features: FeatureSet, config: ModelConfig = SIMPLE_CONFIG
) -> DataFrame:
    """Train and store a model of overall interest, aggregating all feature rows into one series.

    Logs a warning if the first forecast is far from the last observed value. The mean over all terms has little
    noise, so a large jump means the last week deviates from its history, possibly because its data is incomplete.
    """
    model = train_model(workspace, single_series(features.rows), config)
    for first_step in forecast(model, 1, keep=["last_value"]).head(1):
        if (
            abs(first_step.forecast_value - first_step.last_value)
            > FORECAST_JUMP_THRESHOLD
        ):
            logger.warning(
                "%s leaps from %.1f to %.1f",
                config.name,
                first_step.last_value,
                first_step.forecast_value,
            )
    return model


def train_basket_model(
    workspace: Workspace, features: FeatureSet, basket: Sequence[str]
) -> DataFrame:
    """Retrain the simple model on the available ``basket`` terms, or on the most frequent terms if there are none.

    If training fails, falls back to a single-series model of the first selected term. Returns the model evaluation.
    """
    available_terms = collect_terms(
        distinct_terms(features.of_terms(basket).terms(), len(basket))
    )
    training_terms = [
        term for term in basket if term in available_terms
    ] or collect_terms(frequent_terms(features.terms(), TUNING_TERM_COUNT))
    try:
        model = train_model(
            workspace, features.of_terms(training_terms).series(), SIMPLE_CONFIG
        )
    except Exception:
        logger.exception(
            "training %s failed; falling back to a single series", training_terms
        )
        model = train_model(
            workspace,
            single_series(features.of_terms(training_terms[:1]).rows),
            SIMPLE_CONFIG,
        )
    return models.evaluate_model(model)


def train_grid(
    workspace: Workspace, series: DataFrame, configs: Sequence[ModelConfig] = GRID
) -> dict[str, DataFrame]:
    """Train and store each configuration's models and return them by name, omitting configurations that fail.

    The configurations are fitted together, and retried individually only if that fails. If all of them
    fail, the first error is raised.
    """
    try:
        fitted = checkpoint(models.fit_grid(series, configs))
    except Exception as error:
        logger.warning(
            "fitting the configurations together failed, so each is tried alone: %s",
            error,
        )
        tasks = {
            config.name: partial(train_model, workspace, series, config)
            for config in configs
        }
    else:
        tasks = {
            config.name: partial(_store_model, workspace, config.name, fitted)
            for config in configs
        }
    return run_best_effort(workspace.spark, tasks, need_one=True)


def _select_best_model(trained_models: dict[str, DataFrame]) -> Row:
    return (
        models.rank_models(
            models.union_diagnostics(trained_models.values()), list(trained_models)
        )
        .filter("is_best")
        .first()
    )


def tune_and_forecast(
    workspace: Workspace,
    features: FeatureSet,
    configs: Sequence[ModelConfig] = GRID,
    horizon: int = 12,
) -> DataFrame:
    """Train each configuration on the top candidate terms and forecast with the one that has the lowest mean AIC.

    Falls back to training and using the simple model if no configuration produces diagnostics to compare.
    """
    series = features.of_terms(
        collect_terms(forecast_candidates(features.terms(), k=TUNING_TERM_COUNT))
    ).series()
    try:
        trained_models = train_grid(workspace, series, configs)
    except Exception:
        logger.exception(
            "no configuration could be trained; falling back to %s", SIMPLE_CONFIG.name
        )
        trained_models = {}
    best_model = _select_best_model(trained_models) if trained_models else None
    if best_model is None or best_model.n_terms == 0:
        trained_models = {
            SIMPLE_CONFIG.name: train_model(workspace, series, SIMPLE_CONFIG)
        }
        best_model = _select_best_model(trained_models)
    model = trained_models[best_model.model_name].withColumn(
        "avg_aic", F.lit(best_model.avg_aic).cast("double")
    )
    return forecast(model, horizon, keep=("term", "model_name", "avg_aic"))


def ensure_production_model(
    workspace: Workspace, features: FeatureSet, fallback_basket: Sequence[str]
) -> str:
    """Train the production model on the most frequent terms if it does not exist. Returns CREATED or REUSED.

    An empty feature set produces an empty model. If training fails, uses ``fallback_basket`` with a shorter horizon.
    """
    if workspace.model(PRODUCTION_CONFIG.name).exists():
        return "REUSED"
    try:
        term_counts, metrics = checkpoint_and_measure(
            features.terms().select("term", "row_count"), rows=POOLED_ROWS
        )
        logger.info(
            "%d feature rows are available for %s",
            metrics["rows"],
            PRODUCTION_CONFIG.name,
        )
        training_terms = (
            collect_terms(frequent_terms(term_counts, TUNING_TERM_COUNT))
            if metrics["rows"]
            else []
        )
        train_model(
            workspace, features.of_terms(training_terms).series(), PRODUCTION_CONFIG
        )
    except Exception:
        logger.exception(
            "training %s failed; falling back to %s",
            PRODUCTION_CONFIG.name,
            list(fallback_basket),
        )
        fallback_config = replace(PRODUCTION_CONFIG, horizon=FALLBACK_HORIZON)
        train_model(
            workspace, features.of_terms(fallback_basket).series(), fallback_config
        )
    return "CREATED"


def complete_latest_run(
    workspace: Workspace, procedure: str, completed_at: datetime, message: str
) -> DataFrame:
    """Mark a procedure's latest run as completed in the retraining log, and return the updated log.

    Only a completion record is appended, so entries written concurrently by other procedures are preserved.
    """
    log = workspace.table(names.RETRAIN_LOG_TABLE)
    log.append_changes(
        closing_record(log.read(), procedure, completed_at, message),
        CLOSED_LOG,
        compact=False,
    )
    return log.read()


def retrain_models(
    workspace: Workspace, features: FeatureSet, config: ModelConfig = SIMPLE_CONFIG
) -> DataFrame:
    """Retrain on the most frequent terms and log the run. A failed run raises and stays STARTED in the log."""
    log = workspace.table(names.RETRAIN_LOG_TABLE)
    log.declare(schemas.RETRAIN_LOG)
    # Completion applies to the latest run, so this run needs the latest start time despite any clock skew.
    start_time = F.greatest(
        F.lit(datetime.now(UTC)), F.expr("max(start_time) + INTERVAL 1 MICROSECOND")
    )
    entry_columns = named_columns(
        procedure_name=f"'{names.RETRAINING}'",
        status="'STARTED'",
        message="'retraining started'",
    )
    log.append(
        log.read()
        .filter(F.col("procedure_name") == names.RETRAINING)
        .agg(start_time.alias("start_time"), *entry_columns)
    )

    model = train_frequent_terms(workspace, features, config)
    complete_latest_run(
        workspace, names.RETRAINING, datetime.now(UTC), f"replaced {config.name}"
    )
    return model


def retrain_changed_terms(
    workspace: Workspace, features: FeatureSet, config: ModelConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Incrementally update a stored model from ``features``, fitting only terms whose rows or scores have changed.

    Returns each term's ``action`` (NEW, REFIT, KEPT or DROPPED), series length, and AIC before and after.
    """
    model_table = workspace.model(config.name)
    previous_models = model_table.read()
    action = (
        "CASE WHEN rows_before IS NULL THEN 'NEW' WHEN row_count IS NULL THEN 'DROPPED' "
        f"WHEN row_count != rows_before OR series_hash != {models.SERIES_HASH} THEN 'REFIT' ELSE 'KEPT' END"
    )
    previous_stats = previous_models.selectExpr(
        "term", "row_count AS rows_before", "series_hash", "aic AS aic_before"
    )
    retrain_plan = checkpoint(
        features.series()
        .drop("filled")
        .join(previous_stats, "term", "full")
        .selectExpr("*", f"{action} action")
    )
    unchanged_models = previous_models.join(
        retrain_plan.filter("action = 'KEPT'"), "term", "left_semi"
    )
    model_table.replace(
        unchanged_models.unionByName(
            models.fit_series(retrain_plan.filter("action IN ('NEW', 'REFIT')"), config)
        )
    )
    return (
        retrain_plan.select("term", "action", "aic_before")
        .join(
            model_table.read().selectExpr("term", "n_obs", "aic AS aic_after"),
            "term",
            "left",
        )
        .select("term", "action", "n_obs", "aic_before", "aic_after")
    )
