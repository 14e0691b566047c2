"""Forecasts from model tables, and the summaries, labels and error metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame

from tidemark.functions import labels
from tidemark.functions.arrays import (
    EMPTY_DOUBLE_ARRAY,
    array_sum,
    dot,
    let,
    linear_recurrence,
)
from tidemark.functions.columns import named_columns
from tidemark.functions.dates import (
    add_weeks,
    date_literal,
    midnight_utc,
    utc_date,
    weeks_between,
)
from tidemark.operators.feature_sets import FeatureSet
from tidemark.operators.models import (
    GRID_NAMES,
    ModelConfig,
    fit_series,
    aggregate_per_model,
)
from tidemark.plans.joins import Lookup
from tidemark.plans.rows import union_by_name

LOWER = "confidence_interval_lower_bound"
UPPER = "confidence_interval_upper_bound"
FORECAST_VALUE_COLUMNS = ("forecast_value", LOWER, UPPER)
FORECAST_WEEK = utc_date("forecast_timestamp")


def forecast(
    model: DataFrame,
    horizon: int | None = None,
    confidence: float = 0.95,
    keep: Sequence[str] = ("term",),
    estimation_error: bool = True,
) -> DataFrame:
    """Return weekly point forecasts and intervals for each fitted series, passing through the ``keep`` columns.

    The stored coefficients are applied with SQL array functions, without refitting or Python UDFs. The error
    variance at step h is the residual variance times the sum of the first h squared impulse responses.
    ``estimation_error`` scales it by ``1 + h / n_obs``, which is exact for an estimated drift and a heuristic
    for other parameters. ``horizon`` defaults to the horizon stored with the model.
    """
    generator_expr, columns = forecast_expressions(
        horizon, confidence, estimation_error
    )
    return (
        model.filter("error IS NULL")
        .selectExpr("*", generator_expr)
        .selectExpr(*keep, *columns)
    )


def forecast_expressions(
    horizon: int | None, confidence: float = 0.95, estimation_error: bool = True
) -> tuple[str, list[str]]:
    """Return the SQL generator that explodes a model row into forecast weeks, and the forecast column expressions."""
    if horizon is not None and horizon < 1:
        raise ValueError("the horizon must be at least one week")
    steps = f"sequence(1, int({horizon or 'horizon'}))"
    difference = "zip_with(lags, array_prepend(lags, -1D), (own, earlier) -> coalesce(own, 0D) - earlier)"
    weights = f"aggregate(array_repeat(0, int(non_seasonal_d)), ar, (lags, unused) -> {difference})"
    intercept_and_ma = f"mean * (1 - {array_sum('ar')}) + {dot('slice(ma, step, size(ma))', 'last_residuals')}"
    forecast_path = linear_recurrence(
        "weights", "last_values", f"transform({steps}, step -> {intercept_and_ma})"
    )
    impulse = (
        f"transform({steps}, step -> IF(step = 1, 1D, coalesce(get(ma, step - 2), 0D)))"
    )
    squared_responses = f"transform({linear_recurrence('weights', EMPTY_DOUBLE_ARRAY, impulse)}, response -> response * response)"
    variance_factors = linear_recurrence(
        "array(1D)", EMPTY_DOUBLE_ARRAY, squared_responses
    )
    step_forecasts = let(
        "weights",
        weights,
        f"zip_with({forecast_path}, {variance_factors}, (change, spread) -> struct(change, spread))",
    )

    point_forecast = (
        "last_value + ahead.change + IF(size(season) = 0, 0D, season[i % size(season)])"
    )
    error_variance = "variance * ahead.spread" + (
        " * (1 + (i + 1) / n_obs)" if estimation_error else ""
    )
    margin = f"{NormalDist().inv_cdf(0.5 + confidence / 2)!r}D * sqrt({error_variance})"
    return f"posexplode({step_forecasts}) AS (i, ahead)", [
        f"{midnight_utc(add_weeks('last_week', 'i + 1'))} AS forecast_timestamp",
        f"{point_forecast} AS forecast_value",
        f"{point_forecast} - {margin} AS {LOWER}",
        f"{point_forecast} + {margin} AS {UPPER}",
    ]


def forecast_levels(forecasts: DataFrame) -> DataFrame:
    """Bucket each forecast value into a ``predicted_interest_level``."""
    return forecasts.selectExpr(
        "*",
        f"{labels.PREDICTED_LEVEL.grade('forecast_value')} AS predicted_interest_level",
    )


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Return each term's mean forecast, mean interval width and number of forecast weeks."""
    return forecasts.groupBy("term").agg(
        *named_columns(
            avg_forecast="avg(forecast_value)",
            avg_interval_width=f"avg({UPPER} - {LOWER})",
            forecast_weeks="count(*)",
        )
    )


def forecast_envelope(forecasts: DataFrame) -> DataFrame:
    """Return each term's mean forecast and the range from its minimum lower bound to its maximum upper bound."""
    # Clamp the mean to the min and max so floating-point error cannot make a flat forecast appear to rise or fall.
    clamped_mean = (
        "least(greatest(avg(forecast_value), min(forecast_value)), max(forecast_value))"
    )
    return (
        forecasts.groupBy("term")
        .agg(
            *named_columns(
                avg_forecast=clamped_mean,
                min_forecast=f"min({LOWER})",
                max_forecast=f"max({UPPER})",
            )
        )
        .selectExpr("*", "max_forecast - min_forecast AS forecast_range")
    )


def forecast_outlook(envelope: DataFrame, recent_means: DataFrame) -> DataFrame:
    """Label each term's envelope with interest level, confidence, and direction relative to its ``recent_mean``."""
    return envelope.join(recent_means, "term", "left").selectExpr(
        "*",
        f"{labels.INTEREST_LABEL.grade('avg_forecast')} AS interest_label",
        f"{labels.CONFIDENCE.grade('forecast_range')} AS confidence_label",
        f"{labels.DIRECTION.grade('avg_forecast - recent_avg')} AS direction",
    )


def seasonal_peaks(model: DataFrame) -> DataFrame:
    """Return the next peak and trough weeks and their seasonal effects for each term with yearly seasonality."""

    def next_week_expr(effect: str) -> str:
        return add_weeks("last_week", f"array_position(season, {effect})")

    return model.filter("size(season) > 0").selectExpr(
        "term",
        f"{next_week_expr('array_max(season)')} AS peak_week",
        "array_max(season) AS peak_effect",
        f"{next_week_expr('array_min(season)')} AS trough_week",
        "array_min(season) AS trough_effect",
    )


def history_with_forecast(features: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union observations and forecasts into a long-format table for charts, tagged by ``kind``."""
    history_df = features.selectExpr(
        "term", "'HISTORICAL' AS kind", "timestamp", "score"
    )
    forecast_df = forecasts.selectExpr(
        "term",
        "'FORECAST' AS kind",
        "forecast_timestamp AS timestamp",
        *FORECAST_VALUE_COLUMNS,
    )
    return union_by_name([history_df, forecast_df])


def latest_actuals(features: FeatureSet) -> DataFrame:
    """Return all observations from each term's latest week, including those with null scores."""
    return (
        Lookup(
            features.terms().select("term", "last_week", "row_count"),
            ["term"],
            weight="row_count",
        )
        .join(features.unscreened_rows)
        .filter("week = last_week")
        .selectExpr(
            "term", f"{midnight_utc('week')} AS timestamp", "score AS actual_score"
        )
    )


def _with_errors(df: DataFrame) -> DataFrame:
    abs_error = "abs(actual_score - forecast_value)"
    relative_error = f"try_divide({abs_error}, actual_score)"
    return df.select(
        "*",
        *named_columns(
            abs_error=abs_error,
            squared_error=f"{abs_error} * {abs_error}",
            abs_percent_error=relative_error,
        ),
    )


def forecast_errors(actuals: DataFrame, model: DataFrame) -> DataFrame:
    """Compare each row of ``latest_actuals`` with its term's one-step-ahead forecast.

    The actuals were part of the training data, so this is a sanity check; ``backtest`` measures accuracy.
    """
    one_step_forecasts = forecast(model, 1, keep=("term", "row_count")).select(
        "term", "row_count", "forecast_value"
    )
    return _with_errors(
        Lookup(one_step_forecasts, ["term"], weight="row_count")
        .join(actuals)
        .drop("row_count")
    )


def error_metrics(
    actuals: DataFrame, models: DataFrame, names: Sequence[str] = GRID_NAMES
) -> DataFrame:
    """Compute MAE, RMSE and MAPE of ``forecast_errors`` for each named model in ``models``. MAPE skips zero actuals."""
    one_step_forecasts = forecast(models, 1, keep=("model_name", "term", "row_count"))
    by_term = one_step_forecasts.groupBy("term").agg(
        *named_columns(
            by_model="collect_list(struct(model_name, forecast_value))",
            row_count="max(row_count)",
        )
    )
    joined = (
        Lookup(by_term, ["term"], "row_count")
        .join(actuals)
        .selectExpr("actual_score", "inline(by_model)")
    )
    return aggregate_per_model(
        _with_errors(joined),
        names,
        n_actuals="count(actual_score)",
        mean_absolute_error="avg(abs_error)",
        root_mean_squared_error="sqrt(avg(squared_error))",
        mean_absolute_percentage_error="avg(abs_percent_error)",
    )


def backtest(
    series: DataFrame,
    cutoff: date,
    config: ModelConfig = ModelConfig(),
    min_weeks: int = 52,
) -> DataFrame:
    """Train on weeks through ``cutoff`` (a Sunday) and pair the forecasts with the non-null holdout scores.

    Only series with an observed score in the cutoff week are included, so gap filling cannot leak holdout data.
    """
    train_size = f"({weeks_between('first_week', date_literal(cutoff))} + 1)"
    observed_scores = (
        "zip_with(values, filled, (score, is_filled) -> IF(is_filled, NULL, score))"
    )
    train_df = series.filter(
        f"{train_size} >= {min_weeks} AND NOT get(filled, {train_size} - 1)"
    ).selectExpr(
        "term",
        "row_count",
        f"bigint({train_size}) AS n_obs",
        f"{date_literal(cutoff)} AS last_week",
        f"slice(values, 1, {train_size}) AS values",
        f"slice({observed_scores}, {train_size} + 1, {config.horizon}) AS held_out",
    )
    model = fit_series(train_df, config, keys=("term", "held_out"))
    return (
        forecast(model, keep=("term", "held_out", "last_value"))
        .selectExpr(
            "term",
            f"{FORECAST_WEEK} AS week",
            f"get(held_out, {weeks_between(date_literal(cutoff), FORECAST_WEEK)} - 1) AS actual_score",
            "last_value AS naive_forecast",
            *FORECAST_VALUE_COLUMNS,
        )
        .filter("actual_score IS NOT NULL")
    )


def backtest_accuracy(backtest_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute model MAE, naive baseline MAE and interval coverage for each forecast step of a ``backtest``."""
    return (
        backtest_df.groupBy(
            *named_columns(
                weeks_ahead=f"bigint({weeks_between(date_literal(cutoff), 'week')})"
            )
        )
        .agg(
            *named_columns(
                n_terms="count(*)",
                mean_absolute_error="avg(abs(actual_score - forecast_value))",
                naive_absolute_error="avg(abs(actual_score - naive_forecast))",
                coverage=f"count_if(actual_score >= {LOWER} AND actual_score <= {UPPER}) / count(*)",
            )
        )
        .orderBy("weeks_ahead")
    )
