"""Streaming jobs that compare incoming scores with historical data to detect anomalies, growth and forecast breaches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import today, week_start
from tidemark.operators import growth
from tidemark.operators.anomalies import filter_anomalies
from tidemark.operators.feature_sets import FeatureSet, PanelFeatureSet
from tidemark.operators.features import attach_term_stats, term_stats
from tidemark.operators.forecasts import (
    FORECAST_VALUE_COLUMNS,
    FORECAST_WEEK,
    LOWER,
    UPPER,
    forecast,
)
from tidemark.operators.models import fit_series
from tidemark.operators.monitoring import is_fresh
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint
from tidemark.plans.rows import union_by_name
from tidemark.streaming.sinks import StreamTarget

TERM_BASELINES = "term_norms"
ALERTS = "anomaly_alerts"
RECENT_OBSERVATIONS = "recent_observations"
TRENDING = "trending_pairs"
FORECASTS = "forecasts"
BREACHES = "forecast_breaches"

_OBSERVATION_COLUMNS = (*growth.PAIR, "week", "score")
_OBSERVATIONS_SCHEMA = (
    "term string, dma_name string, week date, score bigint, copies bigint, batch bigint"
)


def join_term_baselines(
    target: StreamTarget, deliveries: DataFrame, history: DataFrame
) -> DataFrame:
    """Join incoming rows to their term's baseline statistics, keeping only terms that are eligible in ``history``.

    The baselines are persisted on first use, so they stay the same across stream restarts.
    """
    baselines_table = target.workspace.table(TERM_BASELINES)
    baselines_table.create_if_absent(lambda: term_stats(history))
    return attach_term_stats(deliveries, baselines_table.read())


def raise_anomaly_alerts(
    target: StreamTarget, deliveries: DataFrame, history: DataFrame
) -> list[StreamingQuery]:
    """Append an alert for each incoming score that is an outlier for its term's baseline. The query is stateless."""
    alerts_df = filter_anomalies(
        join_term_baselines(target, deliveries, history)
    ).select(
        "term",
        "week",
        "dma_name",
        "score",
        "refresh_date",
        "avg_score",
        "score_stddev",
        "z_score",
        "severity",
    )
    return [target.append(ALERTS, alerts_df)]


def track_trending_terms(
    target: StreamTarget,
    deliveries: DataFrame,
    history: DataFrame,
    as_of: date | None = None,
) -> list[StreamingQuery]:
    """Maintain the (term, market) pairs trending over the eight weeks up to ``as_of``, which defaults to today.

    A late row can change any moving average for its pair, so every pair in a batch is recomputed from its
    observation counts and deleted if it no longer qualifies. Those observations are the only state. Weeks outside
    the window are evicted on the first batch of a new day, or on a restart with a later date.
    """
    state_table = target.workspace.table(RECENT_OBSERVATIONS)
    trending_table = target.workspace.table(TRENDING)
    state_table.declare(_OBSERVATIONS_SCHEMA)

    def advance_window() -> date:
        window_end = as_of or today()
        if state_table.properties().get("as_of") != window_end.isoformat():
            retained_df = state_table.read().filter(
                is_fresh(window_end, 7 * growth.GROWTH_WEEKS)
            )
            trending_table.replace(
                growth.pair_growth(retained_df).filter(growth.is_trending())
            )
            state_table.replace(
                retained_df, properties={"as_of": window_end.isoformat()}
            )
        return window_end

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            growth.recent_observations(FeatureSet(batch_df), advance_window())
        )
        merged_df = checkpoint(
            _merge_observations(state_table.read(), incoming_df, batch_id)
        )
        state_table.upsert(
            merged_df.filter(f"batch = {batch_id}"), _OBSERVATION_COLUMNS
        )
        trending_table.upsert(
            growth.pair_growth(merged_df), growth.PAIR, keep=growth.is_trending()
        )

    advance_window()
    return [
        target.on_batches(
            TRENDING, join_term_baselines(target, deliveries, history), process_batch
        )
    ]


def _merge_observations(
    state_df: DataFrame, incoming_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge stored and incoming observation counts for the pairs in a batch.

    Stored rows already tagged with ``batch_id`` are not incremented again, so replays are idempotent.
    """
    join_key = "struct(term, dma_name) AS pair"
    matched_df = Lookup(incoming_df.selectExpr(join_key).distinct(), ["pair"]).join(
        state_df.selectExpr("*", join_key), "left_semi"
    )
    copies_expr = f"IF(max(batch) <=> {batch_id}, max(copies) FILTER (WHERE batch IS NOT NULL), sum(copies))"
    return (
        union_by_name([matched_df.drop("pair"), incoming_df])
        .groupBy(*_OBSERVATION_COLUMNS)
        .agg(
            *named_columns(
                copies=copies_expr, batch=f"max(coalesce(batch, {batch_id}L))"
            )
        )
    )


def track_forecast_breaches(
    target: StreamTarget, deliveries: DataFrame, history: DataFrame
) -> list[StreamingQuery]:
    """Maintain each term's weekly mean score alongside its forecast, flagging values outside the prediction interval.

    Forecasts are computed from ``history`` and persisted once. State is kept only for weeks that have a forecast.
    """
    table = target.workspace.table(FORECASTS)
    table.create_if_absent(
        lambda: forecast(
            fit_series(PanelFeatureSet(history).series()), keep=("term", "row_count")
        )
    )
    forecasts_df = table.read().selectExpr(
        "term", f"{FORECAST_WEEK} AS week", "row_count", *FORECAST_VALUE_COLUMNS
    )
    scores_df = deliveries.filter("score IS NOT NULL").selectExpr(
        "term", f"{week_start('week')} AS week", "score"
    )
    comparison_df = (
        Lookup(forecasts_df, ["term", "week"], weight="row_count")
        .join(scores_df)
        .groupBy("term", "week")
        .agg(
            *named_columns(
                actual_score="avg(score)",
                **{column: f"max({column})" for column in FORECAST_VALUE_COLUMNS},
            )
        )
        .selectExpr(
            "*", f"actual_score < {LOWER} OR actual_score > {UPPER} AS is_breach"
        )
    )
    return [target.upsert(BREACHES, comparison_df, ["term", "week"])]
