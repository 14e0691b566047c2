"""Queries that run a streaming job until all available input is processed, then return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.queries.growth import GROWTH_TEMPLATE, TRAILING_TEMPLATE
from tidemark.queries.ingest import INTEREST_LEVEL_SQL
from tidemark.queries.monitoring import PROFILE_TEMPLATE
from tidemark.queries.standard import FEATURES_CTE, panel
from tidemark.sources.inputs import read_table, stream_deliveries, table_path
from tidemark.sources.workspace import Workspace
from tidemark.streaming import reports, scores, signals
from tidemark.streaming.backfill import split_by_week_range, replay_batches
from tidemark.streaming.sinks import StreamTarget, await_queries

LAST_DELIVERED_WEEK = date(2025, 12, 21)


def _run_stream_to_completion(
    spark: SparkSession,
    source_path: str,
    start_queries: Callable[..., list[StreamingQuery]],
    table_name: str,
    *args: object,
) -> DataFrame:
    target = StreamTarget(Workspace.scratch(spark))
    await_queries(start_queries(target, stream_deliveries(spark, source_path), *args))
    return target.workspace.table(table_name).read()


def _updates_path(data_dir: str) -> str:
    return table_path(data_dir, "panel_updates")


def stream_load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the panel updates exactly once, in three batches across a restart, and return weekly control totals."""
    target = StreamTarget(Workspace.scratch(spark), interval="0 seconds")
    input_dir = target.workspace.root / "inbox"
    start_queries = partial(scores.land_scores, target)
    *initial_batches, final_batch = split_by_week_range(
        read_table(spark, data_dir, "panel_updates"), periods=3
    )
    replay_batches(initial_batches, input_dir, start_queries)
    replay_batches([final_batch], input_dir, start_queries)
    return scores.compute_weekly_control_totals(
        target.workspace.table(scores.LANDED_SCORES).read()
    )


LANDED_WEEKS_SQL = """
SELECT week, count(*) AS row_count, count(score) AS scored_rows, CAST(sum(score) AS BIGINT) AS score_sum,
       max(refresh_date) AS last_refresh
FROM panel_updates WHERE term IS NOT NULL AND week IS NOT NULL GROUP BY week"""


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest score and interest level per term-market pair for a live dashboard."""
    return _run_stream_to_completion(
        spark, _updates_path(data_dir), scores.track_latest_scores, scores.LATEST_SCORES
    )


LATEST_SCORES_SQL = f"""
SELECT term, dma_name, week, score, refresh_date, {INTEREST_LEVEL_SQL} AS interest_level
FROM panel_updates WHERE term IS NOT NULL AND dma_name IS NOT NULL AND week IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY term, dma_name ORDER BY week DESC, refresh_date DESC NULLS LAST, score DESC
) = 1"""


def stream_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each term's statistics and eligibility as panel rows arrive."""
    return _run_stream_to_completion(
        spark,
        table_path(data_dir, "panel"),
        scores.track_term_stats,
        scores.LIVE_TERM_STATS,
    )


LIVE_TERM_STATS_SQL = """
SELECT term, count(*) AS frequency, avg(score) AS avg_score, max(score) AS max_score,
       stddev_samp(score) AS score_stddev, coalesce(frequency > 52 AND avg_score > 10, false) AS is_eligible
FROM panel WHERE term IS NOT NULL GROUP BY term"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming score that is a z-score outlier relative to its term's history in the panel."""
    return _run_stream_to_completion(
        spark,
        _updates_path(data_dir),
        signals.raise_anomaly_alerts,
        signals.ALERTS,
        panel(spark, data_dir),
    )


ANOMALY_ALERTS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, week, dma_name, score, refresh_date, term_avg AS avg_score, term_sd AS score_stddev,
       (score - term_avg) / nullif(term_sd, 0) AS z_score, if(abs(z_score) > 3, 'SEVERE', 'MODERATE') AS severity
FROM panel_updates JOIN stats USING (term) WHERE abs(z_score) > 2"""


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fast-growing term-market pairs, handling scores that arrive out of order."""
    history_df = panel(spark, data_dir)
    return _run_stream_to_completion(
        spark,
        _updates_path(data_dir),
        signals.track_trending_terms,
        signals.TRENDING,
        history_df,
        LAST_DELIVERED_WEEK,
    )


LIVE_TRAILING_SQL = TRAILING_TEMPLATE.format(
    rows="panel_updates JOIN stats USING (term)", min_week="2025-10-26"
)
LIVE_TRENDING_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM ({GROWTH_TEMPLATE.format(trailing=LIVE_TRAILING_SQL)}) WHERE growth_rate > 0.2"""


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming weekly scores with stored forecasts; terms outside the prediction interval need retraining."""
    history_df = panel(spark, data_dir)
    return _run_stream_to_completion(
        spark,
        _updates_path(data_dir),
        signals.track_forecast_breaches,
        signals.BREACHES,
        history_df,
    )


INCOMING_WEEKLY_MEANS_SQL = """
SELECT term, week - CAST(dayofweek(week) AS INTEGER) AS sunday, avg(score) AS actual_score
FROM panel_updates WHERE score IS NOT NULL GROUP BY term, sunday"""


def stream_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report metrics per week, updating them as late scores arrive."""
    history_df = panel(spark, data_dir)
    return _run_stream_to_completion(
        spark,
        _updates_path(data_dir),
        reports.track_weekly_report,
        reports.WEEKLY_METRICS,
        history_df,
    )


WEEKLY_METRICS_SQL = f"""WITH {FEATURES_CTE}
SELECT week - CAST(dayofweek(week) AS INTEGER) AS week_start, count(*) AS row_count,
       count(DISTINCT term) AS total_terms, count(DISTINCT dma_name) AS total_dmas, avg(score) AS avg_score
FROM panel_updates JOIN stats USING (term) WHERE week >= DATE '2023-01-01' GROUP BY ALL"""


def stream_profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, coverage and null score counts for each daily delivery as it arrives."""
    return _run_stream_to_completion(
        spark,
        _updates_path(data_dir),
        reports.track_delivery_metrics,
        reports.DELIVERY_METRICS,
    )


DELIVERY_METRICS_SQL = "WITH" + PROFILE_TEMPLATE.format(
    day="refresh_date", rows="panel_updates GROUP BY refresh_date"
)
