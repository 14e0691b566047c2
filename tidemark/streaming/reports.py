"""Streaming aggregations of metrics per week or delivery date, including exact distinct counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import week_start
from tidemark.operators.features import ANALYSIS_START, filter_since_week
from tidemark.operators.monitoring import PROFILE_METRICS, metric_rows
from tidemark.plans.lineage import checkpoint
from tidemark.streaming.signals import join_term_baselines
from tidemark.streaming.sinks import StreamTarget

WEEKLY_METRICS = "weekly_figures"
DELIVERY_METRICS = "delivery_metrics"

_ADDITIVE_AGGREGATES = {
    "row_count": "count(*)",
    "scored": "count(score)",
    "score_sum": "sum(double(score))",
}
_DISTINCT_COUNT_COLUMNS = {"total_terms": "term", "total_dmas": "market"}
_TOTALS_SCHEMA = "period date, row_count long, scored long, score_sum double, total_terms long, total_dmas long, batch long"


def _merge_totals(changes: DataFrame, totals_df: DataFrame, batch_id: int) -> DataFrame:
    """Return updated totals for the periods in a batch. The stored batch ID prevents double counting on replay."""
    sums = {
        name: f"max({name}) FILTER (WHERE kind = 'period')"
        for name in _ADDITIVE_AGGREGATES
    }
    deltas = {
        f"new_{name}": f"count(IF(is_new AND kind = '{kind}', member, NULL))"
        for name, kind in _DISTINCT_COUNT_COLUMNS.items()
    }
    incoming_df = changes.groupBy("period").agg(*named_columns(**sums, **deltas))
    existing_df = totals_df.selectExpr(
        "period AS stored_period", *_DISTINCT_COUNT_COLUMNS, "batch"
    )
    return incoming_df.join(
        existing_df, F.expr("period <=> stored_period"), "left"
    ).selectExpr(
        "period",
        *_ADDITIVE_AGGREGATES,
        *[
            f"coalesce({name}, 0) + IF(batch <=> {batch_id}, 0, new_{name}) AS {name}"
            for name in _DISTINCT_COUNT_COLUMNS
        ],
        f"{batch_id}L AS batch",
    )


def _start_period_aggregation(
    target: StreamTarget,
    name: str,
    df: DataFrame,
    period_expr: str,
    format_output: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> list[StreamingQuery]:
    """Aggregate by the date expression ``period_expr``, apply ``format_output`` and upsert into table ``name``.

    Structured Streaming does not support exact distinct counts, and collecting a set per period would send all of a
    period's terms to one task. State is therefore aggregated by period, by (period, term) and by (period, market).
    A term or market increments its period's distinct count in the batch where it first appears, so the cost of a
    batch depends only on the keys it updates.
    """
    stack_expr = (
        "stack(3, 'period', NULL, 'term', term, 'market', dma_name) AS (kind, member)"
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is unchanged on replay.
    aggregated_df = (
        df.selectExpr(
            f"{period_expr} AS period",
            "score",
            "current_timestamp() AS batch_time",
            stack_expr,
        )
        .groupBy("period", "kind", "member")
        .agg(
            *named_columns(
                **_ADDITIVE_AGGREGATES, is_new="min(batch_time) = max(batch_time)"
            )
        )
    )
    totals_table = target.workspace.table(f"{name}_totals")
    output_table = target.workspace.table(name)
    totals_table.declare(_TOTALS_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        merged_df = checkpoint(
            _merge_totals(changes, totals_table.read(), batch_id).coalesce(1)
        )
        totals_table.upsert(merged_df, ["period"])
        derived_columns = named_columns(
            avg_score="try_divide(score_sum, scored)",
            missing_scores="row_count - scored",
        )
        output_table.upsert(
            format_output(merged_df.select("*", *derived_columns)), keys
        )

    return [target.on_changes(name, aggregated_df, process_batch)]


def track_weekly_report(
    target: StreamTarget,
    deliveries: DataFrame,
    history: DataFrame,
    min_week: date = ANALYSIS_START,
) -> list[StreamingQuery]:
    """Maintain weekly row, term and market counts and the mean score for terms that are eligible in ``history``."""

    def format_output(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.selectExpr(
            "period AS week_start",
            "row_count",
            "total_terms",
            "total_dmas",
            "avg_score",
        )

    df = join_term_baselines(target, filter_since_week(deliveries, min_week), history)
    return _start_period_aggregation(
        target, WEEKLY_METRICS, df, week_start("week"), format_output, ["week_start"]
    )


def track_delivery_metrics(
    target: StreamTarget, deliveries: DataFrame
) -> list[StreamingQuery]:
    """Maintain counts of rows, distinct terms, distinct markets and null scores per delivery date."""

    def format_output(metrics_df: DataFrame) -> DataFrame:
        return metric_rows(metrics_df, PROFILE_METRICS, "period")

    keys = ["monitoring_date", "metric_category", "metric_name"]
    return _start_period_aggregation(
        target, DELIVERY_METRICS, deliveries, "refresh_date", format_output, keys
    )
