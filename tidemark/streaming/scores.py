"""Streaming jobs that ingest incoming scores into workspace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import named_columns
from tidemark.operators.features import describe_terms, interest_level, term_sums
from tidemark.streaming.sinks import StreamTarget

LANDED_SCORES = "landed_scores"
QUARANTINED_SCORES = "quarantined_scores"
LATEST_SCORES = "latest_scores"
LIVE_TERM_STATS = "live_term_stats"


def land_scores(target: StreamTarget, deliveries: DataFrame) -> list[StreamingQuery]:
    """Append rows to a landing table partitioned by week, quarantining those with a null term or week."""
    is_valid = "term IS NOT NULL AND week IS NOT NULL"
    return [
        target.append(
            LANDED_SCORES, deliveries.filter(is_valid), partition_by=["week"]
        ),
        target.append(QUARANTINED_SCORES, deliveries.filter(f"NOT ({is_valid})")),
    ]


def compute_weekly_control_totals(landed_df: DataFrame) -> DataFrame:
    """Compute weekly control totals for reconciling the landing table with the source."""
    return landed_df.groupBy("week").agg(
        *named_columns(
            row_count="count(*)",
            scored_rows="count(score)",
            score_sum="sum(score)",
            last_refresh="max(refresh_date)",
        )
    )


def track_latest_scores(
    target: StreamTarget, deliveries: DataFrame
) -> list[StreamingQuery]:
    """Maintain the latest week's score and interest level for each (term, market) pair.

    Ties are broken by the latest refresh date, then the highest score.
    """
    latest_df = (
        deliveries.dropna(subset=["term", "dma_name", "week", "score"])
        .groupBy("term", "dma_name")
        .agg(*named_columns(newest="max(struct(week, refresh_date, score))"))
        .select(
            "term", "dma_name", "newest.week", "newest.score", "newest.refresh_date"
        )
    )
    return [
        target.upsert(LATEST_SCORES, interest_level(latest_df), ["term", "dma_name"])
    ]


def track_term_stats(
    target: StreamTarget, deliveries: DataFrame
) -> list[StreamingQuery]:
    """Maintain each term's statistics and eligibility. The streaming state holds five aggregates per term."""
    return [
        target.upsert(LIVE_TERM_STATS, describe_terms(term_sums(deliveries)), ["term"])
    ]
