"""Regional interest in a term relative to other markets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.operators.series import weekly_means


def regional_interest_lift(features: DataFrame) -> DataFrame:
    """Compute each term's lift per non-null market: its mean score over the other markets' mean for the same weeks.

    Comparing week by week avoids inflating the lift of a market that reported only during a peak. Markets and weeks
    are weighted equally, and the window holds one row per market, so no self-join of markets is needed.
    """
    week_window = "OVER (PARTITION BY term, week)"
    peer_mean = f"try_divide(sum(avg_score) {week_window} - avg_score, count(*) {week_window} - 1)"
    return (
        weekly_means(
            features.filter("dma_name IS NOT NULL AND score IS NOT NULL"),
            ("term", "dma_name"),
        )
        .selectExpr("term", "dma_name", "avg_score", f"{peer_mean} AS peers")
        .filter("peers IS NOT NULL")
        .groupBy("term", "dma_name")
        .agg(
            *named_columns(
                compared_weeks="count(*)",
                market_score="avg(avg_score)",
                peer_score="avg(peers)",
            )
        )
        .selectExpr("*", "try_divide(market_score, peer_score) AS lift")
    )
