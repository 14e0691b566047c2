"""Totals: feature rows aggregated by term and, optionally, additional keys such as market or month.

Rankings, dashboards and series all start from totals, so raw rows are aggregated before any shuffle. Even a term with
a third of all rows therefore causes no shuffle skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import date_literal, week_start
from tidemark.operators.features import (
    ANALYSIS_START,
    DEFAULT_ELIGIBILITY,
    EligibilityRule,
)

MEASURES = {
    "row_count": "count(*)",
    "scored_rows": "count(score)",
    "score_sum": "sum(double(score))",
    "avg_score": "try_divide(sum(double(score)), count(score))",
    "max_score": "max(score)",
    "first_week": "min(week)",
    "last_week": "max(week)",
}

# Aggregates over totals that give the count and mean score of the underlying rows.
POOLED_ROWS = "coalesce(sum(row_count), 0)"
POOLED_MEAN = "try_divide(sum(score_sum), sum(scored_rows))"


def totals(features: DataFrame, *columns: str, **derived_keys: str) -> DataFrame:
    """Aggregate ``MEASURES`` by term, ``columns`` and ``derived_keys``, the latter given as SQL expressions."""
    return features.groupBy("term", *columns, *named_columns(**derived_keys)).agg(
        *named_columns(**MEASURES)
    )


def roll_up_to_terms(totals_df: DataFrame) -> DataFrame:
    """Roll up finer-grained totals to one row per term."""
    sums = {name: f"sum({name})" for name in ("row_count", "scored_rows", "score_sum")}
    extremes = {
        "max_score": "max(max_score)",
        "first_week": "min(first_week)",
        "last_week": "max(last_week)",
    }
    return totals_df.groupBy("term").agg(
        *named_columns(**sums, avg_score=POOLED_MEAN, **extremes)
    )


def feature_totals(
    panel: DataFrame,
    *columns: str,
    min_week: date = ANALYSIS_START,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY,
    **derived_keys: str,
) -> DataFrame:
    """Compute the equivalent of ``totals(enrich(panel), ...)`` in one scan of the panel and without a join.

    Rows before ``min_week`` are aggregated into one extra total per term, which counts towards eligibility and is then
    dropped. A term's totals share one partition, so each key must have low cardinality, like market, week or score.
    """
    is_current = f"week >= {date_literal(min_week)}"
    keys = {**{column: column for column in columns}, **derived_keys}
    totals_df = totals(
        panel.filter("term IS NOT NULL"),
        is_current=is_current,
        **{name: f"IF({is_current}, {key}, NULL)" for name, key in keys.items()},
    )
    return filter_eligible_totals(totals_df, rule)


def market_and_week_totals(
    panel: DataFrame, min_week: date = ANALYSIS_START
) -> DataFrame:
    """Compute each term's totals by market and by week (starting Sunday, flagged ``is_weekly``) in one scan.

    Each grouping set covers all of a term's rows and includes their ``square_sum``. Use ``filter_eligible_totals`` to
    restrict a grouping set to the feature rows.
    """
    is_current = f"week >= {date_literal(min_week)}"
    keys = named_columns(
        is_current=is_current,
        dma_name=f"IF({is_current}, dma_name, NULL)",
        sunday=f"IF({is_current}, {week_start('week')}, NULL)",
    )
    grouping_sets = [["term", "is_current", key] for key in ("dma_name", "sunday")]
    return (
        panel.filter("term IS NOT NULL")
        .select("term", "week", "score", *keys)
        .groupingSets(grouping_sets, "term", "is_current", "dma_name", "sunday")
        .agg(
            *named_columns(
                **MEASURES,
                square_sum="sum(double(score) * score)",
                is_weekly="grouping(sunday) = 0",
            )
        )
        .withColumnRenamed("sunday", "week")
    )


def filter_eligible_totals(
    totals_df: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Keep the ``is_current`` totals of eligible terms. The input must cover each of a term's rows exactly once."""
    window = "OVER (PARTITION BY term)"
    is_eligible = rule.test(
        f"sum(row_count) {window}",
        f"try_divide(sum(score_sum) {window}, sum(scored_rows) {window})",
    )
    return (
        totals_df.selectExpr("*", f"{is_eligible} AS is_eligible")
        .filter("is_eligible AND is_current")
        .drop("is_eligible", "is_current")
    )
