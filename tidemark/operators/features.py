"""Build feature rows from the raw panel: recent rows of terms that meet the row count and mean score thresholds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions import labels
from tidemark.functions.columns import named_columns
from tidemark.functions.dates import date_literal, days_before, midnight_utc
from tidemark.functions.statistics import stddev_from_sums
from tidemark.plans.joins import Lookup

PANEL_COLUMNS = ("dma_name", "term", "week", "rank", "score")

# Feature table start dates for analysis and for scheduled refreshes.
ANALYSIS_START = date(2023, 1, 1)
REFRESH_START = date(2022, 1, 1)

OUTLIER_DEVIATIONS = 2

LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EligibilityRule:
    """A term is eligible if its full history has more than ``min_rows`` rows and a mean score above ``min_avg``."""

    min_rows: int = 52
    min_avg: float = 10

    def test(self, frequency: str = "frequency", avg_score: str = "avg_score") -> str:
        return f"coalesce({frequency} > {self.min_rows} AND {avg_score} > {self.min_avg}, false)"


DEFAULT_ELIGIBILITY = EligibilityRule()


def filter_since_week(rows: DataFrame, min_week: date) -> DataFrame:
    """Return rows on or after ``min_week``."""
    return rows.filter(f"week >= {date_literal(min_week)}")


def filter_trailing_days(rows: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return rows on or after ``as_of`` minus ``days`` days, with no upper bound."""
    return filter_since_week(rows, days_before(as_of, days))


def term_sums(panel: DataFrame) -> DataFrame:
    """Compute the aggregates needed for each non-null term's statistics. Supports batch and streaming input."""
    return (
        panel.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            *named_columns(
                frequency="count(*)",
                scored_rows="count(score)",
                score_sum="sum(double(score))",
                square_sum="sum(double(score) * score)",
                max_score="max(score)",
            )
        )
    )


def merge_term_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``term_sums`` results without rescanning the source rows."""
    sum_exprs = {
        name: f"sum({name})"
        for name in ("frequency", "scored_rows", "score_sum", "square_sum")
    }
    return (
        left.unionByName(right)
        .groupBy("term")
        .agg(*named_columns(**sum_exprs, max_score="max(max_score)"))
    )


def describe_terms(
    sums: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Derive each term's row count, mean, maximum, sample standard deviation and eligibility from ``term_sums``."""
    return sums.selectExpr(
        "term",
        "frequency",
        "try_divide(score_sum, scored_rows) AS avg_score",
        "max_score",
        f"{stddev_from_sums('scored_rows', 'score_sum', 'square_sum')} AS score_stddev",
    ).selectExpr("*", f"{rule.test()} AS is_eligible")


def eligible_terms(
    sums: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Derive statistics for eligible terms from ``term_sums``."""
    return describe_terms(sums, rule).filter("is_eligible").drop("is_eligible")


def term_stats(
    panel: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Compute statistics for eligible terms across all weeks and markets."""
    return eligible_terms(term_sums(panel), rule)


def attach_term_stats(
    rows: DataFrame,
    stats: DataFrame,
    partitioner: LayoutTransform | None = None,
    prepartitioned: Sequence[DataFrame] = (),
) -> DataFrame:
    """Inner join rows to ``stats`` on term, adding ``avg_score`` and ``score_stddev``."""
    stats_lookup = Lookup(
        stats.select("term", "frequency", "avg_score", "score_stddev"),
        ["term"],
        weight="frequency",
    )
    return stats_lookup.join_arranged(
        rows, partitioner or (lambda df: df), prepartitioned
    ).drop("frequency")


def interest_level(rows: DataFrame) -> DataFrame:
    """Bucket each score into an ``interest_level``."""
    return rows.selectExpr(
        "*", f"{labels.INTEREST_LEVEL.grade('score')} AS interest_level"
    )


def flag_outliers(rows: DataFrame, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Flag scores more than ``deviations`` standard deviations from their term's mean. Null inputs yield false."""
    is_outlier = (
        f"coalesce(abs(score - avg_score) > {deviations} * score_stddev, false)"
    )
    return rows.selectExpr("*", f"{is_outlier} AS is_statistical_outlier")


def build_feature_rows(
    rows: DataFrame,
    stats: DataFrame,
    min_week: date = ANALYSIS_START,
    partitioner: LayoutTransform | None = None,
    prepartitioned: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build feature rows from panel rows and the given term statistics.

    ``partitioner`` repartitions the rows. It runs before the derived columns are added to avoid shuffling them.
    Additional ``prepartitioned`` DataFrames are shuffled only if the statistics are too large to broadcast.
    """
    recent, *recent_prepartitioned = (
        filter_since_week(df, min_week).select(*PANEL_COLUMNS)
        for df in (rows, *prepartitioned)
    )
    return (
        attach_term_stats(recent, stats, partitioner, recent_prepartitioned)
        .selectExpr(
            *PANEL_COLUMNS,
            f"{midnight_utc('week')} AS timestamp",
            "avg_score",
            "score_stddev",
        )
        .transform(interest_level)
        .transform(flag_outliers)
    )


def enrich(
    panel: DataFrame,
    min_week: date = ANALYSIS_START,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Build a panel's feature rows. Statistics cover all weeks; ``min_week`` only limits the rows returned."""
    return build_feature_rows(panel, term_stats(panel, rule), min_week)
