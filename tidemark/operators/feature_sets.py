"""A common interface to feature rows and their aggregates, so jobs can run on a stored table or a raw panel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import days_before, week_start
from tidemark.operators.baskets import filter_by_terms
from tidemark.operators.features import (
    ANALYSIS_START,
    DEFAULT_ELIGIBILITY,
    EligibilityRule,
    eligible_terms,
    enrich,
    build_feature_rows,
    filter_since_week,
    filter_trailing_days,
)
from tidemark.operators.series import pack_series, term_series
from tidemark.operators.totals import (
    MEASURES,
    filter_eligible_totals,
    feature_totals,
    market_and_week_totals,
    roll_up_to_terms,
    totals,
)
from tidemark.plans.lineage import checkpoint


class FeatureSet:
    """A feature set backed by precomputed rows, such as the stored feature table."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    @property
    def unscreened_rows(self) -> DataFrame:
        """Rows with the panel columns, possibly including ineligible terms, for joins that already filter by term."""
        return self.rows

    def totals(self, *columns: str, **derived_keys: str) -> DataFrame:
        """Return totals grouped by term and any additional keys."""
        return totals(self.rows, *columns, **derived_keys)

    def of_terms(self, terms: Sequence[str]) -> FeatureSet:
        """Filter the feature set to the given terms."""
        return FeatureSet(filter_by_terms(self.rows, terms))

    def last_days(self, as_of: date, days: int) -> FeatureSet:
        """Filter the feature set to weeks on or after ``as_of`` minus ``days`` days."""
        return FeatureSet(filter_trailing_days(self.rows, as_of, days))

    def terms(self) -> DataFrame:
        """Return totals per term."""
        return self.totals()

    def pairs(self) -> DataFrame:
        """Return totals per term and market."""
        return self.totals("dma_name")

    def pair_parts(self) -> DataFrame:
        """Return partial counts and score sums that add up to ``pairs``, for global aggregates. Pairs may repeat.

        In a table stored by week, each task reads most pairs, so grouping by pair would shuffle pairs * tasks rows.
        """
        partial_totals = named_columns(
            row_count="1L",
            scored_rows="bigint(score IS NOT NULL)",
            score_sum="double(score)",
        )
        return self.rows.select("term", "dma_name", *partial_totals)

    def weeks(self) -> DataFrame:
        """Return totals per term and week, with weeks starting on Sunday."""
        return self.totals(week=week_start("week"))

    def series(self) -> DataFrame:
        """Return each term's regular weekly series, packed into one row."""
        return term_series(self.rows)


class PanelFeatureSet(FeatureSet):
    """A feature set backed by a raw panel. Aggregates take a single scan; feature rows are built lazily."""

    def __init__(
        self,
        panel: DataFrame,
        min_week: date = ANALYSIS_START,
        rule: EligibilityRule = DEFAULT_ELIGIBILITY,
    ) -> None:
        self.panel = panel
        self.min_week = min_week
        self.rule = rule

    @cached_property
    def rows(self) -> DataFrame:
        return enrich(self.panel, self.min_week, self.rule)

    @property
    def unscreened_rows(self) -> DataFrame:
        return filter_since_week(self.panel, self.min_week)

    def totals(self, *columns: str, **derived_keys: str) -> DataFrame:
        return feature_totals(
            self.panel, *columns, min_week=self.min_week, rule=self.rule, **derived_keys
        )

    def of_terms(self, terms: Sequence[str]) -> PanelFeatureSet:
        return PanelFeatureSet(
            filter_by_terms(self.panel, terms), self.min_week, self.rule
        )

    def last_days(self, as_of: date, days: int) -> PanelFeatureSet:
        return PanelFeatureSet(
            self.panel, max(self.min_week, days_before(as_of, days)), self.rule
        )

    def pair_parts(self) -> DataFrame:
        return self.pairs()

    def series(self) -> DataFrame:
        return pack_series(self.weeks())


class WeeklyFeatureSet(PanelFeatureSet):
    """Checkpoints weekly totals and rolls them up to term totals, for jobs that need several aggregates."""

    @cached_property
    def _weeks(self) -> DataFrame:
        return checkpoint(super().weeks())

    def weeks(self) -> DataFrame:
        return self._weeks

    def terms(self) -> DataFrame:
        return roll_up_to_terms(self._weeks)


class SummarisedFeatureSet(PanelFeatureSet):
    """Computes pair totals, weekly totals and term statistics in one scan, for jobs that need pairs, weeks and rows."""

    @cached_property
    def _summaries(self) -> DataFrame:
        return checkpoint(market_and_week_totals(self.panel, self.min_week))

    @cached_property
    def rows(self) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" for name in ("scored_rows", "score_sum", "square_sum")
        }
        by_term = self._summaries.filter("is_weekly").groupBy("term")
        sums = by_term.agg(
            *named_columns(
                frequency="sum(row_count)", **sum_exprs, max_score="max(max_score)"
            )
        )
        return build_feature_rows(
            self.panel, eligible_terms(sums, self.rule), self.min_week
        )

    def pairs(self) -> DataFrame:
        return filter_eligible_totals(
            self._summaries.filter("NOT is_weekly"), self.rule
        ).select("term", "dma_name", *MEASURES)

    def weeks(self) -> DataFrame:
        return filter_eligible_totals(
            self._summaries.filter("is_weekly"), self.rule
        ).select("term", "week", *MEASURES)
