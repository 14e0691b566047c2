"""Shared settings and inputs for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.feature_sets import PanelFeatureSet
from tidemark.sources import schemas
from tidemark.sources.inputs import read_parquet, read_table, table_path
from tidemark.sources.workspace import Workspace

REPORT_DATE = date(2025, 9, 28)
BASKET = ("solar kettle", "garden robot", "paper battery")
BASKET_MARKET = "Port Averlin QN"


def panel(spark: SparkSession, data_dir: str, table_name: str = "panel") -> DataFrame:
    """Read the panel table, or a compatible table, from ``data_dir`` using the panel schema."""
    return read_parquet(spark, table_path(data_dir, table_name), schemas.PANEL)


def load_features(spark: SparkSession, data_dir: str) -> PanelFeatureSet:
    """Build the feature set from the panel table in ``data_dir``."""
    return PanelFeatureSet(panel(spark, data_dir))


def create_workspace_with_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> Workspace:
    """Create a scratch workspace seeded with a copy of an input table that a job can modify."""
    workspace = Workspace.scratch(spark)
    workspace.table(table_name).replace(read_table(spark, data_dir, table_name))
    return workspace


BASKET_SQL = "('solar kettle', 'garden robot', 'paper battery')"

FEATURES_TEMPLATE = """
stats AS (
    SELECT term, count(*) AS frequency, avg(score) AS term_avg, max(score) AS term_max, stddev_samp(score) AS term_sd
    FROM {source} WHERE term IS NOT NULL GROUP BY term HAVING count(*) > 52 AND avg(score) > 10
),
features AS (
    SELECT dma_name, term, week, rank, score, term_avg, term_sd, (score - term_avg) / nullif(term_sd, 0) AS z
    FROM {source} JOIN stats USING (term) WHERE week >= DATE '{min_week}'
)"""
FEATURES_CTE = FEATURES_TEMPLATE.format(source="panel", min_week="2023-01-01")
REFRESHED_FEATURES_CTE = FEATURES_TEMPLATE.format(source="panel", min_week="2022-01-01")

SERIES_CTE = f"""{FEATURES_CTE},
scored_weeks AS (
    SELECT term, week - CAST(dayofweek(week) AS INTEGER) AS sunday, avg(score) AS score
    FROM features WHERE score IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT term, min(sunday) + CAST(unnest(range(0, max(sunday) - min(sunday) + 1, 7)) AS INTEGER) AS week
    FROM scored_weeks GROUP BY term
),
series AS (
    SELECT c.term, c.week, a.sunday != c.week AS is_filled,
           CASE WHEN a.sunday = c.week THEN a.score
                ELSE a.score + (b.score - a.score) * (c.week - a.sunday) / (b.sunday - a.sunday) END AS score
    FROM calendar c
    ASOF JOIN scored_weeks a ON a.term = c.term AND c.week >= a.sunday
    ASOF JOIN scored_weeks b ON b.term = c.term AND c.week <= b.sunday
)"""
