"""Monitoring queries for data completeness, freshness and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import tables, training
from tidemark.operators import coverage, monitoring
from tidemark.operators.features import ANALYSIS_START
from tidemark.queries.standard import FEATURES_CTE, REPORT_DATE, load_features, panel
from tidemark.sources.inputs import read_table
from tidemark.sources.workspace import Workspace

PROFILE_TEMPLATE = """
figures AS (
    SELECT {day} AS monitoring_date, count(*) AS n, count(DISTINCT term) AS terms,
           count(DISTINCT dma_name) AS markets, count(*) - count(score) AS missing
    FROM {rows}
)
SELECT monitoring_date, 'DATA_STATS' AS metric_category, 'TOTAL_RECORDS' AS metric_name, n AS metric_value,
       'NORMAL' AS status FROM figures
UNION ALL SELECT monitoring_date, 'TERM_STATS', 'UNIQUE_TERMS', terms, 'NORMAL' FROM figures
UNION ALL SELECT monitoring_date, 'DMA_STATS', 'UNIQUE_DMAS', markets, 'NORMAL' FROM figures
UNION ALL SELECT monitoring_date, 'DATA_QUALITY', 'MISSING_VALUES', missing,
       CASE WHEN missing > 100 THEN 'CRITICAL' WHEN missing > 10 THEN 'WARNING' ELSE 'NORMAL' END FROM figures
ORDER BY metric_category, metric_name"""


def health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monitoring table with volume, coverage and freshness metrics and a status for each."""
    return tables.write_health_metrics(
        Workspace.scratch(spark), load_features(spark, data_dir), REPORT_DATE
    )


HEALTH_METRICS_SQL = f"""WITH {FEATURES_CTE},
figures AS (
    SELECT DATE '2025-09-28' AS monitoring_date, count(*) AS n, count(DISTINCT term) AS terms,
           count(*) FILTER (week >= DATE '2025-08-29') AS fresh
    FROM features
)
SELECT monitoring_date, 'DATA_QUALITY' AS metric_category, 'TOTAL_RECORDS' AS metric_name, n AS metric_value,
       CASE WHEN n > 1000 THEN 'OPTIMAL' WHEN n > 100 THEN 'ACCEPTABLE' ELSE 'NEEDS_ATTENTION' END AS status
FROM figures
UNION ALL SELECT monitoring_date, 'DATA_COVERAGE', 'UNIQUE_TERMS', terms,
       CASE WHEN terms > 50 THEN 'OPTIMAL' WHEN terms > 10 THEN 'ACCEPTABLE' ELSE 'NEEDS_ATTENTION' END FROM figures
UNION ALL SELECT monitoring_date, 'DATA_FRESHNESS', 'LATEST_DATE', fresh, 'NORMAL' FROM figures"""


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monitoring table with counts of rows, terms, markets and null scores."""
    return tables.write_profile_metrics(
        Workspace.scratch(spark), load_features(spark, data_dir), REPORT_DATE
    )


PROFILE_METRICS_SQL = f"WITH {FEATURES_CTE}," + PROFILE_TEMPLATE.format(
    day="DATE '2025-09-28'", rows="features"
)


def model_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the simple model, then rebuild the monitoring table with the data profile and the model's health status."""
    workspace = Workspace.scratch(spark)
    feature_set = load_features(spark, data_dir)
    training.train_frequent_terms(workspace, feature_set)
    return tables.write_model_health_metrics(workspace, feature_set, REPORT_DATE)


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly report: term count, market count, mean score and a text summary for the last seven days."""
    return tables.write_weekly_report(
        Workspace.scratch(spark), load_features(spark, data_dir), REPORT_DATE
    )


WEEKLY_REPORT_SQL = f"""WITH {FEATURES_CTE}
SELECT DATE '2025-09-28' AS report_date, 'WEEKLY' AS report_period, count(DISTINCT term) AS total_terms,
       count(DISTINCT dma_name) AS total_dmas, avg(score) AS avg_score,
       'The past week covered ' || total_terms || ' terms in ' || total_dmas || ' markets, at a mean score of '
           || round(avg_score, 1) || ' points.' AS generated_insight
FROM features WHERE week >= DATE '2025-09-21'"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary with the mean score and counts of terms, anomalies and active markets."""
    return monitoring.executive_summary(
        load_features(spark, data_dir).rows, REPORT_DATE
    )


EXECUTIVE_SUMMARY_SQL = f"""WITH {FEATURES_CTE}
SELECT count(DISTINCT term) AS total_terms, avg(score) AS overall_avg_score,
       count(*) FILTER (abs(z) > 2) AS total_anomalies, count(*) FILTER (abs(z) > 3) AS severe_anomalies,
       count(DISTINCT dma_name) FILTER (score > 20) AS total_dmas, DATE '2025-09-28' AS last_updated
FROM features"""


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates and late-arriving rows per week in the raw panel."""
    return monitoring.panel_quality_audit(read_table(spark, data_dir, "panel"))


PANEL_QUALITY_SQL = """
SELECT week, count(*) AS row_count, count(*) - count(term) AS null_terms, count(*) - count(dma_name) AS null_markets,
       count(*) - count(score) AS null_scores,
       count(*) - count(DISTINCT (term, dma_name, rank, score, refresh_date)) AS repeated_rows,
       count(*) - count(DISTINCT (term, dma_name)) AS repeated_keys,
       count(*) FILTER (refresh_date - week >= 14) AS late_rows
FROM panel GROUP BY week"""


def market_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data freshness per market, including markets that are stale, have no data or are not in the market list."""
    return monitoring.market_freshness(
        panel(spark, data_dir), read_table(spark, data_dir, "markets"), REPORT_DATE
    )


MARKET_FRESHNESS_SQL = """
SELECT coalesce(m.dma_name, p.dma_name) AS dma_name, dma_id, count(p.dma_name) AS row_count, max(week) AS latest_week,
       count(*) FILTER (week >= DATE '2025-08-29') AS recent_rows, recent_rows = 0 AS is_silent
FROM markets m FULL JOIN (SELECT * FROM panel WHERE dma_name IS NOT NULL) p ON p.dma_name = m.dma_name
GROUP BY 1, 2"""


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of terms and term-weeks per market in the raw panel."""
    return coverage.approx_market_coverage(panel(spark, data_dir))


EXACT_MARKET_COVERAGE_SQL = """
SELECT dma_name, count(*) AS row_count, count(DISTINCT term) AS unique_terms,
       count(DISTINCT (term, week)) FILTER (term IS NOT NULL AND week IS NOT NULL) AS unique_term_weeks
FROM panel GROUP BY dma_name"""


def approx_rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of terms and term-market pairs over a 90-day window ending each Sunday."""
    return coverage.approx_rolling_coverage(
        load_features(spark, data_dir).rows, ANALYSIS_START, REPORT_DATE
    )


EXACT_ROLLING_COVERAGE_SQL = f"""WITH {FEATURES_CTE}
SELECT report_date, count(term) AS row_count, count(DISTINCT term) AS unique_terms,
       count(DISTINCT (term, dma_name)) FILTER (term IS NOT NULL) AS unique_pairs
FROM (SELECT DATE '2023-01-01' + CAST(7 * range AS INTEGER) AS report_date FROM range(144))
LEFT JOIN features ON week BETWEEN report_date - 90 AND report_date GROUP BY report_date"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's 5th, 50th and 95th score percentiles as context for interpreting its anomalies."""
    return coverage.score_quantiles(load_features(spark, data_dir).totals("score"))


SCORE_QUANTILES_SQL = f"""WITH {FEATURES_CTE}
SELECT term, count(*) AS n_scores, quantile_disc(score, 0.05) AS p05, quantile_disc(score, 0.5) AS p50,
       quantile_disc(score, 0.95) AS p95
FROM features WHERE score IS NOT NULL GROUP BY term"""
