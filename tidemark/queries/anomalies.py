"""Anomaly detection queries for scores that deviate from their term's mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import tables
from tidemark.operators import anomalies
from tidemark.queries.standard import FEATURES_CTE, load_features, panel
from tidemark.sources.workspace import Workspace


def _load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.detect_anomalies(load_features(spark, data_dir).rows)


def build_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of observations more than two standard deviations from their term's mean."""
    return tables.build_anomaly_table(
        Workspace.scratch(spark), load_features(spark, data_dir)
    )


ANOMALY_TABLE_SQL = f"""WITH {FEATURES_CTE}
SELECT term, week, dma_name, score, term_avg AS avg_score, term_sd AS score_stddev, z AS z_score,
       CASE WHEN abs(z) > 3 THEN 'SEVERE' ELSE 'MODERATE' END AS severity, 'STATISTICAL' AS anomaly_type
FROM features WHERE abs(z) > 2"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 anomalies with the largest absolute z-scores."""
    return anomalies.top_anomalies(_load_anomalies(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
SELECT * EXCLUDE (anomaly_type) FROM ({ANOMALY_TABLE_SQL})
ORDER BY abs(z_score) DESC, term, week, dma_name NULLS LAST, score LIMIT 20"""


def anomaly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moderate or severe anomaly with a recommended action, for the anomaly dashboard."""
    return anomalies.anomaly_actions(_load_anomalies(spark, data_dir))


ANOMALY_ACTIONS_SQL = f"""
SELECT term, week, dma_name, score, anomaly_type, severity,
       CASE severity WHEN 'SEVERE' THEN 'Investigate this observation now.'
                     ELSE 'Watch this term closely over the coming weeks.' END AS recommendation
FROM ({ANOMALY_TABLE_SQL})"""


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by severity, both among the 20 most extreme and overall."""
    return anomalies.severity_counts(_load_anomalies(spark, data_dir))


SEVERITY_COUNTS_SQL = f"""
SELECT severity, count(*) FILTER (place <= 20) AS top_count, count(*) AS total_count
FROM (SELECT severity, row_number() OVER (ORDER BY abs(z_score) DESC) AS place FROM ({ANOMALY_TABLE_SQL}))
GROUP BY severity"""


def anomaly_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spikes and drops per week, as an early warning of viral topics or data quality issues."""
    return anomalies.anomaly_weekly_stats(load_features(spark, data_dir).rows)


ANOMALY_WEEKLY_STATS_SQL = f"""WITH {FEATURES_CTE}
SELECT week, count(*) AS row_count, count(*) FILTER (z > 2) AS spikes, count(*) FILTER (z < -2) AS drops,
       count(*) FILTER (abs(z) > 3) AS severe_anomalies, count(DISTINCT term) FILTER (abs(z) > 2) AS affected_terms,
       count(*) FILTER (abs(z) > 2) / count(*) AS anomaly_rate
FROM features GROUP BY week"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous weeks into episodes per term-market pair, so each event is investigated once."""
    return anomalies.anomaly_episodes(_load_anomalies(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
WITH dated AS (
    SELECT *, if(z_score > 0, 'SPIKE', 'DROP') AS direction, week - CAST(dayofweek(week) AS INTEGER) AS sunday
    FROM ({ANOMALY_TABLE_SQL})
),
gaps AS (
    SELECT *, sunday - lag(sunday) OVER (PARTITION BY term, dma_name, direction ORDER BY sunday) AS gap FROM dated
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY term, dma_name, direction ORDER BY sunday) AS episode
    FROM gaps
)
SELECT term, dma_name, direction, min(sunday) AS first_week, max(sunday) AS last_week, count(DISTINCT sunday) AS weeks,
       count(*) AS anomalies, max(abs(z_score)) AS peak_distance, max(severity) AS severity
FROM numbered GROUP BY term, dma_name, direction, episode"""


def anomaly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical anomalies that appear, clear or change severity after new deliveries update term statistics."""
    return anomalies.anomaly_changes(
        panel(spark, data_dir), panel(spark, data_dir, "panel_updates")
    )


ANOMALY_CHANGES_SQL = """
WITH staged AS (
    SELECT 'before' AS stage, term, score FROM panel
    UNION ALL SELECT 'after', term, score FROM panel
    UNION ALL SELECT 'after', term, score FROM panel_updates
),
stats AS (
    SELECT stage, term, avg(score) AS mean, nullif(stddev_samp(score), 0) AS sd,
           count(*) > 52 AND avg(score) > 10 AS eligible
    FROM staged GROUP BY stage, term
),
graded AS (
    SELECT stage, term, dma_name, week, score,
           CASE WHEN eligible AND abs(score - mean) / sd > 3 THEN 'SEVERE'
                WHEN eligible AND abs(score - mean) / sd > 2 THEN 'MODERATE' ELSE 'NONE' END AS severity
    FROM panel JOIN stats USING (term) WHERE week >= DATE '2023-01-01'
)
SELECT term, dma_name, week, score, max(severity) FILTER (stage = 'before') AS severity_before,
       max(severity) FILTER (stage = 'after') AS severity_after
FROM graded GROUP BY ALL HAVING severity_before != severity_after"""


def clipped_term_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's sigma-clipped mean and standard deviation, so severe anomalies do not mask smaller ones."""
    return anomalies.clipped_term_baselines(panel(spark, data_dir))


CLIPPED_TERM_BASELINES_SQL = f"""WITH RECURSIVE {FEATURES_CTE},
passes (term, pass, score, kept_before) AS (
    SELECT term, CAST(0 AS BIGINT), score, CAST(NULL AS BIGINT)
    FROM panel JOIN stats USING (term) WHERE score IS NOT NULL
    UNION ALL
    SELECT term, pass + 1, score, kept FROM (
        SELECT *, count(*) OVER own AS kept,
               abs(score - avg(score) OVER own) / nullif(stddev_samp(score) OVER own, 0) AS distance
        FROM passes WINDOW own AS (PARTITION BY term)
    ) WHERE coalesce(distance <= 3, true) AND kept IS DISTINCT FROM kept_before
),
sizes AS (SELECT term, pass, count(*) AS n, avg(score) AS mean, stddev_samp(score) AS sd FROM passes GROUP BY ALL)
SELECT term, max(n) AS n_scores, min(n) AS n_kept, max(pass) - 1 AS rounds,
       arg_max(mean, pass) AS avg_score, arg_max(sd, pass) AS score_stddev
FROM sizes GROUP BY term"""
