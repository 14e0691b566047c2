"""Queries for growth rates and trends in interest by term and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import growth, replay
from tidemark.queries.standard import FEATURES_CTE, REPORT_DATE, load_features
from tidemark.sources.inputs import read_table

TRAILING_TEMPLATE = """
SELECT term, dma_name, week, score, avg(score) OVER (
    PARTITION BY term, dma_name ORDER BY week, score NULLS FIRST ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
) AS prev_avg_score
FROM {rows} WHERE week >= DATE '{min_week}'"""

GROWTH_TEMPLATE = """
SELECT term, dma_name, max(week) AS latest_week, max(score) AS latest_score, max(prev_avg_score) AS previous_avg_score,
       (latest_score - previous_avg_score) / previous_avg_score AS growth_rate,
       CASE WHEN growth_rate > 0.5 THEN 'RAPID_GROWTH' WHEN growth_rate > 0.2 THEN 'MODERATE_GROWTH'
            WHEN growth_rate > 0 THEN 'SLOW_GROWTH' ELSE 'DECLINING' END AS growth_category
FROM ({trailing}) GROUP BY term, dma_name HAVING previous_avg_score > 10 AND latest_score > 20"""


def _load_recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.recent_observations(load_features(spark, data_dir), REPORT_DATE)


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation from the last eight weeks with the mean of the preceding four for its term and market."""
    return growth.trailing_average(_load_recent_observations(spark, data_dir))


TRAILING_AVERAGE_SQL = f"WITH {FEATURES_CTE} {TRAILING_TEMPLATE.format(rows='features', min_week='2025-08-03')}"


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recent growth rate and growth category of each active term-market pair."""
    return growth.growth_rates(_load_recent_observations(spark, data_dir))


GROWTH_RATES_SQL = GROWTH_TEMPLATE.format(trailing=TRAILING_AVERAGE_SQL)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term-market pairs that grew by more than 20% within the last eight weeks, by descending growth rate."""
    return growth.trending_terms(_load_recent_observations(spark, data_dir))


TRENDING_TERMS_SQL = f"""
SELECT * FROM ({GROWTH_RATES_SQL}) WHERE growth_rate > 0.2 ORDER BY growth_rate DESC, term, dma_name NULLS LAST"""


def trend_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trending pairs for each past Sunday using point-in-time data, and flag whether the growth was sustained."""
    return replay.trend_signal_backtest(
        read_table(spark, data_dir, "panel"), REPORT_DATE
    )


PAST_SIGNALS_SQL = """
WITH sundays AS (
    SELECT CAST(unnest(range(DATE '2023-01-01', DATE '2025-09-29', INTERVAL 7 DAY)) AS DATE) AS signal_date
),
known AS (SELECT * FROM sundays JOIN panel ON coalesce(refresh_date, DATE '0001-01-01') <= signal_date),
eligible AS (SELECT signal_date, term FROM known GROUP BY ALL HAVING count(*) > 52 AND avg(score) > 10),
means AS (
    SELECT *, avg(score) OVER (
        PARTITION BY signal_date, term, dma_name ORDER BY week, score NULLS FIRST
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS prev_avg_score
    FROM known JOIN eligible USING (signal_date, term)
    WHERE week BETWEEN greatest(signal_date - 56, DATE '2023-01-01') AND signal_date
),
signals AS (
    SELECT signal_date, term, dma_name, max(prev_avg_score) AS previous_avg_score,
           (max(score) - previous_avg_score) / previous_avg_score AS growth_rate
    FROM means GROUP BY signal_date, term, dma_name
    HAVING previous_avg_score > 10 AND max(score) > 20 AND growth_rate > 0.2
)
SELECT *, (later_avg_score - previous_avg_score) / previous_avg_score > 0.2 AS held_up
FROM (
    SELECT *, lag(signal_date) OVER (PARTITION BY term, dma_name ORDER BY signal_date) + 7
                  IS DISTINCT FROM signal_date AS is_new,
           (SELECT avg(score) FROM panel p WHERE p.term = s.term AND p.dma_name IS NOT DISTINCT FROM s.dma_name
               AND p.week BETWEEN signal_date + 1 AND signal_date + 28) AS later_avg_score
    FROM signals s
)"""


def monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly scores to calendar-month means for each term and market."""
    return growth.monthly_scores(load_features(spark, data_dir).rows)


MONTHLY_SCORES_SQL = f"""WITH {FEATURES_CTE}
SELECT term, dma_name, year(week) AS year, month(week) AS month, avg(score) AS monthly_score
FROM features GROUP BY ALL"""


def growth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each term-market pair as growing, declining or stable based on its monthly means."""
    return growth.growth_correlation(monthly_scores(spark, data_dir))


GROWTH_CORRELATION_SQL = f"""
SELECT term, dma_name, count(monthly_score) AS scored_months,
       nullif(corr(monthly_score, month), 'NaN') AS growth_correlation,
       nullif(corr(monthly_score, 12 * year + month), 'NaN') AS elapsed_correlation,
       CASE WHEN round(growth_correlation, 9) > 0.3 THEN 'Growing'
            WHEN round(growth_correlation, 9) < -0.3 THEN 'Declining' ELSE 'Stable' END AS trend
FROM ({MONTHLY_SCORES_SQL}) GROUP BY term, dma_name"""


def term_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 term-market pairs by sustained interest, with an interest label, recommendation and trend."""
    return growth.term_insights(load_features(spark, data_dir))


TERM_INSIGHTS_SQL = f"""WITH {FEATURES_CTE},
leaders AS (
    SELECT term, dma_name, avg(score) AS avg_score, max(score) AS max_score, count(*) AS weeks_in_data
    FROM features GROUP BY ALL HAVING avg_score > 30 AND weeks_in_data > 20
    ORDER BY avg_score DESC, term, dma_name NULLS LAST LIMIT 10
)
SELECT l.*,
       CASE WHEN avg_score > 70 THEN 'very high' WHEN avg_score > 50 THEN 'high' ELSE 'moderate' END AS interest_label,
       CASE WHEN avg_score > 70 THEN 'Demand is strong and lasting, so invest in content for this term.'
            WHEN avg_score > 50 THEN 'Demand is dependable, so time campaigns around its seasonal peaks.'
            ELSE 'Demand is modest but even, so keep the term in long-range plans.' END AS recommendation,
       growth_correlation, trend
FROM leaders l JOIN ({GROWTH_CORRELATION_SQL}) g ON g.term = l.term AND g.dma_name IS NOT DISTINCT FROM l.dma_name"""


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of each term's 10 most recent observations."""
    return growth.recent_mean(load_features(spark, data_dir))


RECENT_MEAN_SQL = f"""WITH {FEATURES_CTE}
SELECT term, avg(score) AS recent_avg FROM (
    SELECT * FROM features
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY week DESC, score DESC NULLS LAST) <= 10
) GROUP BY term"""
