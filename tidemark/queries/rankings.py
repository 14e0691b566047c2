"""Queries that rank terms, markets and term-market pairs by interest score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import features as feature_ops
from tidemark.operators import rankings, regions
from tidemark.queries.standard import FEATURES_CTE, REPORT_DATE, load_features, panel


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time statistics for terms that meet the row count and mean score thresholds for analysis."""
    return feature_ops.term_stats(panel(spark, data_dir))


TERM_STATS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, frequency, term_avg AS avg_score, term_max AS max_score, term_sd AS score_stddev FROM stats"""


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty distinct terms in alphabetical order as a preview of the data."""
    return rankings.distinct_terms(load_features(spark, data_dir).terms())


DISTINCT_TERMS_SQL = (
    f"WITH {FEATURES_CTE} SELECT DISTINCT term FROM features ORDER BY term LIMIT 20"
)


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms by row count, which are used for training by default."""
    return rankings.frequent_terms(load_features(spark, data_dir).terms())


FREQUENT_TERMS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, count(*) AS row_count FROM features GROUP BY term ORDER BY row_count DESC, term LIMIT 3"""


def forecast_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by mean score among those with enough rows to forecast."""
    return rankings.forecast_candidates(load_features(spark, data_dir).terms())


FORECAST_CANDIDATES_SQL = f"""WITH {FEATURES_CTE}
SELECT term, count(*) AS data_points, avg(score) AS avg_score, min(week) AS first_week, max(week) AS last_week
FROM features GROUP BY term HAVING count(*) > 52 ORDER BY avg_score DESC NULLS LAST, term LIMIT 10"""


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's max and mean score over the last 90 days, sorted by max score descending."""
    return rankings.recent_trends(
        load_features(spark, data_dir)
        .last_days(REPORT_DATE, rankings.RECENT_DAYS)
        .terms()
    )


RECENT_TRENDS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, max(score) AS recent_score, avg(score) AS avg_score, count(*) AS data_points
FROM features WHERE week >= DATE '2025-06-30' GROUP BY term HAVING count(*) > 8
ORDER BY recent_score DESC NULLS LAST, term"""


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifty term-market pairs by mean score."""
    return rankings.top_pairs(load_features(spark, data_dir).pairs())


TOP_PAIRS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, dma_name, avg(score) AS avg_popularity, count(*) AS weeks_in_data, max(score) AS max_popularity
FROM features GROUP BY ALL ORDER BY avg_popularity DESC NULLS LAST, term, dma_name NULLS LAST LIMIT 50"""


def popular_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all term-market pairs above the popularity threshold, sorted by mean score descending."""
    return rankings.popular_pairs(load_features(spark, data_dir).pairs())


POPULAR_PAIRS_SQL = f"""WITH {FEATURES_CTE}
SELECT term, dma_name, avg(score) AS avg_score, count(*) AS week_count
FROM features GROUP BY ALL HAVING avg(score) > 20 ORDER BY avg_score DESC, term, dma_name NULLS LAST"""


def pair_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, max score and row count per term and market for the top-terms dashboard."""
    return rankings.pair_dashboard(load_features(spark, data_dir).pairs())


PAIR_DASHBOARD_SQL = f"""WITH {FEATURES_CTE}
SELECT term, dma_name, avg(score) AS avg_score, max(score) AS max_score, count(*) AS weeks_in_data
FROM features GROUP BY ALL HAVING avg(score) > 20"""


def market_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by mean score in each market."""
    return rankings.market_top_terms(load_features(spark, data_dir).pairs())


MARKET_TOP_TERMS_SQL = f"""
SELECT dma_name, row_number() OVER (PARTITION BY dma_name ORDER BY avg_score DESC, term) AS place,
       term, avg_score, max_score, weeks_in_data
FROM ({PAIR_DASHBOARD_SQL}) QUALIFY place <= 5"""


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen markets by mean score among those with enough distinct terms."""
    return rankings.market_ranking(load_features(spark, data_dir).pairs())


MARKET_RANKING_SQL = f"""WITH {FEATURES_CTE}
SELECT dma_name, count(DISTINCT term) AS unique_terms, avg(score) AS avg_popularity
FROM features GROUP BY ALL HAVING unique_terms > 50
ORDER BY avg_popularity DESC NULLS LAST, dma_name NULLS LAST LIMIT 15"""


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct term count, mean score and max score per market for the regional dashboard."""
    return rankings.market_dashboard(load_features(spark, data_dir).pairs())


MARKET_DASHBOARD_SQL = f"""WITH {FEATURES_CTE}
SELECT dma_name, count(DISTINCT term) AS unique_terms, avg(score) AS avg_score, max(score) AS max_score
FROM features GROUP BY ALL HAVING unique_terms > 5 AND avg_score > 15"""


def regional_interest_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's lift per market: its mean score divided by that of the other markets over the same weeks."""
    return regions.regional_interest_lift(load_features(spark, data_dir).rows)


REGIONAL_LIFT_SQL = f"""WITH {FEATURES_CTE},
weekly AS (
    SELECT term, dma_name, week - CAST(dayofweek(week) AS INTEGER) AS sunday, avg(score) AS score
    FROM features WHERE dma_name IS NOT NULL AND score IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT term, own.dma_name, sunday, own.score, avg(other.score) AS peers
    FROM weekly own JOIN weekly other USING (term, sunday) WHERE own.dma_name != other.dma_name GROUP BY ALL
)
SELECT term, dma_name, count(*) AS compared_weeks, avg(score) AS market_score, avg(peers) AS peer_score,
       market_score / nullif(peer_score, 0) AS lift
FROM compared GROUP BY term, dma_name"""
