"""Queries for correlations between terms and between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import correlation, similarity
from tidemark.operators.baskets import basket_pivot, pivot_column_name, filter_by_market
from tidemark.operators.features import term_stats
from tidemark.queries.baskets import BASKET_PIVOT_SQL
from tidemark.queries.standard import (
    BASKET,
    BASKET_MARKET,
    FEATURES_CTE,
    REPORT_DATE,
    load_features,
)
from tidemark.sources.inputs import read_table

PEAKS_CTE = f"""{FEATURES_CTE},
peaks AS (SELECT dma_name, term, week, max(score) AS score FROM features WHERE score IS NOT NULL GROUP BY ALL)"""

BASKET_CELLS_CTE = f"""{PEAKS_CTE},
entries AS (SELECT DISTINCT basket_id, dma_name, unnest(terms) AS term FROM baskets),
listed AS (
    SELECT basket_id, a.dma_name, a.term AS term_a, b.term AS term_b
    FROM entries a JOIN entries b USING (basket_id) WHERE a.term IS NOT NULL AND b.term IS NOT NULL
),
cells AS (
    SELECT basket_id, term_a, term_b, count(y.score) AS shared_weeks, nullif(corr(x.score, y.score), 'NaN') AS r
    FROM listed l
    LEFT JOIN peaks x ON x.dma_name = l.dma_name AND x.term = l.term_a
    LEFT JOIN peaks y ON y.dma_name = l.dma_name AND y.term = l.term_b AND y.week = x.week
    GROUP BY basket_id, term_a, term_b
)"""


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the standard basket's three terms in its market."""
    market_df = filter_by_market(
        load_features(spark, data_dir).of_terms(BASKET).rows, BASKET_MARKET
    )
    column_labels = {pivot_column_name(term): term.split()[-1] for term in BASKET}
    return correlation.basket_correlations(
        basket_pivot(market_df, BASKET), column_labels
    )


BASKET_CORRELATIONS_SQL = f"""
SELECT nullif(corr(solar_kettle, garden_robot), 'NaN') AS kettle_robot_correlation,
       nullif(corr(solar_kettle, paper_battery), 'NaN') AS kettle_battery_correlation,
       nullif(corr(garden_robot, paper_battery), 'NaN') AS robot_battery_correlation
FROM ({BASKET_PIVOT_SQL}) WHERE dma_name = 'Port Averlin QN'"""


def _load_correlation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    feature_set = load_features(spark, data_dir)
    return (
        feature_set.unscreened_rows,
        read_table(spark, data_dir, "baskets"),
        term_stats(feature_set.panel),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each basket's terms in that basket's market."""
    return correlation.correlation_matrix(*_load_correlation_inputs(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""WITH {BASKET_CELLS_CTE}
SELECT basket_id, term_a, term_b, CASE WHEN term_a = term_b THEN 1 ELSE r END AS correlation FROM cells"""


def correlated_term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms into topics using the connected components of the correlation graph across all baskets."""
    return correlation.correlated_term_groups(
        *_load_correlation_inputs(spark, data_dir)
    )


CORRELATED_TERM_GROUPS_SQL = f"""WITH RECURSIVE {BASKET_CELLS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT term_a, term_b FROM cells WHERE term_a != term_b AND shared_weeks > 20 AND r > 0.5
),
reach (term, other) AS (
    SELECT term_a, term_a FROM links UNION SELECT term, term_b FROM reach JOIN links ON term_a = other
)
SELECT term, min(other) AS group_term, count(*) AS group_size FROM reach GROUP BY term"""


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between markets, matching their scores on term and week."""
    return correlation.market_correlations(load_features(spark, data_dir).rows)


MARKET_CORRELATIONS_SQL = f"""WITH {PEAKS_CTE}
SELECT a.dma_name AS dma_a, b.dma_name AS dma_b, count(*) AS shared_points,
       nullif(corr(a.score, b.score), 'NaN') AS correlation
FROM peaks a JOIN peaks b ON a.term = b.term AND a.week = b.week AND a.dma_name < b.dma_name
GROUP BY dma_a, dma_b HAVING count(*) >= 2"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, return up to five terms with the most similar time series over the last year."""
    return similarity.related_terms(
        load_features(spark, data_dir).series(), REPORT_DATE
    )
