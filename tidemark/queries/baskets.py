"""Queries for looking up and comparing baskets (lists of related terms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import baskets, rankings
from tidemark.queries.standard import BASKET, BASKET_SQL, FEATURES_CTE, load_features
from tidemark.sources.inputs import read_table


def term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations for the standard basket in chronological order, as input for training and charts."""
    return baskets.term_history(
        load_features(spark, data_dir).of_terms(BASKET).rows, BASKET
    )


TERM_HISTORY_SQL = f"""WITH {FEATURES_CTE}
SELECT CAST(week AS TIMESTAMP) AS timestamp, score, term FROM features WHERE term IN {BASKET_SQL}
ORDER BY week, term, score NULLS FIRST"""


def basket_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard basket's terms into columns, with one row per week and market."""
    return baskets.basket_pivot(
        load_features(spark, data_dir).of_terms(BASKET).rows, BASKET
    )


BASKET_PIVOT_SQL = f"""WITH {FEATURES_CTE}
SELECT week, dma_name,
       max(score) FILTER (term = 'solar kettle') AS solar_kettle,
       max(score) FILTER (term = 'garden robot') AS garden_robot,
       max(score) FILTER (term = 'paper battery') AS paper_battery
FROM features WHERE term IN {BASKET_SQL} GROUP BY ALL"""


def basket_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 markets by mean score for the standard basket."""
    return rankings.basket_markets(
        load_features(spark, data_dir).of_terms(BASKET).pairs()
    )


BASKET_MARKETS_SQL = f"""WITH {FEATURES_CTE}
SELECT dma_name, avg(score) AS avg_score, count(*) AS weeks_in_data FROM features WHERE term IN {BASKET_SQL}
GROUP BY ALL HAVING avg_score > 10 AND weeks_in_data > 5 ORDER BY avg_score DESC, dma_name NULLS LAST LIMIT 10"""


def basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows per basket and term, omitting terms that have no rows."""
    return baskets.basket_counts(
        read_table(spark, data_dir, "baskets"), load_features(spark, data_dir).terms()
    )


BASKET_COUNTS_SQL = f"""WITH {FEATURES_CTE}
SELECT basket_id, term, row_count
FROM (SELECT DISTINCT basket_id, unnest(terms) AS term FROM baskets)
JOIN (SELECT term, count(*) AS row_count FROM features GROUP BY term) USING (term)"""


def choose_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each basket's available terms to model, falling back to the three most frequent terms if it has none."""
    return baskets.select_basket_terms(
        read_table(spark, data_dir, "baskets"), load_features(spark, data_dir).terms()
    )


CHOSEN_TERMS_SQL = f"""WITH present AS ({BASKET_COUNTS_SQL}), {FEATURES_CTE},
frequent AS (SELECT term FROM features GROUP BY term ORDER BY count(*) DESC, term LIMIT 3)
SELECT basket_id, term, 'PREFERRED' AS choice FROM present
UNION ALL
SELECT basket_id, unnest((SELECT list(term) FROM frequent)), 'FALLBACK'
FROM baskets WHERE basket_id NOT IN (SELECT basket_id FROM present)"""
