"""Rankings and dashboard feeds for terms, markets and term-market pairs.

``terms`` are totals per term and ``pairs`` are totals per term and ``dma_name``; see ``totals``. The
``weeks_in_data`` and ``week_count`` columns count rows rather than distinct weeks, so duplicates are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import named_columns
from tidemark.operators.totals import POOLED_MEAN, POOLED_ROWS

# Thresholds a term, pair or market must exceed to appear on the dashboards.
RECENT_DAYS, RECENT_ROWS_ABOVE = 90, 8
POPULARITY_THRESHOLD = 20
MARKET_TERMS_ABOVE, MARKET_MEAN_ABOVE = 5, 15


def descending_order(sort_key: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order of ``sort_key`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [
        F.expr(sort_key).desc_nulls_last(),
        *[F.asc_nulls_last(column) for column in tiebreakers],
    ]


def top_k(df: DataFrame, k: int, sort_key: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``sort_key``. Spark takes the top ``k`` per partition, avoiding a global sort."""
    return df.orderBy(*descending_order(sort_key, *tiebreakers)).limit(k)


def distinct_terms(terms: DataFrame, k: int = 20) -> DataFrame:
    """Return the first ``k`` terms in code point order."""
    return terms.select("term").orderBy("term").limit(k)


def frequent_terms(terms: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` terms by row count."""
    return top_k(terms.select("term", "row_count"), k, "row_count", "term")


def forecast_candidates(terms: DataFrame, min_rows: int = 52, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms by mean score among those with more than ``min_rows`` rows."""
    candidates = terms.filter(f"row_count > {min_rows}")
    columns = [
        "term",
        "row_count AS data_points",
        "avg_score",
        "first_week",
        "last_week",
    ]
    return top_k(candidates.selectExpr(*columns), k, "avg_score", "term")


def recent_trends(
    recent_terms: DataFrame, min_rows: int = RECENT_ROWS_ABOVE
) -> DataFrame:
    """Return max and mean scores of terms with more than ``min_rows`` rows in a trailing window, highest max first."""
    return (
        recent_terms.filter(f"row_count > {min_rows}")
        .selectExpr(
            "term", "max_score AS recent_score", "avg_score", "row_count AS data_points"
        )
        .orderBy(*descending_order("recent_score", "term"))
    )


def top_pairs(pairs: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` pairs by mean score."""
    columns = [
        "avg_score AS avg_popularity",
        "row_count AS weeks_in_data",
        "max_score AS max_popularity",
    ]
    return top_k(
        pairs.selectExpr("term", "dma_name", *columns),
        k,
        "avg_popularity",
        "term",
        "dma_name",
    )


def pair_dashboard(
    pairs: DataFrame, min_avg: float = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the mean score, max score and row count of each pair with a mean above ``min_avg``."""
    return pairs.filter(f"avg_score > {min_avg}").selectExpr(
        "term", "dma_name", "avg_score", "max_score", "row_count AS weeks_in_data"
    )


def popular_pairs(pairs: DataFrame, min_avg: float = POPULARITY_THRESHOLD) -> DataFrame:
    """Return all pairs with a mean score above ``min_avg``, highest mean first."""
    return (
        pair_dashboard(pairs, min_avg)
        .selectExpr("term", "dma_name", "avg_score", "weeks_in_data AS week_count")
        .orderBy(*descending_order("avg_score", "term", "dma_name"))
    )


def sustained_pairs(
    pairs: DataFrame, min_avg: float = 30, min_rows: int = 20, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pairs by mean score, requiring a mean above ``min_avg`` and more than ``min_rows`` rows."""
    candidates = pair_dashboard(pairs, min_avg).filter(f"weeks_in_data > {min_rows}")
    return top_k(candidates, k, "avg_score", "term", "dma_name")


def market_top_terms(
    pairs: DataFrame, min_avg: float = POPULARITY_THRESHOLD, k: int = 5
) -> DataFrame:
    """Return each market's top ``k`` terms by mean score. Spark applies the limit in each task before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY dma_name ORDER BY avg_score DESC, term)"
    )
    return (
        pair_dashboard(pairs, min_avg)
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {k}")
        .selectExpr(
            "dma_name",
            "bigint(place) AS place",
            "term",
            "avg_score",
            "max_score",
            "weeks_in_data",
        )
    )


def _market_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("dma_name").agg(
        *named_columns(
            unique_terms="count(*)",
            avg_score=POOLED_MEAN,
            max_score="max(max_score)",
            weeks_in_data=POOLED_ROWS,
        )
    )


def market_ranking(pairs: DataFrame, min_terms: int = 50, k: int = 15) -> DataFrame:
    """Return the top ``k`` markets by mean score among those with more than ``min_terms`` terms."""
    markets = _market_totals(pairs).selectExpr(
        "dma_name", "unique_terms", "avg_score AS avg_popularity"
    )
    return top_k(
        markets.filter(f"unique_terms > {min_terms}"), k, "avg_popularity", "dma_name"
    )


def market_dashboard(
    pairs: DataFrame,
    min_terms: int = MARKET_TERMS_ABOVE,
    min_avg: float = MARKET_MEAN_ABOVE,
) -> DataFrame:
    """Return the term count, mean and max score of each market that exceeds both ``min_terms`` and ``min_avg``."""
    return (
        _market_totals(pairs)
        .filter(f"unique_terms > {min_terms} AND avg_score > {min_avg}")
        .drop("weeks_in_data")
    )


def basket_markets(
    basket_pairs: DataFrame, min_avg: float = 10, min_rows: int = 5, k: int = 10
) -> DataFrame:
    """Return the top ``k`` markets by mean score for a basket, given the pair totals of its terms."""
    markets = _market_totals(basket_pairs).select(
        "dma_name", "avg_score", "weeks_in_data"
    )
    return top_k(
        markets.filter(f"avg_score > {min_avg} AND weeks_in_data > {min_rows}"),
        k,
        "avg_score",
        "dma_name",
    )
