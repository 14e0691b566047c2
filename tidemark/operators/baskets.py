"""Baskets: lists of related terms that are looked up, compared and modelled together."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import named_columns
from tidemark.operators.rankings import frequent_terms
from tidemark.plans.joins import Lookup
from tidemark.plans.layout import sort_with_salt
from tidemark.plans.lineage import checkpoint


def filter_by_terms(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Filter to the given terms. Safe to apply before ``enrich``, since a term's statistics use only its own rows."""
    return df.filter(F.col("term").isin(list(terms)))


def filter_by_market(df: DataFrame, market: str) -> DataFrame:
    """Filter to a single market."""
    return df.filter(F.col("dma_name") == market)


def term_history(features: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return every observation of the given terms, sorted by timestamp."""
    return sort_with_salt(
        filter_by_terms(features, terms).select("timestamp", "score", "term"),
        "timestamp",
        "term",
        "score",
    )


def pivot_column_name(term: str) -> str:
    """Return the column name that ``basket_pivot`` uses for a term."""
    return re.sub(r"\W", "_", term)


def basket_pivot(features: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Pivot to one row per week and market, with one column per term holding its maximum score."""
    if len(
        {pivot_column_name(term).lower() for term in terms} - {"week", "dma_name"}
    ) < len(terms):
        raise ValueError(f"the terms {list(terms)} do not give distinct column names")
    max_scores = [
        F.max(F.when(F.col("term") == term, F.col("score"))).alias(
            pivot_column_name(term)
        )
        for term in terms
    ]
    return filter_by_terms(features, terms).groupBy("week", "dma_name").agg(*max_scores)


def basket_counts(baskets: DataFrame, term_totals: DataFrame) -> DataFrame:
    """Return each basket's terms that appear in ``term_totals``, with their row counts."""
    basket_terms = baskets.selectExpr(
        "basket_id", "explode(array_distinct(terms)) AS term"
    )
    return (
        Lookup(term_totals.select("term", "row_count"), ["term"])
        .join(basket_terms)
        .select("basket_id", "term", "row_count")
    )


def select_basket_terms(
    baskets: DataFrame, term_totals: DataFrame, n_fallback_terms: int = 3
) -> DataFrame:
    """Select the terms to model per basket: its own in ``term_totals``, falling back to the most frequent overall."""
    term_totals = checkpoint(term_totals.select("term", "row_count"))
    preferred_terms = basket_counts(baskets, term_totals).selectExpr(
        "basket_id", "term", "'PREFERRED' AS choice"
    )
    most_frequent = (
        frequent_terms(term_totals, n_fallback_terms)
        .agg(F.collect_list("term"))
        .scalar()
    )
    unmatched_baskets = baskets.join(
        preferred_terms.select("basket_id").distinct(), "basket_id", "left_anti"
    )
    return preferred_terms.unionByName(
        unmatched_baskets.select("basket_id", most_frequent.alias("terms")).select(
            "basket_id", *named_columns(term="explode(terms)", choice="'FALLBACK'")
        )
    )
