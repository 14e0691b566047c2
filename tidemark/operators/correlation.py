"""Correlations between terms within a market, and between markets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.functions.statistics import pearson, pearson_from_sums
from tidemark.kernels.products import market_pair_sums
from tidemark.plans.components import connected_components
from tidemark.plans.joins import Lookup
from tidemark.plans.layout import group_by_hash, repartition_across_cores
from tidemark.plans.lineage import checkpoint

_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def basket_correlations(pivot_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return one row of pairwise correlations between ``basket_pivot`` columns, using rows where both are non-null.

    ``aliases`` maps each input column to the short name used in the output column names.
    """
    correlations = {
        f"{aliases[a]}_{aliases[b]}_correlation": pearson(f"`{a}`", f"`{b}`")
        for a, b in combinations(aliases, 2)
    }
    return pivot_df.agg(*named_columns(**correlations))


def _market_scores(features: DataFrame) -> DataFrame:
    scored = features.filter("dma_name IS NOT NULL AND score IS NOT NULL")
    return scored.selectExpr("term", "dma_name", "week", "double(score) AS score")


def _basket_term_histories(
    features: DataFrame, baskets: DataFrame, eligible: DataFrame | None
) -> DataFrame:
    """Build a map from week to maximum score for each market and term listed in a basket."""
    basket_terms = baskets.selectExpr("dma_name", "explode(terms) AS term").distinct()
    if eligible is not None:
        basket_terms = basket_terms.join(eligible.select("term", "frequency"), "term")
    term_lookup = Lookup(
        basket_terms,
        ["dma_name", "term"],
        weight=None if eligible is None else "frequency",
    )
    by_week = term_lookup.join(_market_scores(features), "left_semi").groupBy(
        "dma_name", "term", "week"
    )
    return group_by_hash(
        by_week.agg(*named_columns(peak="max(score)")), "dma_name", "term"
    ).agg(*named_columns(history="map_from_entries(collect_list(struct(week, peak)))"))


def _matrix_cells(baskets: DataFrame) -> DataFrame:
    """Explode each basket into matrix cells, repartitioning by matrix row first so large baskets do not cause skew."""
    term_lists = baskets.selectExpr(
        "basket_id", "dma_name", "array_distinct(array_compact(terms)) AS terms"
    )
    matrix_rows = repartition_across_cores(
        term_lists.selectExpr("*", "explode(terms) AS term_a"), "basket_id", "term_a"
    )
    return matrix_rows.selectExpr(
        "basket_id", "dma_name", "term_a", "explode(terms) AS term_b"
    )


def basket_pair_correlations(
    features: DataFrame,
    baskets: DataFrame,
    min_weeks: int = 2,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Correlate weekly maximum scores for each term pair (``low`` < ``high``) that shares a basket in a market.

    Pairs are deduplicated across baskets and need at least ``min_weeks`` overlapping weeks.
    If ``eligible`` (the ``term_stats`` of eligible terms) is given, ``features`` may be unfiltered: the eligibility
    filter is applied to the small set of basket terms instead, so the feature rows are joined only once.
    """
    histories = checkpoint(
        _basket_term_histories(features, baskets, eligible).filter(
            f"size(history) >= {min_weeks}"
        )
    )
    pair_histories = (
        _matrix_cells(baskets)
        .filter("term_a < term_b")
        .selectExpr("dma_name", "term_a AS low", "term_b AS high")
        .distinct()
        .join(
            histories.selectExpr("dma_name", "term AS low", "history AS lows"),
            ["dma_name", "low"],
        )
        .join(
            histories.selectExpr("dma_name", "term AS high", "history AS highs"),
            ["dma_name", "high"],
        )
    )
    correlation = pearson_from_sums(
        "count(*)", "sum(x)", "sum(y)", "sum(x * x)", "sum(y * y)", "sum(x * y)"
    )
    return (
        pair_histories.selectExpr(
            "*", "explode(array_intersect(map_keys(lows), map_keys(highs))) AS week"
        )
        .selectExpr("dma_name", "low", "high", "lows[week] AS x", "highs[week] AS y")
        .groupBy("dma_name", "low", "high")
        .agg(*named_columns(shared_weeks="count(*)", correlation=correlation))
        .filter(f"shared_weeks >= {min_weeks}")
    )


def correlation_matrix(
    features: DataFrame, baskets: DataFrame, eligible: DataFrame | None = None
) -> DataFrame:
    """Return each basket's symmetric correlation matrix for its market, one row per cell, with a unit diagonal."""
    pair_lookup = Lookup(
        basket_pair_correlations(features, baskets, eligible=eligible),
        ["dma_name", "low", "high"],
    )
    cells = _matrix_cells(baskets).selectExpr(
        "*", "least(term_a, term_b) AS low", "greatest(term_a, term_b) AS high"
    )
    return pair_lookup.join(cells, "left").selectExpr(
        "basket_id",
        "term_a",
        "term_b",
        "IF(term_a = term_b, 1D, correlation) AS correlation",
    )


def correlated_term_groups(
    features: DataFrame,
    baskets: DataFrame,
    eligible: DataFrame | None = None,
    min_correlation: float = 0.5,
    min_weeks: int = 21,
) -> DataFrame:
    """Group terms into topics: the connected components of basket pairs correlated above ``min_correlation``."""
    edges = basket_pair_correlations(features, baskets, min_weeks, eligible).filter(
        f"correlation > {min_correlation}"
    )
    members = connected_components(edges.select("low", "high")).selectExpr(
        "node AS term", "root AS group_term"
    )
    size_lookup = Lookup(
        members.groupBy("group_term").agg(*named_columns(group_size="count(*)")),
        ["group_term"],
        "group_size",
    )
    return size_lookup.join(members).select("term", "group_term", "group_size")


def market_correlations(features: DataFrame, min_points: int = 2) -> DataFrame:
    """Correlate the maximum scores of each pair of markets over their shared term-weeks.

    A self-join on term and week would multiply the row count by up to half the number of markets. Instead, each
    task converts a batch of term-weeks to a matrix and computes all sums with matrix products.
    Scores are deduplicated per market within each term-week, so duplicate records do not grow the collected array.
    """
    term_weeks = group_by_hash(_market_scores(features), "term", "week")
    term_weeks = term_weeks.agg(
        *named_columns(scores="collect_set(struct(dma_name, score))")
    )
    schema = ", ".join(
        ["dma_a string", "dma_b string", *[f"{name} double" for name in _SUMS]]
    )
    correlation = pearson_from_sums(*[f"sum({name})" for name in _SUMS])
    return (
        term_weeks.select("scores")
        .filter("size(scores) > 1")
        .mapInArrow(market_pair_sums, schema)
        .groupBy("dma_a", "dma_b")
        .agg(*named_columns(shared_points="bigint(sum(n))", correlation=correlation))
        .filter(f"shared_points >= {min_points}")
    )
