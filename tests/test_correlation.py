import random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    make_panel_df,
    run_sql,
    make_series_df,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tidemark.kernels.products import MAX_MATRIX_SIDE
from tidemark.operators import correlation, similarity
from tidemark.operators.baskets import basket_pivot
from tidemark.plans.components import connected_components
from tidemark.plans.rows import create_literal_df
from tidemark.queries.correlation import related_terms
from tidemark.queries.models import WEEKLY_SERIES_SQL
from tidemark.queries.standard import REPORT_DATE, load_features


def test_correlations_use_pairwise_complete_weeks(spark):
    panel = make_panel_df(
        spark,
        make_weekly_rows("x", [1, 2, 3, 9, None]),
        make_weekly_rows("y's", [5, 7, 6, None, 40]),
        make_weekly_rows("z", [4, 4, 4, 4, 8]),
    )
    pivoted_df = basket_pivot(panel, ["x", "y's", "z"])
    result = correlation.basket_correlations(
        pivoted_df, {"x": "x", "y_s": "y", "z": "z"}
    )
    assert_same_rows(result.select("x_y_correlation", "x_z_correlation"), [(0.5, None)])


def test_pivot_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="distinct column names"):
        basket_pivot(make_panel_df(spark, make_weekly_rows("a b", [1])), ["a b", "A-b"])


def test_market_correlations_when_market_count_exceeds_max_matrix_side(spark):
    terms = range(MAX_MATRIX_SIDE)
    panel = make_panel_df(
        spark,
        *[make_weekly_rows(f"term {i}", [1, 2, 4], market=f"a{i}") for i in terms],
        *[make_weekly_rows(f"term {i}", [8, 6, 2], market=f"b{i}") for i in terms],
    )
    assert_same_rows(
        correlation.market_correlations(panel),
        [(f"a{i}", f"b{i}", 3, -1.0) for i in terms],
    )


def reference_connected_components(edges):
    root = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if a != b and root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return list(root.items())


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "hub", "sparse"])
def test_connected_components_match_reference(spark, shape):
    rng, nodes = random.Random(3), list(range(300))
    shuffled = rng.sample(nodes, len(nodes))
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hub": [(150, node) for node in nodes] * 2,
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)],
    }[shape]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint")),
        reference_connected_components(edges),
    )


def assert_related_terms_match(result, profiles):
    """Check related terms against exact all-pairs correlations, requiring at least 95% recall."""
    terms = sorted(term for term, profile in profiles.items() if np.ptp(profile) > 0)
    matrix = np.corrcoef([profiles[term] for term in terms])
    exact = {
        (a, b): matrix[i, j]
        for i, a in enumerate(terms)
        for j, b in enumerate(terms)
        if a != b
    }
    true_matches = set()
    for term in terms:
        ranked = sorted(
            (-round(exact[term, other], 10), other) for other in terms if other != term
        )
        true_matches |= {
            (term, other) for distance, other in ranked[:5] if -distance > 0.7
        }

    rows = index_by_key(result, "term", "related_term")
    assert all(
        row["correlation"] == pytest.approx(exact[pair]) and exact[pair] > 0.7
        for pair, row in rows.items()
    )
    assert all(len(matches) <= 5 for matches in group_by_key(result, "term").values())
    assert len(true_matches & set(rows)) >= 0.95 * len(true_matches) > 0


@pytest.mark.parametrize("block_rows", [similarity.BLOCK_ROWS, 8])
def test_related_terms_with_clustered_duplicate_and_constant_series(spark, block_rows):
    rng = np.random.default_rng(5)
    topics = rng.normal(50, 10, (6, 52))
    profiles = {
        f"term {i}": topics[min(i % 9, 5)] + rng.normal(0, 6, 52) for i in range(180)
    }
    profiles |= {f"copy {i}": topics[0] * (1 + i % 2) for i in range(90)} | {
        "flat": np.full(52, 7.0)
    }
    series = make_series_df(spark, {**profiles, "too short": topics[0][:40]})
    assert_related_terms_match(
        similarity.related_terms(series, nth_sunday(51), block_rows=block_rows),
        profiles,
    )


def test_related_terms_on_sample_tables(spark, medium_dir):
    last_year_sql = f"SELECT * FROM ({WEEKLY_SERIES_SQL}) WHERE week BETWEEN '2024-10-06' AND '{REPORT_DATE}' ORDER BY week"
    rows_by_term = group_by_key(run_sql(medium_dir, last_year_sql), "term")
    profiles = {
        term: [row["score"] for row in rows]
        for term, rows in rows_by_term.items()
        if len(rows) == 52
    }
    assert_related_terms_match(related_terms(spark, medium_dir), profiles)
    assert_related_terms_match(
        similarity.related_terms(
            load_features(spark, medium_dir).series(), REPORT_DATE, block_rows=32
        ),
        profiles,
    )


def test_comparison_count_scales_subquadratically_on_clustered_profiles(spark):
    def evaluate_search(n_terms):
        """Return the number of cosine comparisons (including those against centroids) and the candidate recall."""
        rng = np.random.default_rng(n_terms)
        topics = np.cumsum(rng.normal(0, 1, (n_terms // 40, 52)), axis=1)
        vectors = topics[rng.integers(len(topics), size=n_terms)] + rng.normal(
            0, 1.5, (n_terms, 52)
        )
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = create_literal_df(
            spark, list(enumerate(vectors)), "shape bigint, vector array<double>"
        )
        cells = np.array(
            values(
                similarity.assign_probe_cells(
                    vectors_df, n_terms, 5, 0.7, 0.03
                ).orderBy("shape"),
                "cells",
            )
        )
        cosines = vectors[:500] @ vectors.T
        true_matches = [
            (i, j)
            for i, row in enumerate(cosines)
            for j in np.argsort(-row)[1:6]
            if row[j] > 0.7
        ]
        cell_sizes = np.bincount(cells[:, 0], minlength=cells.max() + 1)
        return cell_sizes[cells].sum() + n_terms * len(cell_sizes), np.mean(
            [cells[j, 0] in cells[i] for i, j in true_matches]
        )

    (small_comparisons, small_recall), (large_comparisons, large_recall) = (
        evaluate_search(2000),
        evaluate_search(32_000),
    )
    assert min(small_recall, large_recall) >= 0.9
    assert (
        np.log(large_comparisons / small_comparisons) / np.log(16) < 1.6
        and large_comparisons < 0.05 * 32_000**2
    )


def test_correlation_matrix_is_complete_for_large_basket(spark):
    terms = [f"term {i}" for i in range(120)]
    panel = make_panel_df(
        spark,
        *[make_weekly_rows(term, [1, 2, 3 + i % 2]) for i, term in enumerate(terms)],
    )
    baskets = create_literal_df(
        spark,
        [(1, "North", terms)],
        "basket_id bigint, dma_name string, terms array<string>",
    )
    correlations = values(correlation.correlation_matrix(panel, baskets), "correlation")
    assert len(correlations) == 120 * 120 and min(correlations) == pytest.approx(
        np.corrcoef([1, 2, 3], [1, 2, 4])[0, 1]
    )
