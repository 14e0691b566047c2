import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tidemark.llm.jaccard_join import MIN_SHINGLE_COST, JaccardJoin
from tidemark.llm.kernels.set_join import PrefixIndex
from tidemark.plans.joins import BROADCAST_BYTES_CONF_KEY


def make_duplicate_corpus():
    """Build a corpus of exact, near-threshold and chained duplicates, shared boilerplate and edge-case texts."""
    rng = random.Random(1)
    base_text = random_text(1, 150)
    boilerplate = random_text(2, 30)
    chain_words = random_text(3, 400).split()
    texts = [base_text] * 8 + [
        base_text.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(4, 30_000),
        replace_words(random_text(4, 30_000), 9),
    ]
    texts += [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(1, 5)), word=f"w{i}"
        )
        for i in range(60)
    ]
    texts += [replace_words(random_text(5, 40), 20, word=f"w{i}") for i in range(3)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        f"{boilerplate} {random_text(seed, seed % 20)}" for seed in range(100, 140)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("percent", "size", "cell_shingles"),
    [(80, 5, 1 << 18), (80, 5, 4000), (50, 2, 20_000)],
)
def test_components_and_links_match_brute_force(spark, percent, size, cell_shingles):
    texts = make_duplicate_corpus()
    join = JaccardJoin(
        documents(spark, texts), percent, size, cell_shingles=cell_shingles
    )
    components = values(join.components())
    link_counts = dict(values(join.link_counts()))
    assert_same_rows(
        [(*row[:3], link_counts[row[0]]) for row in components],
        brute_force.jaccard_components(texts, percent, size),
    )

    class_by_doc = {row[0]: row[3] for row in components}
    class_links = values(join.class_links())
    class_similarities = {
        (low, high): similarity for low, high, similarity in class_links
    }
    doc_similarities = {
        pair: class_similarities.get(tuple(sorted(map(class_by_doc.get, pair))))
        for pair in combinations(sorted(texts), 2)
    }
    assert len(class_similarities) == len(class_links)
    assert {pair: s for pair, s in doc_similarities.items() if s} == pytest.approx(
        brute_force.jaccard_pairs(texts, percent, size)
    )


def test_connects_large_near_duplicate_cluster_with_one_tile_per_cell(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_text = random_text(1, 400)
    tile_counts = []
    make_tiles = JaccardJoin._tiles

    def count_tiles(join, cells, pairs):
        tile_counts.append(pairs.distinct().count())
        return make_tiles(join, cells, pairs)

    monkeypatch.setattr(JaccardJoin, "_tiles", count_tiles)
    texts = {
        i: replace_words(base_text, *rng.sample(range(400), 3), word=f"w{i}")
        for i in range(800)
    }
    components_df = JaccardJoin(
        documents(spark, texts), cell_shingles=20 * MIN_SHINGLE_COST
    ).components()
    assert (
        set(values(components_df, "component_id")) == {0}
        and sum(tile_counts) < 2 * 800 / 20
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_prefix(seed, n_shingles):
        return " ".join(random_text(seed, 104).split()[: n_shingles + 4])

    texts = {
        1: make_prefix(1, 100),
        2: make_prefix(1, 80),
        3: make_prefix(2, 100),
        4: make_prefix(2, 79),
    }
    components_df = JaccardJoin(documents(spark, texts)).components()
    assert dict(values(components_df, "doc_id", "component_id")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_handles_duplicate_rows_duplicate_and_null_ids_and_extra_columns(
    spark, setting
):
    setting(BROADCAST_BYTES_CONF_KEY, 200)
    a, b, c = (random_text(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, replace_words(a, 59)),
        (7, b),
        (None, c),
        (None, c),
        (9, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    join = JaccardJoin(docs)
    expected = [(None, 5), (7, 5), (7, 7)] + [(5, 5), (None, None), (9, 9)] * 2
    assert_same_rows(join.components().select("doc_id", "component_id"), expected)
    assert_same_rows(
        join.link_counts(),
        [(None, 2), (7, 2), (7, 0)] + [(5, 2), (None, 0), (9, 0)] * 2,
    )
    deduplicated_df = join.survivors()
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, a), (7, b), (None, c), (9, None)]
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, {}))
    assert (
        values(join.components())
        == values(join.class_links())
        == values(join.survivors())
        == []
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_prefix_index_filters_have_no_false_negatives(token_sets, percent):
    sizes = np.array([len(token_set) for token_set in token_sets])
    tokens = np.concatenate([sorted(token_set) for token_set in token_sets])
    index = PrefixIndex(sizes, tokens, sizes, np.arange(len(token_sets)), percent)
    for probe, probe_set in enumerate(token_sets):
        overlaps = {
            i: len(probe_set & candidate)
            for i, candidate in enumerate(token_sets[:probe])
        }
        expected = {
            i: overlap
            for i, overlap in overlaps.items()
            if 100 * overlap >= percent * len(probe_set | token_sets[i])
        }
        assert dict(zip(*index.matches(probe))) == expected
