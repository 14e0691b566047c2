import random
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, group_by_key, get_query_plan, values
from tidemark.llm.mixing import MixConfig, mix, compute_copy_counts
from tidemark.plans.joins import BROADCAST_BYTES_CONF_KEY

SOURCES = {
    "Z": 30,
    "a": 900,
    "b": 200,
    "c": 300,
    "d": 5,
    "é": 250,
    "🙂": 120,
    "￿": 80,
    None: 150,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (i, "word\t" * int(rng.lognormvariate(3.5, 1)), "en", source, 0)
        for i, source in enumerate(sources)
    ]
    return table(spark, "documents", [*rows, (-1, None, None, "empty", None)])


def reference_mix_targets(sizes, weights, volume=1.5, max_copies=2):
    targets, remaining_budget = {}, volume * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: max_copies * sizes[source]
            for source in unallocated
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def test_each_source_is_within_half_a_document_of_target(docs):
    rows_by_source = group_by_key(compute_copy_counts(docs), "source")
    sorted_sources = [*sorted(source for source in rows_by_source if source), None]
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_mix_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert {np.sign(targets[source] - sizes[source]) for source in SOURCES} == {-1, 1}
    for source, rows in rows_by_source.items():
        size, rate, copies, sampled_words = np.array(
            [itemgetter("size", "rate", "copies", "taken")(row) for row in rows]
        ).T
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert rate @ size == pytest.approx(targets[source], rel=1e-4)
        assert abs(sampled_words.sum() - targets[source]) <= size.max() / 2
        assert (
            (sampled_words == copies * size).all()
            and (abs(copies - rate) < 1).all()
            and copies.max() <= 2
        )
        uncapped = (size > 0) & (rate < 2)
        assert (
            not uncapped.any()
            or np.ptp(np.log(rate[uncapped]) / size[uncapped]) < 1e-12
        )


def test_copy_counts_are_deterministic_across_partitioning_and_join_strategy(
    docs, setting
):
    baseline = values(compute_copy_counts(docs))
    setting(BROADCAST_BYTES_CONF_KEY, 200)
    assert_same_rows(compute_copy_counts(docs.repartition(11)), baseline)
    assert set(values(compute_copy_counts(docs, MixConfig(seed=1)))) != set(baseline)


def test_explicit_weights_with_uniform_rate_per_source(docs):
    config = MixConfig(
        {"a": 1, None: 3, "absent": 9}, volume=0.25, max_copies=4, length_power=0
    )
    copy_counts_df = compute_copy_counts(docs, config)
    total_words = copy_counts_df.selectExpr("sum(size)").first()[0]
    sampled_sources_df = (
        copy_counts_df.filter("rate > 0").select("source", "target", "rate").distinct()
    )
    assert_same_rows(
        sampled_sources_df.drop("rate"),
        [("a", total_words / 16), (None, 3 * total_words / 16)],
    )


@pytest.mark.parametrize("volume", [0.0, 0.001, 1.0, 1.999, 5.0])
def test_sampling_rates_converge_for_extreme_targets_and_sizes(spark, volume):
    sizes = [1] * 50 + [30] * 50 + [100_000]
    docs = table(
        spark,
        "documents",
        [(i, "w " * size, "en", "only", 0) for i, size in enumerate(sizes)],
    )
    expected_words = (
        compute_copy_counts(docs, MixConfig(volume=volume))
        .selectExpr("sum(rate * size)")
        .first()[0]
    )
    assert expected_words == pytest.approx(min(volume, 2) * sum(sizes), rel=1e-4)


def test_mix_replicates_rows_by_copy_count_without_python_udfs(spark, docs, capsys):
    edge_case_df = table(
        spark,
        "documents",
        [(None, "a b c", None, "a", None)] * 3 + [(3, " ", "en", "a", 1)],
    )
    input_df = with_conflicting_columns(docs.union(edge_case_df))
    mixed_df = mix(input_df)
    expected_counts = Counter()
    for doc_id, copies in values(compute_copy_counts(input_df), "doc_id", "copies"):
        expected_counts[doc_id] += copies
    assert mixed_df.dtypes == input_df.dtypes and set(values(mixed_df)) <= set(
        values(input_df)
    )
    assert Counter(values(mixed_df, "doc_id")) == expected_counts
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_query_plan(mixed_df, capsys)
    )


def test_empty_input_returns_no_rows(docs):
    assert (
        values(compute_copy_counts(docs.limit(0))) == values(mix(docs.limit(0))) == []
    )
