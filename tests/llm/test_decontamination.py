import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tidemark.llm.decontamination import (
    WINDOW_BATCH_SIZE,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tidemark.llm.kernels.simhash import BitPrefixCounts, HammingIndex
from tidemark.llm.tables import read_table

BENCHMARK_ITEMS = {
    size: random_text(size, size) for size in (5, 6, 9, 14, 23, 37, 59, 90, 400)
}


def make_contaminated_text(seed, passage, before=40):
    return (
        f"{random_text(seed + 1000, before)} {passage} {random_text(seed + 2000, 40)}"
    )


def collect_leaks(spark, texts, items, **options):
    leaks_df = find_leaks(
        documents(spark, texts),
        table(spark, "benchmark", list(items.items())),
        **options,
    )
    return values(
        leaks_df.select("row_key.doc_id", "item_id", "similarity", "first_word")
    )


def count_shingles(words):
    return Counter(zip(*(words[offset:] for offset in range(5))))


def make_item_variants(words):
    """Yield synthetic variants of an item: substitutions, insertions and deletions at each position, plus excerpts."""
    excerpt_length = math.ceil(0.85 * len(words))
    for pos in range(len(words)):
        yield "changed", [*words[:pos], "changed", *words[pos + 1 :]]
        yield "added", [*words[:pos], "added", *words[pos:]]
        yield "left out", words[:pos] + words[pos + 1 :]
        yield "two changed", replace_words(
            " ".join(words), pos, (pos + len(words) // 3) % len(words)
        ).split()
    for pos in range(len(words) - excerpt_length + 1):
        yield "part", words[pos : pos + excerpt_length]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_finds_items_of_any_length_ignoring_case_and_punctuation(spark, shard_bytes):
    texts = {
        size: make_contaminated_text(size, item.upper().replace(" ", "”, \n"))
        for size, item in BENCHMARK_ITEMS.items()
    }
    texts |= {
        -1: BENCHMARK_ITEMS[14],
        -2: make_contaminated_text(
            0, BENCHMARK_ITEMS[37], before=WINDOW_BATCH_SIZE - 9
        ),
        -3: random_text(3000, 30_000),
    }
    expected = [(size, size, 1.0, 40) for size in BENCHMARK_ITEMS] + [
        (-1, 14, 1.0, 0),
        (-2, 37, 1.0, WINDOW_BATCH_SIZE - 9),
    ]
    assert_same_rows(
        collect_leaks(spark, texts, BENCHMARK_ITEMS, shard_bytes=shard_bytes), expected
    )


def test_scans_documents_once_regardless_of_benchmark_shard_count(spark):
    items = {i: f"{random_text(77, 8)} {random_text(i, 50)}" for i in range(12)}
    texts = {
        i: make_contaminated_text(i, replace_words(item, 3 * i))
        for i, item in items.items()
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts)
    benchmark = table(spark, "benchmark", list(items.items()))
    leaks_df = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, shard_bytes=1000
    )
    assert_same_rows(
        leaks_df.select("row_key.doc_id", "item_id", "similarity", "first_word"),
        collect_leaks(spark, texts, items),
    )
    assert rows_read.value == leaks_df.count() == len(texts)


def test_flags_long_excerpts_but_not_halves_or_reordered_words(spark):
    words = BENCHMARK_ITEMS[59].split()
    texts = {
        1: words[:48],
        2: words[:47],
        3: words[:30],
        4: words[30:],
        5: sorted(words),
        6: words[11:],
    }
    leaks = collect_leaks(
        spark,
        {doc_id: " ".join(passage) for doc_id, passage in texts.items()},
        BENCHMARK_ITEMS,
    )
    assert_same_rows(leaks, [(1, 59, 0.8, 0), (6, 59, 0.8, 0)])


def test_finds_leaks_despite_surrounding_or_inserted_text(spark):
    words = BENCHMARK_ITEMS[59].split()
    passages = {
        1: words[:48],
        2: words[:47],
        3: [*words[:40], random_text(1, 200), *words[40:]],
    }
    leaks = collect_leaks(
        spark,
        {
            doc_id: make_contaminated_text(doc_id, " ".join(passage))
            for doc_id, passage in passages.items()
        },
        BENCHMARK_ITEMS,
    )
    assert_same_rows(leaks, [(1, 59, 0.8, 40), (3, 59, round(51 / 55, 12), 40)])


def test_finds_all_sample_item_variants_that_meet_threshold(spark, medium_dir):
    items = dict(values(read_table(spark, medium_dir, "benchmark")))
    item_words = {
        item_id: re.findall(r"[^\W_]+", text.lower()) for item_id, text in items.items()
    }
    doc_freq = Counter(
        shingle for words in item_words.values() for shingle in count_shingles(words)
    )

    def sum_idf(shingles):
        return sum(
            math.log(1 + len(items) / doc_freq[shingle])
            for shingle in shingles.elements()
        )

    texts, expected = {}, {}
    for i, (item_id, variant) in enumerate(
        (item_id, variant)
        for item_id in items
        for _, variant in make_item_variants(item_words[item_id])
    ):
        texts[i] = make_contaminated_text(i, " ".join(variant))
        if (
            containment := sum_idf(
                count_shingles(item_words[item_id]) & count_shingles(texts[i].split())
            )
            / sum_idf(count_shingles(item_words[item_id]))
        ) >= 0.8 - 1e-12:
            expected[i, item_id] = containment
    actual = {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity, _ in collect_leaks(spark, texts, items)
    }
    assert len(texts) > len(expected) > len(texts) / 2
    assert actual.keys() == expected.keys() and actual == pytest.approx(expected)


def test_finds_item_missing_most_of_shared_preamble(spark):
    items = {i: f"{random_text(77, 20)} {random_text(i, 20)}" for i in range(100, 300)}
    texts = {
        1: make_contaminated_text(1, " ".join(items[100].split()[16:])),
        2: random_text(77, 20),
    }
    assert [row[:2] for row in collect_leaks(spark, texts, items)] == [(1, 100)]


def test_edited_item_similarity_matches_brute_force_sliding_window(spark):
    rng = random.Random(4)
    items = {
        i: f"{random_text(77, 8)} {random_text(i, rng.randint(45, 80))}"
        for i in range(30)
    }
    texts = {
        i: make_contaminated_text(
            i, replace_words(items[i % 30], *rng.sample(range(50), 1 + i % 2))
        )
        for i in range(120)
    }

    doc_freq = Counter(
        shingle for item in items.values() for shingle in count_shingles(item.split())
    )

    def sum_idf(shingles):
        return sum(
            count * math.log(1 + len(items) / doc_freq.get(shingle, 1))
            for shingle, count in shingles.items()
        )

    def compute_max_similarity(words, item_words):
        windows = (
            count_shingles(words[start : start + len(item_words)])
            for start in range(len(words) - len(item_words) + 1)
        )
        return max(
            sum_idf(window & count_shingles(item_words))
            / sum_idf(count_shingles(item_words))
            for window in windows
        )

    exact_similarities = {
        (i, i % 30): compute_max_similarity(text.split(), items[i % 30].split())
        for i, text in texts.items()
    }
    actual = {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity, _ in collect_leaks(spark, texts, items)
    }
    true_leaks = {
        pair for pair, similarity in exact_similarities.items() if similarity >= 0.8
    }
    assert set(actual) == true_leaks and len(true_leaks) > 45
    assert actual == pytest.approx({pair: exact_similarities[pair] for pair in actual})


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leak = make_contaminated_text(1, BENCHMARK_ITEMS[23])
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (1, leak), (1, leak), (None, leak)]
        )
    )
    items = [
        (8, BENCHMARK_ITEMS[23]),
        (8, BENCHMARK_ITEMS[23]),
        (7, BENCHMARK_ITEMS[23]),
        (1, None),
        (2, ""),
        (3, "two words"),
        (None, BENCHMARK_ITEMS[9]),
    ]
    benchmark = table(spark, "benchmark", items)
    flagged_df = flag_contaminated(docs, with_conflicting_columns(benchmark))
    assert_same_rows(
        flagged_df.filter("contaminated"),
        [(doc_id, True, 2, 7, 1.0) for doc_id in (1, 1, None)],
    )
    assert flagged_df.count() == docs.count()
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.filter(~docs["text"].eqNullSafe(leak))
    )
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert values(flag_contaminated(docs.limit(0), benchmark)) == []


@pytest.mark.parametrize("size", [1, 11, 127])
def test_simhash_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(size).integers(0, 2**64, 700, np.uint64)
    features[300:600] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(features) - size + 1)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert BitPrefixCounts(features).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 1500, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 13, replace=False))
        for i in range(len(fingerprints))
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)
