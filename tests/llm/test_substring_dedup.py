import random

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
from tests.support import assert_same_rows, collect_records, values
from tidemark.llm.kernels.suffixes import SuffixSorter
from tidemark.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(spark, texts, width, **options):
    rows = collect_records(
        remove_repeated_passages(documents(spark, texts), width, **options)
    )
    actual = {
        row["doc_id"]: ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in rows
    }
    assert actual == brute_force.remove_duplicate_substrings(texts, width) and len(
        rows
    ) == len(texts)


@pytest.mark.parametrize("crowded", [10_000, 40, 1])
def test_matches_brute_force_on_duplicates_edits_and_shared_passages(spark, crowded):
    rng = random.Random(2)
    base = random_text(1, 200)
    passage = random_text(2, 60)
    texts = (
        [base] * 5
        + EDGE_CASE_TEXTS * 2
        + [
            "x" * 49,
            "x" * 50,
            random_text(3, 20_000),
            replace_words(random_text(3, 20_000), 7, 15_000),
        ]
    )
    texts += [replace_words(base, *rng.sample(range(200), 4)) for _ in range(45)]
    texts += [
        f"{random_text(seed, seed % 30)} {passage[seed % 7 :]} {random_text(-seed - 500, 9)}"
        for seed in range(100, 170)
    ]
    texts += [f"{random_text(4, 20)} and again {random_text(4, 20)}"]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, dict(enumerate(texts, start=-3)), 50, crowded=crowded
    )


@pytest.mark.parametrize("width", [1, 7, 16])
def test_matches_brute_force_on_overlapping_repeats_in_two_letter_alphabet(
    spark, width
):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        {i: "".join(rng.choices("aé", k=rng.randrange(120))) for i in range(80)},
        width,
    )


def test_matches_respect_document_boundaries_and_minimum_length(spark):
    text = "".join(random.Random(5).choices("abcdefgh", k=200))
    texts = {
        1: text[:30],
        2: text[30:60],
        3: text[:60],
        4: f"<{text[5:54]}>",
        5: f"<{text[5:55]}>",
    }
    deduped = dict(
        values(remove_repeated_passages(documents(spark, texts)), "doc_id", "kept")
    )
    assert deduped == {
        doc_id: original.encode() for doc_id, original in texts.items()
    } | {5: b">"}


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = random_text(1, 30)
    docs = with_conflicting_columns(
        documents(
            spark, [(4, text), (4, text), (4, text + "!"), (None, text), (None, None)]
        )
    )
    expected = [(4, text.encode())] * 2 + [(4, f"{text}!".encode())] + [(None, b"")] * 2
    assert_same_rows(remove_repeated_passages(docs).select("doc_id", "kept"), expected)
    assert values(remove_repeated_passages(docs.limit(0))) == []


def sorted_windows(data, depth, bases=None):
    starts = np.arange(len(data) - depth + 1)
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), bases)
    order, run_offsets = sorter.sort(
        starts, np.full(len(starts), depth), np.zeros_like(starts)
    )
    return [data[start : start + depth] for start in order], len(run_offsets) - 1


@settings(max_examples=100, deadline=None, database=None)
@given(st.text("ab\x00é", min_size=12, max_size=300), st.integers(1, 12))
def test_suffixes_are_sorted_in_byte_order(text, depth):
    data = text.encode()
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    assert sorted_windows(data, depth) == (sorted(windows), len(set(windows)))


def test_sort_retries_on_hash_collision():
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    data = "".join(random.Random(1).choices("abc", k=500)).encode()
    bases = iter([1, 1_000_003, 5])
    assert sorted_windows(data, 9, bases) == sorted_windows(data, 9)
    assert list(bases) == [5]
