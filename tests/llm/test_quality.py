import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tidemark.llm.kernels.logistic import FEATURE_BITS, HashedNgrams, calibrate, sigmoid
from tidemark.llm.kernels.words import split_words
from tidemark.llm.labelled import bounded_sample, join_labels
from tidemark.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tidemark.llm.tables import read_table

ACCEPT_ALL = QualityModel(np.zeros(1 << FEATURE_BITS), 5.0)


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab#é \n\r", k=rng.randrange(80))) for _ in range(300)
    ]
    texts += ["a b", "c a", "b c", "a b c", random_text(1, 200_000)]
    actual = values(
        score_quality(documents(spark, enumerate(texts)), ACCEPT_ALL).orderBy("doc_id")
    )
    assert [row[1:6] for row in actual] == [
        brute_force.text_statistics(text) for text in texts
    ]


def test_heuristic_rules_at_threshold_boundaries(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = {
        1: random_text(3, 49),
        2: random_text(3, 50),
        3: half_repeated,
        4: half_repeated.replace(random_text(2, 50), random_text(2, 49)),
    }
    scored_df = score_quality(documents(spark, texts), ACCEPT_ALL).orderBy("doc_id")
    rejected = (True, False, "rejected")
    accepted = (False, True, "high")
    assert values(scored_df, "base_failed", "kept", "tier") == [
        rejected,
        accepted,
        accepted,
        rejected,
    ]


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = labels.filter("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = (
        score_quality(docs, model).filter("NOT base_failed").join(held_out_df, "doc_id")
    )
    is_kept, probability, label = np.array(
        values(scored_df, "kept", "quality", "label")
    ).T
    assert (
        (label == 0).sum() >= 5
        and is_kept[label == 1].all()
        and is_kept[label == 0].mean() <= 0.1
    )
    assert np.mean((probability - label) ** 2) < 0.01


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(3)
    texts = {
        i: random_text(i, 60).upper() if i % 2 else random_text(i, 60)
        for i in range(1600)
    }
    labels = table(
        spark,
        "labels",
        [(i, int(rng.random() < (0.2 if i % 2 else 0.8)), 0) for i in range(1200)],
    )
    docs = documents(spark, texts)
    held_out_df = score_quality(
        docs.filter("doc_id >= 1200"), train_quality_model(docs, labels)
    )
    means_df = held_out_df.selectExpr(
        "avg(IF(doc_id % 2 = 0, quality, NULL))",
        "avg(IF(doc_id % 2 = 1, quality, NULL))",
    )
    assert tuple(means_df.first()) == pytest.approx((0.8, 0.2), abs=0.06)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, None, 0), (None, 0, 0)]])
def test_falls_back_to_heuristic_rules_when_a_label_class_is_missing(spark, labels):
    rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (1, "short"),
        (None, random_text(2, 60)),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = train_quality_model(docs, table(spark, "labels", labels))
    assert_same_rows(drop_low_quality(docs, model), docs.filter("length(text) > 9"))
    assert (
        score_quality(docs, model).count() == len(rows)
        and values(score_quality(docs.limit(0), model)) == []
    )


def test_sample_respects_size_limits_and_uses_majority_label(spark):
    docs = documents(spark, {i: f"{i:010}" for i in range(100)})
    labels = [(i, 1, 0) for i in range(100)] + [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    examples = join_labels(docs, table(spark, "labels", labels), "quality")
    assert examples.count() == 99 and values(examples.filter("label = 0"), "text") == [
        "0000000001"
    ]
    assert [
        len(bounded_sample(examples, *bounds))
        for bounds in ((7, 1000), (50, 205), (50, 99))
    ] == [7, 20, 0]
    assert bounded_sample(examples.repartition(5), 7, 1000) == bounded_sample(
        examples, 7, 1000
    )


def test_feature_matrix_product_is_consistent_with_transpose():
    rng = np.random.default_rng(1)
    features = HashedNgrams(
        split_words(pa.array(["", "a", random_text(1, 40), "é é b"]))
    )
    feature_weights = rng.normal(size=1 << FEATURE_BITS)
    text_weights = rng.normal(size=4)
    assert features.times(feature_weights) @ text_weights == pytest.approx(
        features.transposed_times(text_weights) @ feature_weights
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 3, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.5 * margins - 1)).astype(int)
    assert calibrate(margins, labels, np.ones(len(labels))) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    assert calibrate(-margins, labels, np.ones(len(labels)))[0] == 0
