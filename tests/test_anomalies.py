import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_panel_df,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tidemark.operators import anomalies


def make_panel_with_fixed_stats(spark, scores):
    return make_panel_df(spark, make_weekly_rows("a", scores)).selectExpr(
        "*", "50D AS avg_score", "10D AS score_stddev"
    )


def test_severity_increases_above_two_and_three_standard_deviations(spark):
    anomalies_df = anomalies.detect_anomalies(
        make_panel_with_fixed_stats(spark, [70, 71, 80, 81, 19, None])
    )
    assert values(anomalies_df, "score", "severity") == [
        (71, "MODERATE"),
        (80, "MODERATE"),
        (81, "SEVERE"),
        (19, "SEVERE"),
    ]


def test_lower_threshold_detects_mild_anomalies_that_need_no_action(spark):
    anomalies_df = anomalies.detect_anomalies(
        make_panel_with_fixed_stats(spark, [65, 75]), deviations=1
    )
    assert values(anomalies_df, "severity") == ["MILD", "MODERATE"]
    assert values(anomalies.anomaly_actions(anomalies_df), "score") == [75]


def test_tied_anomalies_each_count_toward_top_n_limit(spark):
    anomalies_df = anomalies.detect_anomalies(
        make_panel_with_fixed_stats(spark, [90] * 7 + [75] * 30 + [72])
    )
    assert_same_rows(
        anomalies.severity_counts(anomalies_df),
        [("SEVERE", 7, 7), ("MODERATE", 13, 31)],
    )
    assert (
        values(anomalies.top_anomalies(anomalies_df), "score") == [90] * 7 + [75] * 13
    )


def test_episode_ends_on_normal_week_or_direction_change(spark):
    episodes = anomalies.anomaly_episodes(
        anomalies.detect_anomalies(
            make_panel_with_fixed_stats(spark, [75, 90, 50, 75, 10])
        )
    )
    assert values(
        episodes.orderBy("first_week").drop("term", "dma_name", "anomalies")
    ) == [
        ("SPIKE", nth_sunday(0), nth_sunday(1), 2, 4.0, "SEVERE"),
        ("SPIKE", nth_sunday(3), nth_sunday(3), 1, 2.5, "MODERATE"),
        ("DROP", nth_sunday(4), nth_sunday(4), 1, 4.0, "SEVERE"),
    ]


def test_anomaly_changes_include_newly_eligible_terms(spark):
    panel = make_panel_df(spark, make_weekly_rows("a", [20] * 51 + [90]))
    updates = make_panel_df(spark, make_weekly_rows("a", [20], start=52))
    assert values(anomalies.anomaly_changes(panel, updates)) == [
        ("a", "North", nth_sunday(51), 90, "NONE", "SEVERE")
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    scores = [20, 21] * 40 + [20 + 4**power for power in range(2, 12)]
    inliers, iterations = np.array(scores, float), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1

    row = index_by_key(
        anomalies.clipped_term_baselines(
            make_panel_df(spark, make_weekly_rows("a", scores + [None]))
        ),
        "term",
    )["a"]
    assert iterations == 10
    assert (row["n_scores"], row["n_kept"], row["rounds"]) == (
        len(scores),
        len(inliers),
        iterations,
    )
    assert (row["avg_score"], row["score_stddev"]) == pytest.approx(
        (inliers.mean(), inliers.std(ddof=1))
    )
