from datetime import date, datetime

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
from tidemark.functions.dates import midnight_utc, utc_date, week_start
from tidemark.functions.statistics import stddev_from_sums
from tidemark.jobs.training import collect_terms
from tidemark.operators import anomalies, features, rankings
from tidemark.operators.feature_sets import (
    FeatureSet,
    PanelFeatureSet,
    SummarisedFeatureSet,
)
from tidemark.plans.rows import create_literal_df
from tidemark.queries import standard


def test_eligibility_requires_over_52_rows_and_mean_above_10(spark):
    panel = make_panel_df(
        spark,
        make_weekly_rows("52 rows", [50] * 52),
        make_weekly_rows("53 rows", [50] * 53),
        make_weekly_rows("mean of 10", [10] * 53),
        make_weekly_rows("one score", [50] + [None] * 52),
        make_weekly_rows("no score", [None] * 53),
        make_weekly_rows(None, [50] * 53),
    )
    assert_same_rows(
        features.term_stats(panel),
        [("53 rows", 53, 50.0, 50, 0.0), ("one score", 53, 50.0, 50, None)],
    )
    assert anomalies.detect_anomalies(features.enrich(panel)).isEmpty()
    assert (
        features.term_stats(
            panel, features.EligibilityRule(min_rows=0, min_avg=0)
        ).count()
        == 4
    )


def test_interest_level_lower_bounds_are_exclusive(spark):
    levels_df = features.interest_level(
        make_panel_df(
            spark, make_weekly_rows("a", [20, 21, 40, 41, 60, 61, 80, 81, None])
        )
    )
    expected = [
        "VERY_LOW",
        "LOW",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "VERY_HIGH",
        "VERY_LOW",
    ]
    assert values(levels_df, "interest_level") == expected


def test_term_stats_include_weeks_before_min_week(spark):
    enriched_df = features.enrich(
        make_panel_df(spark, make_weekly_rows("a", [20] * 63 + [84])),
        min_week=nth_sunday(63),
    )
    assert values(
        enriched_df, "avg_score", "score_stddev", "is_statistical_outlier"
    ) == [(21.0, 8.0, True)]
    assert values(anomalies.detect_anomalies(enriched_df), "z_score", "severity") == [
        (7.875, "SEVERE")
    ]


def test_stddev_is_numerically_stable_for_large_count_and_low_variance(spark):
    count = 10**12
    sums_df = create_literal_df(
        spark,
        [(count, 50.0 * count + 1, 2500.0 * count + 101)],
        "n bigint, s double, q double",
    )
    assert values(
        sums_df.selectExpr(f"{stddev_from_sums('n', 's', 'q')} AS sd"), "sd"
    ) == [pytest.approx(1e-6, rel=1e-9)]


def test_merged_partial_sums_match_full_dataset_stats(spark):
    scores = np.random.default_rng(1).integers(0, 101, 200).tolist()
    partial_sums = [
        features.term_sums(make_panel_df(spark, make_weekly_rows("a", batch)))
        for batch in (scores[:30], scores[30:])
    ]
    stats = index_by_key(
        features.eligible_terms(features.merge_term_sums(*partial_sums)), "term"
    )["a"]
    assert (stats["avg_score"], stats["score_stddev"]) == pytest.approx(
        (np.mean(scores), np.std(scores, ddof=1))
    )


@pytest.mark.parametrize(
    "summary", [FeatureSet.terms, FeatureSet.pairs, FeatureSet.weeks]
)
def test_panel_aggregates_match_feature_row_aggregates(spark, odd_dir, summary):
    from_panel = PanelFeatureSet(standard.panel(spark, odd_dir))
    from_rows = FeatureSet(from_panel.rows)
    assert_same_rows(summary(from_panel), summary(from_rows))
    filtered_sets = [
        feature_set.of_terms(standard.BASKET).last_days(standard.REPORT_DATE, 90)
        for feature_set in (from_panel, from_rows)
    ]
    assert_same_rows(*map(summary, filtered_sets))


def test_single_scan_summaries_match_separate_scans(spark, odd_dir):
    panel = standard.panel(spark, odd_dir)
    single_scan = SummarisedFeatureSet(panel)
    separate_scans = PanelFeatureSet(panel)
    assert_same_rows(single_scan.pairs(), separate_scans.pairs())
    assert_same_rows(single_scan.weeks(), separate_scans.weeks())
    assert_same_rows(single_scan.rows, separate_scans.rows)


def test_term_selection_keeps_all_rows_of_selected_terms(spark):
    panel = make_panel_df(
        spark,
        make_weekly_rows("b", [1] * 3),
        make_weekly_rows("c", [1] * 3),
        make_weekly_rows("a", [1]),
        make_weekly_rows("d", [1] * 4),
    )
    feature_set = FeatureSet(panel)
    for select_terms, expected_terms in (
        (rankings.frequent_terms, "bbbdddd"),
        (rankings.distinct_terms, "abbb"),
    ):
        assert sorted(
            values(
                feature_set.of_terms(
                    collect_terms(select_terms(feature_set.terms(), 2))
                ).rows,
                "term",
            )
        ) == list(expected_terms)


def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark):
    filtered_df = features.filter_trailing_days(
        make_panel_df(spark, make_weekly_rows("a", [0, 1, 2, 3])),
        as_of=nth_sunday(2),
        days=7,
    )
    assert values(filtered_df, "score") == [1, 2, 3]


def test_date_functions_use_utc_before_and_after_epoch(spark):
    dates_df = create_literal_df(
        spark, [(date(2025, 3, 15),), (date(1969, 12, 27),)], "day date"
    )
    result_df = dates_df.selectExpr(
        f"{week_start('day')} AS sunday",
        f"{midnight_utc('day')} AS start",
        f"{utc_date(midnight_utc('day'))} AS day",
    )
    assert values(result_df) == [
        (date(2025, 3, 9), datetime(2025, 3, 15), date(2025, 3, 15)),
        (date(1969, 12, 21), datetime(1969, 12, 27), date(1969, 12, 27)),
    ]
