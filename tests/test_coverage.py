from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_panel_df,
    run_sql,
    nth_sunday,
)
from tidemark.operators import coverage
from tidemark.queries import monitoring


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        pytest.param(
            monitoring.approx_market_coverage,
            monitoring.EXACT_MARKET_COVERAGE_SQL,
            id="markets",
        ),
        pytest.param(
            monitoring.approx_rolling_coverage,
            monitoring.EXACT_ROLLING_COVERAGE_SQL,
            id="windows",
        ),
    ],
)
def test_estimates_match_exact_counts_within_tolerance(
    spark, request, data, query, exact_sql
):
    data_dir = request.getfixturevalue(data)
    result = query(spark, data_dir)
    key_column, _, *estimate_columns = result.columns
    approx = index_by_key(result, key_column)
    exact = index_by_key(run_sql(data_dir, exact_sql), key_column)
    assert set(approx) == set(exact)
    for key, row in exact.items():
        assert approx[key]["row_count"] == row["row_count"]
        assert all(
            abs(approx[key][column] - row[column]) <= max(0.05 * row[column], 2)
            for column in estimate_columns
        )


@pytest.mark.parametrize("terms", [1_000, 5_000, 200_000])
def test_duplicates_and_partitioning_do_not_change_estimates(spark, terms):
    columns = ["'North' AS dma_name", "string(id) AS term", "DATE '2024-01-07' AS week"]
    panel = spark.range(terms, numPartitions=1).selectExpr(*columns)
    baseline = coverage.approx_market_coverage(panel)
    with_duplicates = coverage.approx_market_coverage(panel.union(panel).repartition(5))
    assert baseline.first().unique_terms == pytest.approx(terms, rel=0.03)
    assert_same_rows(with_duplicates.drop("row_count"), baseline.drop("row_count"))


def test_rolling_window_bounds_are_inclusive(spark):
    day_offsets = {"first day": -90, "too early": -91, "last day": 0, "next window": 1}
    rows = [
        ("North", term, nth_sunday(20) + timedelta(days=offset), 1, 1)
        for term, offset in day_offsets.items()
    ]
    windows = coverage.approx_rolling_coverage(
        make_panel_df(spark, rows), nth_sunday(20), nth_sunday(21)
    )
    assert_same_rows(windows, [(nth_sunday(20), 2, 2, 2), (nth_sunday(21), 2, 2, 2)])
