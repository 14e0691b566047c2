"""Compare each query that can be expressed in SQL against its reference SQL."""

import pytest
from tests.support import values
from tidemark.queries import (
    anomalies,
    baskets,
    correlation,
    forecasts,
    growth,
    ingest,
    logs,
    monitoring,
    rankings,
    streams,
)

ORDERED_QUERIES = {
    anomalies.top_anomalies,
    baskets.term_history,
    growth.trending_terms,
    monitoring.profile_metrics,
    rankings.distinct_terms,
    rankings.popular_pairs,
    rankings.recent_trends,
    rankings.top_pairs,
}
QUERIES_WITH_LOOKUPS = [
    anomalies.anomaly_actions,
    anomalies.anomaly_changes,
    baskets.choose_terms,
    correlation.correlated_term_groups,
    correlation.correlation_matrix,
    forecasts.latest_actuals,
    ingest.refresh_features_incremental,
    logs.latest_step_status,
    streams.stream_anomaly_alerts,
    streams.stream_weekly_report,
]


def get_query_name(query):
    return query.__name__


def test_step_durations_are_sorted_by_start_time(spark, small_dir):
    start_times = values(logs.step_durations(spark, small_dir), "start_time")
    assert start_times == sorted(start_times) and len(set(start_times)) > 1
