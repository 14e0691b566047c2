"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    group_by_key,
    make_panel_df,
    get_query_plan,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tidemark.jobs import tables
from tidemark.operators.features import filter_trailing_days
from tidemark.plans.joins import BROADCAST_BYTES_CONF_KEY, Lookup
from tidemark.plans.layout import (
    COPIES_PER_CHUNK,
    cluster_for_write,
    repeat_rows,
    sort_with_salt,
)
from tidemark.plans.lineage import checkpoint
from tidemark.queries import (
    anomalies,
    baskets,
    forecasts,
    growth,
    models,
    monitoring,
    rankings,
)


def get_plan_operators(df, capsys):
    return re.findall(
        r"^\(\d+\) (\w+(?: parquet)?)", get_query_plan(df, capsys), re.MULTILINE
    )


def max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of the keys are 0, some are null) and a lookup missing every tenth key."""
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key", "id"
    )
    return df, df.filter("key % 10 != 9").groupBy("key").count().withColumnRenamed(
        "count", "size"
    )


@pytest.mark.parametrize("weight", ["size", None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_regular_join(
    skewed, setting, how, weight
):
    df, lookup_df = skewed
    setting(BROADCAST_BYTES_CONF_KEY, 2000)
    assert_same_rows(
        Lookup(lookup_df, ["key"], weight).join(df, how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("weight", ["size", None])
def test_lookup_broadcasts_below_threshold_and_avoids_skew_above_it(
    skewed, setting, capsys, weight
):
    df, lookup_df = skewed
    assert "Exchange" not in get_plan_operators(
        Lookup(lookup_df, ["key"]).join(df), capsys
    )
    setting(BROADCAST_BYTES_CONF_KEY, 2000)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", 32)
    joined_df = Lookup(lookup_df, ["key"], weight).join(df)
    assert "SortMergeJoin" in get_plan_operators(joined_df, capsys)
    assert max_partition_rows(joined_df) < 4000


def test_large_lookup_supports_self_join_on_computed_key(skewed, setting):
    df, _ = skewed
    setting(BROADCAST_BYTES_CONF_KEY, 2000)
    setting("spark.sql.adaptive.enabled", "false")
    df = df.selectExpr("bigint(id) AS key")
    assert (
        Lookup(df.groupBy("key").count(), ["key"], weight="count").join(df).count()
        == 30_000
    )


def test_size_estimates_do_not_compound_across_checkpoints(spark, capsys):
    df = spark.range(3, numPartitions=1)
    for _ in range(8):
        df = checkpoint(df.join(df.toDF("id"), "id"))
    df.explain("cost")
    assert (
        not re.search(r"sizeInBytes=[\d.]+E\+", capsys.readouterr().out)
        and df.count() == 3
    )


def test_sorting_and_clustering_split_hot_key_across_partitions(skewed, setting):
    df, _ = skewed
    setting("spark.sql.adaptive.enabled", "false")
    for sorted_df in (sort_with_salt(df, "key"), cluster_for_write(df, [], ["key"])):
        assert values(sorted_df, "key") == values(df.orderBy("key"), "key")
        assert (
            max(
                map(
                    len,
                    group_by_key(
                        sorted_df.selectExpr("spark_partition_id() AS task"), "task"
                    ).values(),
                )
            )
            < 6000
        )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(1).selectExpr("id", f"{40 * COPIES_PER_CHUNK}L AS copies"), "copies"
    )
    assert (
        repeated_df.count() == 40 * COPIES_PER_CHUNK
        and max_partition_rows(repeated_df) <= 12 * COPIES_PER_CHUNK
    )


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_pairs,
        rankings.market_ranking,
        models.weekly_series,
        anomalies.clipped_term_baselines,
    ],
    ids=lambda query: query.__name__,
)
def test_summaries_scan_panel_once_without_joins(spark, small_dir, capsys, query):
    operators = get_plan_operators(query(spark, small_dir), capsys)
    assert operators.count("Scan parquet") == 1 and not any(
        "Join" in name for name in operators
    )


def test_basket_query_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys
):
    plan = get_query_plan(baskets.term_history(spark, small_dir), capsys)
    assert re.search(r"PushedFilters: .*In\(term.*GreaterThanOrEqual\(week", plan)
    assert "ReadSchema: struct<term:string,week:date,score:bigint>" in plan


def test_trailing_window_prunes_feature_table_partitions(spark, workspace, capsys):
    features_df = tables.build_feature_table(
        workspace, make_panel_df(spark, make_weekly_rows("a", [11, 12, 13]) * 18)
    )
    plan = get_query_plan(filter_trailing_days(features_df, nth_sunday(2), 7), capsys)
    assert re.search(r"PartitionFilters: .*week#\d+ >= 2023-01-08", plan)


@pytest.mark.parametrize(
    "query",
    [growth.recent_mean, rankings.market_top_terms],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_is_applied_before_and_after_shuffle(
    spark, small_dir, capsys, query
):
    assert (
        get_plan_operators(query(spark, small_dir), capsys).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    ("query", "stages"),
    [
        (models.best_model, 1),
        (forecasts.forecast_outlook, 1),
        (forecasts.forecast_terms, 0),
        (forecasts.drift_forecast, 0),
        (models.decompose_series, 0),
    ],
)
def test_python_udf_runs_only_for_fitting_and_at_most_once(
    spark, small_dir, capsys, query, stages
):
    operators = get_plan_operators(query(spark, small_dir), capsys)
    assert (
        len([name for name in operators if re.search("Arrow|Pandas|Python", name)])
        == stages
    )


@pytest.mark.parametrize(
    "query",
    [
        baskets.choose_terms,
        monitoring.executive_summary,
        monitoring.approx_rolling_coverage,
        growth.term_insights,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_only_equi_joins(spark, small_dir, capsys, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(query(spark, small_dir), capsys)
    )
