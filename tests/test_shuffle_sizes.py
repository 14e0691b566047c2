"""Tests for the shuffle size of jobs that process the full panel, and for the helpers that reduce it."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_panel_df,
    get_query_plan,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tests.test_plans import max_partition_rows
from tidemark.jobs import ingest, names, tables
from tidemark.kernels import batches
from tidemark.operators import replay
from tidemark.operators.feature_sets import FeatureSet
from tidemark.operators.features import enrich
from tidemark.operators.series import pack_series, weekly_means
from tidemark.plans import codes
from tidemark.plans.joins import BROADCAST_BYTES_CONF_KEY, DEFAULT_BROADCAST_BYTES
from tidemark.plans.layout import rebalance_by_key, tasks_for, partial_deduplicate
from tidemark.plans.lineage import checkpoint
from tidemark.plans.rows import create_literal_df, union_by_name
from tidemark.session import get_fixed_partition_count, sizes_at_most
from tidemark.sources import schemas
from tidemark.sources.workspace import Workspace

TERMS, MARKETS, WEEKS = 100, 20, 40
ROWS = TERMS * MARKETS * WEEKS


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write synthetic scores for every term, market and week, unordered within each week, and return the path."""
    path = str(tmp_path_factory.mktemp("scores") / "panel")
    week_expr = f"date_add(DATE '{nth_sunday(0)}', int(id DIV {TERMS * MARKETS}) * 7)"
    spark.range(0, ROWS, 1, 1).selectExpr(
        f"left(md5(string(id % {MARKETS})), 14) AS dma_name",
        f"left(sha1(string(id DIV {MARKETS} % {TERMS})), 18) AS term",
        f"{week_expr} AS week",
        "pmod(xxhash64(id, 1), 25) AS rank",
        "pmod(xxhash64(id, 2), 20) + IF(id % 97 = 0, 80, 50) AS score",
        f"date_add({week_expr}, pmod(hash(id), 7)) AS refresh_date",
        "xxhash64(id) AS place",
    ).sortWithinPartitions("week", "place").drop("place").write.parquet(path)
    return path


@pytest.fixture
def panel(spark, source):
    return spark.read.parquet(source)


@pytest.fixture
def long_named(panel):
    """Return the panel with market names of over 500 characters."""
    hash_exprs = ", ".join(f"sha2(concat(dma_name, {i}), 512)" for i in range(4))
    return panel.selectExpr(f"concat({hash_exprs}) AS dma_name", "* EXCEPT (dma_name)")


@pytest.fixture
def shuffled_per_row(spark):
    """Return a function that runs an action and measures the shuffle bytes written per panel row."""
    # Environment variables can override spark.local.dir, so get the actual directories from the block manager.
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure(action):
        existing_files, file_sizes = list_shuffle_files(), {}
        # Spark may clean up shuffle files before the action finishes, so poll them while it runs.
        with ThreadPoolExecutor(1) as pool:
            future, done = pool.submit(action), False
            while not done:
                done = bool(wait([future], timeout=0.2).done)
                file_sizes |= {
                    file: get_file_size(file)
                    for file in list_shuffle_files()
                    - existing_files
                    - file_sizes.keys()
                }
        future.result()
        assert file_sizes
        return sum(file_sizes.values()) / ROWS

    return measure


@pytest.fixture
def small_chunks(setting, monkeypatch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1)


def test_upsert_and_read_stay_within_shuffle_limit(workspace, panel, shuffled_per_row):
    def upsert_and_read():
        ingest.upsert_delivery(workspace, panel, "history")
        merged_df = ingest.upsert_delivery(
            workspace, panel.filter(f"week = DATE '{nth_sunday(3)}'"), "updates"
        )
        assert Counter(values(merged_df, "merge_action")) == {
            "UPDATED": ROWS // WEEKS,
            "KEPT": ROWS - ROWS // WEEKS,
        }

    assert shuffled_per_row(upsert_and_read) < 55


def test_upserted_scores_are_shuffled_once_and_read_without_shuffle(
    spark, workspace, panel, shuffled_per_row, capsys
):
    database = workspace.share()
    assert (
        shuffled_per_row(lambda: ingest.upsert_delivery(workspace, panel, "history"))
        < 22
    )
    merged_df = ingest.upsert_delivery(
        workspace, panel.filter(f"week = DATE '{nth_sunday(3)}'"), "updates"
    )
    shared_df = spark.newSession().table(database.qualified(names.CURRENT_SCORES_TABLE))
    assert "Exchange" not in get_query_plan(merged_df, capsys) + get_query_plan(
        shared_df, capsys
    )
    assert merged_df.count() == shared_df.count() == ROWS
    assert not spark.catalog.listTables(pattern="tidemark_buckets*")


def test_long_market_names_do_not_increase_upsert_shuffle_size(
    workspace, long_named, shuffled_per_row
):
    assert (
        shuffled_per_row(
            lambda: ingest.upsert_delivery(workspace, long_named, "history")
        )
        < 22
    )
    assert long_named.exceptAll(
        workspace.table(names.CURRENT_SCORES_TABLE).read().select(long_named.columns)
    ).isEmpty()


def test_partial_deduplicate_returns_max_and_count_per_chunk_with_nulls_lowest(
    spark, small_chunks
):
    rows = [
        ("a", None),
        ("a", -5),
        (None, 1),
        ("a", 2),
        (None, None),
        (None, None),
        ("", 3),
    ]
    df = create_literal_df(spark, rows, "term string, score bigint").coalesce(1)
    expected = [(None, 1, 1), ("a", -5, 2), (None, None, 2), ("a", 2, 1), ("", 3, 1)]
    assert values(partial_deduplicate(df, ["term"], ["score"])) == expected


def test_task_count_uses_file_sizes_and_ignores_join_estimates(spark, panel, source):
    total_bytes = sum(file.stat().st_size for file in Path(source).glob("*.parquet"))
    assert tasks_for(panel.select("score"), 100) == total_bytes // 100 + 1
    joined_df = checkpoint(
        panel.join(
            panel.select("term", "dma_name", "week"), ["term", "dma_name", "week"]
        )
    )
    assert tasks_for(joined_df, 100) == get_fixed_partition_count(spark)


def test_size_settings_are_capped_and_restored(spark, setting):
    max_partition_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    limits = dict.fromkeys(
        [
            max_partition_key,
            open_cost_key,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ],
        2048,
    )
    setting(max_partition_key, "1g")
    setting(open_cost_key, "1k")
    with sizes_at_most(spark, limits):
        assert [spark.conf.get(key) for key in limits] == ["2048", "1k", "2048"]
    assert [spark.conf.get(key, None) for key in limits] == ["1g", "1k", None]


def test_backtest_stays_within_shuffle_limit(panel, shuffled_per_row):
    assert (
        shuffled_per_row(
            lambda: values(replay.trend_signal_backtest(panel, nth_sunday(WEEKS)))
        )
        < 60
    )


def test_backtest_shuffles_scores_once(panel, shuffled_per_row):
    assert (
        shuffled_per_row(
            lambda: values(replay.trend_signal_backtest(panel, nth_sunday(WEEKS)))
        )
        < 20
    )


def test_follow_up_includes_late_and_duplicate_scores_but_ignores_nulls(
    spark, small_chunks
):
    def make_row(week, score, refresh_date=None):
        return (None, "a", week, 1, score, refresh_date)

    window_rows = [make_row(nth_sunday(0), 20)] * 53 + [
        make_row(nth_sunday(1), 60),
        make_row(nth_sunday(1), 99, nth_sunday(30)),
    ]
    follow_up_rows = [make_row(nth_sunday(2), 90, nth_sunday(30))] * 7 + [
        make_row(nth_sunday(3), None),
        make_row(nth_sunday(5), 10),
    ]
    ignored_rows = [
        make_row(nth_sunday(5) + timedelta(days=1), 99),
        make_row(None, 99),
        (None,) * 6,
    ]
    signals_df = replay.trend_signal_backtest(
        create_literal_df(
            spark, window_rows + follow_up_rows + ignored_rows, schemas.DELIVERY
        ),
        nth_sunday(1),
    )
    assert values(signals_df) == [
        (nth_sunday(1), "a", None, 20.0, 2.0, True, 80.0, True)
    ]


def test_backtest_preaggregates_hot_key_by_week_and_drops_redundant_duplicates(spark):
    hot_key_rows = [
        ("North", "a", nth_sunday(5), 1, score, nth_sunday(week))
        for score in range(10)
        for week in (5, 6, 30)
    ] * 5
    df = create_literal_df(spark, hot_key_rows, schemas.DELIVERY).selectExpr(
        "*", "refresh_date AS known_from"
    )
    observations_df = replay._point_in_time_observations(df, f"DATE '{nth_sunday(30)}'")
    assert Counter(values(observations_df, "signal_date")) == {
        nth_sunday(week): 1 if week < 5 else 10 for week in range(1, 14)
    }


def test_signal_is_new_again_after_term_regains_eligibility(spark):
    growth_rows = [("North", "a", nth_sunday(0), 1, 20, None)] * 53 + [
        ("North", "a", nth_sunday(1), 1, 60, None)
    ]
    null_week_rows = [("South", "a", None, 1, 0, nth_sunday(2))] * 100 + [
        ("South", "a", None, 1, 100, nth_sunday(3))
    ] * 10
    signals_df = replay.trend_signal_backtest(
        create_literal_df(spark, growth_rows + null_week_rows, schemas.DELIVERY),
        nth_sunday(4),
    )
    actual = values(
        signals_df.orderBy("signal_date"), "signal_date", "is_new", "held_up"
    )
    assert actual == [
        (nth_sunday(1), True, None),
        (nth_sunday(3), True, None),
        (nth_sunday(4), False, None),
    ]


def test_duplicates_with_different_refresh_dates_share_trailing_window(
    spark, small_chunks
):
    history_rows = [(None, "a", nth_sunday(0), 1, 20, None)] * 53
    late_rows = [
        (None, "a", nth_sunday(1), 1, 60, nth_sunday(week)) for week in (1, 2, 2, 3, 3)
    ]
    signals_df = replay.trend_signal_backtest(
        create_literal_df(spark, history_rows + late_rows, schemas.DELIVERY),
        nth_sunday(4),
    )
    actual = values(
        signals_df.orderBy("signal_date"), "signal_date", "previous_avg_score", "is_new"
    )
    assert actual == [(nth_sunday(1), 20.0, True), (nth_sunday(2), 40.0, False)]


def test_feature_table_build_stays_within_shuffle_limit(
    workspace, source, shuffled_per_row
):
    assert shuffled_per_row(lambda: tables.build_feature_table(workspace, source)) < 10
    assert workspace.table(names.FEATURES_TABLE).read().count() == ROWS


def test_rebalance_preserves_rows_and_colocates_keys(spark, small_chunks):
    df = spark.range(0, 200, 1, 4).selectExpr(
        "nullif(id % 5, 0) AS key", "string(nullif(id % 7, 0)) AS name"
    )
    rebalanced_df = rebalance_by_key(df, "key", ["name"])
    assert_same_rows(rebalanced_df, df)
    assert (
        rebalanced_df.selectExpr("key", "spark_partition_id()").distinct().count() == 5
    )


def test_rebalance_splits_skewed_partition_of_identical_rows(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    df = spark.range(0, 1_600_000, 1, 8).selectExpr("0 AS key", "'same' AS name")
    assert max_partition_rows(rebalance_by_key(df, "key", ["name"])) <= 400_000


def test_replacing_shared_features_from_another_session_stays_within_shuffle_limit(
    spark, workspace, source, shuffled_per_row
):
    database = workspace.share()
    other_session = spark.newSession()
    deliveries_df = union_by_name([other_session.read.parquet(source)] * 2)
    original_conf = other_session.conf.getAll
    assert (
        shuffled_per_row(
            lambda: tables.build_feature_table(
                Workspace(other_session, workspace.root), deliveries_df
            )
        )
        < 20
    )
    assert (
        spark.table(database.qualified(names.FEATURES_TABLE)).count() == 2 * ROWS
        and other_session.conf.getAll == original_conf
    )


def test_dictionary_encoder_raises_on_unseen_market(spark):
    encoder = codes.DictionaryEncoder(
        make_panel_df(spark, make_weekly_rows("a", [1], "North")), "dma_name"
    )
    with pytest.raises(Exception, match="dma_name got a new value"):
        values(
            encoder.encode(make_panel_df(spark, make_weekly_rows("a", [1], "South")))
        )


def test_incremental_feature_update_stays_within_shuffle_limit(
    workspace, source, panel, shuffled_per_row
):
    tables.build_feature_table(workspace, source)
    delivery_df = panel.filter(f"week = DATE '{nth_sunday(3)}'")
    assert (
        shuffled_per_row(
            lambda: ingest.add_delivery_to_features(
                workspace, source, "first", delivery_df
            )
        )
        < 10
    )
    assert workspace.table(names.FEATURES_TABLE).read().count() == ROWS + ROWS // WEEKS


def test_profile_metrics_do_not_shuffle_term_market_pairs(
    workspace, source, shuffled_per_row
):
    features = FeatureSet(tables.build_feature_table(workspace, source))
    assert (
        shuffled_per_row(
            lambda: tables.write_profile_metrics(workspace, features, nth_sunday(WEEKS))
        )
        < 1.5
    )
    metrics = dict(
        values(
            workspace.table(names.METRICS_TABLE).read(), "metric_name", "metric_value"
        )
    )
    assert metrics == {
        "TOTAL_RECORDS": ROWS,
        "UNIQUE_TERMS": TERMS,
        "UNIQUE_DMAS": MARKETS,
        "MISSING_VALUES": 0,
    }


def test_feature_files_do_not_dictionary_encode_terms_or_term_statistics(
    workspace, source
):
    tables.build_feature_table(workspace, source)
    file = next(
        Path(workspace.table(names.FEATURES_TABLE).location().path).glob(
            "week=*/*.parquet"
        )
    )
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert "dma_name" in dictionary_columns and not dictionary_columns & {
        "term",
        "avg_score",
        "score_stddev",
    }


def test_series_from_feature_table_require_one_shuffle(spark, workspace, source):
    series_df = FeatureSet(tables.build_feature_table(workspace, source)).series()
    assert (
        spark.sql("EXPLAIN SELECT * FROM {series}", series=series_df)
        .first()
        .plan.count("Exchange")
        == 1
    )
    assert values(series_df, "row_count", "n_obs") == [(MARKETS * WEEKS, WEEKS)] * TERMS


def test_weekly_sums_merge_across_chunks_and_ignore_null_scores(spark, small_chunks):
    scores = [
        make_weekly_rows("a", [10, None, None, 40]),
        make_weekly_rows("unscored", [None] * 2),
        make_weekly_rows("a", [None, 0, None, 7]),
    ]
    sunday_df = make_panel_df(spark, *scores * 2)
    df = union_by_name(
        [
            sunday_df,
            sunday_df.selectExpr(
                "dma_name", "term", "week + 1 AS week", "rank", "score + 1 AS score"
            ),
        ]
    )
    assert sorted(FeatureSet(df).series().collect()) == sorted(
        pack_series(weekly_means(df)).collect()
    )


def test_incremental_update_does_not_shuffle_existing_features(
    workspace, source, panel, shuffled_per_row
):
    tables.build_feature_table(workspace, source)
    delivery_df = panel.filter(f"week = DATE '{nth_sunday(3)}'")
    assert (
        shuffled_per_row(
            lambda: ingest.add_delivery_to_features(
                workspace, source, "first", delivery_df
            )
        )
        < 1
    )


@pytest.mark.parametrize(
    ("budget", "per_merge"), [(DEFAULT_BROADCAST_BYTES, 2), (0, 4)]
)
def test_incremental_updates_keep_files_sorted_and_full_shuffle_compacts_them(
    spark, workspace, tmp_path, setting, monkeypatch, budget, per_merge
):
    setting(BROADCAST_BYTES_CONF_KEY, budget)
    monkeypatch.setattr(ingest, "DELIVERIES_PER_MERGE", per_merge)
    source = str(tmp_path / "panel")
    delivery_df = make_panel_df(
        spark, make_weekly_rows("b", [90], "East"), make_weekly_rows("a", [5, 6, 7])
    )
    history_df = make_panel_df(
        spark,
        make_weekly_rows("b", [20, 30]) * 30,
        make_weekly_rows("a", [40, 50]) * 30,
    )
    history_df.write.parquet(source)
    tables.build_feature_table(workspace, source)
    for delivery_name in ("first", "second"):
        updated_df = ingest.add_delivery_to_features(
            workspace, source, delivery_name, delivery_df
        )
        files = list(
            Path(workspace.table(names.FEATURES_TABLE).location().path).glob(
                "week=*/*.parquet"
            )
        )
        keys_per_file = [
            values(pq.ParquetFile(file).read(), "term", "dma_name") for file in files
        ]
        assert keys_per_file == [sorted(keys) for keys in keys_per_file]
    assert len(files) == 3
    assert_same_rows(
        updated_df, enrich(union_by_name([history_df, delivery_df, delivery_df]))
    )
