import re
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_panel_df,
    collect_records,
    count_rows_on_disk,
    run_sql,
    nth_sunday,
    values,
    make_weekly_rows,
)
from tidemark.jobs import ingest, names, tables, training
from tidemark.operators import models
from tidemark.operators.feature_sets import FeatureSet, PanelFeatureSet
from tidemark.operators.features import enrich
from tidemark.operators.models import ModelConfig
from tidemark.plans.rows import create_literal_df, union_by_name
from tidemark.queries import models as model_queries
from tidemark.queries import monitoring as monitoring_queries
from tidemark.queries import rankings as ranking_queries
from tidemark.queries.standard import REPORT_DATE
from tidemark.sources import schemas

INVALID_MODEL_OPTIONS = {"min_order": 3, "max_order": 1}


def make_scores_with_spike(term, base_score, num_markets):
    """Generate ten weeks of scores per market for a term, plus one spike row."""
    rng = np.random.default_rng(base_score)
    rows = [
        make_weekly_rows(
            term, rng.integers(base_score, base_score + 9, 10).tolist(), f"market {i}"
        )
        for i in range(num_markets)
    ]
    return [row for market_rows in rows for row in market_rows] + make_weekly_rows(
        term, [100], start=4
    )


@pytest.fixture
def panel(spark):
    params_by_term = {"a": (60, 6), "b": (20, 9), "c": (30, 8), "d": (40, 7)}
    return make_panel_df(
        spark,
        *[
            make_scores_with_spike(term, *params)
            for term, params in params_by_term.items()
        ],
    )


@pytest.fixture
def features(panel):
    return PanelFeatureSet(panel)


@pytest.fixture
def source(panel, tmp_path):
    panel.write.parquet(str(tmp_path / "panel"))
    return str(tmp_path / "panel")


@pytest.fixture
def first_fit_fails(monkeypatch):
    original_fit_series = models.fit_series

    def fail_once(*args):
        monkeypatch.setattr(models, "fit_series", original_fit_series)
        raise RuntimeError("out of luck")

    monkeypatch.setattr(models, "fit_series", fail_once)


def get_run_statuses(run):
    return values(run.entries(), "status")


def test_feature_table_is_partitioned_by_week_and_sorted_by_term_and_market(
    workspace, source, panel
):
    for _ in range(2):
        stored_df = tables.build_feature_table(workspace, source)
    assert_same_rows(stored_df, enrich(panel))
    files = sorted(
        Path(workspace.table(names.FEATURES_TABLE).location().path).glob("*/*.parquet")
    )
    assert {file.parent.name for file in files} == {
        f"week={nth_sunday(i)}" for i in range(10)
    }
    sort_keys = [
        (file.parent, *key)
        for file in files
        for key in values(pq.ParquetFile(file).read(), "term", "dma_name")
    ]
    assert sort_keys == sorted(sort_keys)


def test_catalog_source_casts_types_and_rejects_missing_columns(workspace, panel):
    panel.selectExpr(
        "int(score) AS score", "string(week) AS week", "* EXCEPT (score, week)"
    ).createTempView("loose")
    assert_same_rows(
        tables.build_feature_table(workspace, "table:loose"), enrich(panel)
    )
    panel.drop("score").createTempView("unscored")
    with pytest.raises(AnalysisException, match="score"):
        tables.build_feature_table(workspace, "table:unscored")


def test_build_does_not_overwrite_existing_anomaly_table(workspace, features):
    assert values(
        tables.build_anomaly_table(workspace, features.of_terms(["a"])), "term"
    ) == ["a"]
    assert values(tables.build_anomaly_table(workspace, features), "term") == ["a"]
    assert tables.rebuild_anomaly_table(workspace, features).count() == 4


def test_weekly_report_overwrites_previous_report(workspace, features):
    report_df = tables.write_weekly_report(workspace, features, nth_sunday(9))
    assert "4 terms in 9 markets" in report_df.first().generated_insight
    assert values(tables.write_weekly_report(workspace, features, nth_sunday(60))) == [
        (nth_sunday(60), "WEEKLY", 0, 0, None, None)
    ]


def test_model_health_metrics_are_skipped_until_model_exists(workspace, features):
    initial_metrics = values(
        tables.write_health_metrics(workspace, features, nth_sunday(9))
    )
    assert tables.write_model_health_metrics(workspace, features, nth_sunday(9)) is None
    assert_same_rows(workspace.table(names.METRICS_TABLE).read(), initial_metrics)

    aics = values(training.retrain_models(workspace, features), "aic")
    metrics = index_by_key(
        tables.write_model_health_metrics(workspace, features, nth_sunday(9)),
        "metric_name",
    )
    assert len(metrics) == 5 and metrics["MODEL_AIC"]["status"] == "OPTIMAL"
    assert metrics["MODEL_AIC"]["metric_value"] == pytest.approx(np.mean(aics))


@pytest.mark.parametrize(
    ("basket", "chosen"), [(["a", "o'clock"], "a"), (["o'clock"], "bcd"), ([], "bcd")]
)
def test_basket_model_falls_back_to_most_frequent_terms(
    workspace, features, basket, chosen
):
    assert sorted(
        values(training.train_basket_model(workspace, features, basket), "term")
    ) == list(chosen)


def test_basket_model_falls_back_to_single_series_on_failure(
    workspace, features, first_fit_fails
):
    evaluation_df = training.train_basket_model(workspace, features, ["d", "a"])
    assert values(evaluation_df, "term", "n_obs", "error") == [(None, 10, None)]
    assert values(workspace.model(names.SIMPLE_MODEL).read(), "row_count") == [71]


def test_production_model_is_trained_once(workspace, features):
    assert training.ensure_production_model(workspace, features, ["a"]) == "CREATED"
    assert (
        training.ensure_production_model(workspace, features.of_terms(["a"]), ["a"])
        == "REUSED"
    )
    assert sorted(
        values(workspace.model(names.PRODUCTION_MODEL).read(), "term")
    ) == list("bcd")
    assert workspace.model(names.PRODUCTION_MODEL).location().path.endswith("v00000001")


def test_production_model_falls_back_to_short_horizon_basket_model_on_failure(
    workspace, features, first_fit_fails
):
    training.ensure_production_model(workspace, features, ["a"])
    assert values(
        workspace.model(names.PRODUCTION_MODEL).read(), "term", "horizon"
    ) == [("a", 8)]


def test_tuning_skips_failing_config_and_forecasts_twelve_weeks(workspace, features):
    configs = [
        ModelConfig("broken", **INVALID_MODEL_OPTIONS),
        ModelConfig("short", horizon=2),
        ModelConfig("bad", order=(0, 2, 0)),
    ]
    result_df = training.tune_and_forecast(workspace, features, configs)
    assert sorted(values(result_df, "term", "model_name")) == [
        (term, "short") for term in "acd" for _ in range(12)
    ]
    assert result_df.first().avg_aic == pytest.approx(
        np.mean(values(workspace.model("short").read(), "aic"))
    )
    assert workspace.objects() == [("MODEL", "bad"), ("MODEL", "short")]


def test_tuning_falls_back_to_default_when_all_configs_fail(workspace, features):
    result_df = training.tune_and_forecast(
        workspace, features, [ModelConfig("broken", **INVALID_MODEL_OPTIONS)]
    )
    assert values(result_df, "model_name") == [names.SIMPLE_MODEL] * 36


def test_failed_retraining_stays_started_and_next_run_completes_only_its_own_entry(
    spark, workspace, features
):
    log_table = workspace.table(names.RETRAIN_LOG_TABLE)
    future_dated_entry = (
        names.RETRAINING,
        datetime(2999, 1, 1, tzinfo=UTC),
        None,
        "STARTED",
        None,
    )
    log_table.append(
        create_literal_df(spark, [future_dated_entry], schemas.RETRAIN_LOG)
    )
    with pytest.raises(ValueError):
        training.retrain_models(
            workspace,
            features,
            replace(training.SIMPLE_CONFIG, **INVALID_MODEL_OPTIONS),
        )
    training.retrain_models(workspace, features)
    entries = collect_records(log_table.read().orderBy("start_time"))
    assert [row["status"] for row in entries] == ["STARTED", "STARTED", "COMPLETED"]
    assert [row["end_time"] is None for row in entries] == [True, True, False]


def test_only_changed_terms_are_refitted(spark, workspace, panel, features):
    training.train_model(
        workspace, features.series(), replace(training.PRODUCTION_CONFIG, horizon=99)
    )
    delivery_df = make_panel_df(
        spark,
        make_weekly_rows("a", [70], start=10),
        make_weekly_rows("b", [0]) * 200,
        make_scores_with_spike("e", 50, 6),
    )
    updated_features = PanelFeatureSet(union_by_name([panel, delivery_df]))
    actions = dict(
        values(
            training.retrain_changed_terms(workspace, updated_features),
            "term",
            "action",
        )
    )
    assert actions == {
        "a": "REFIT",
        "b": "DROPPED",
        "c": "KEPT",
        "d": "KEPT",
        "e": "NEW",
    }

    stored_model = workspace.model(names.PRODUCTION_MODEL).read()
    assert dict(values(stored_model, "term", "horizon")) == {
        "a": 12,
        "c": 99,
        "d": 99,
        "e": 12,
    }
    assert_same_rows(
        models.evaluate_model(stored_model),
        models.evaluate_model(models.fit_series(updated_features.series())),
    )


def test_restated_scores_trigger_refit_without_new_rows(workspace, panel, features):
    training.train_model(workspace, features.series(), training.PRODUCTION_CONFIG)
    restated_features = PanelFeatureSet(
        panel.selectExpr(
            "* EXCEPT (score)", "IF(term = 'c', score - 1, score) AS score"
        )
    )
    assert values(
        training.retrain_changed_terms(workspace, restated_features).filter(
            "action != 'KEPT'"
        ),
        "term",
    ) == ["c"]


def test_incremental_feature_updates_match_full_rebuild(
    spark, workspace, source, panel
):
    deliveries = {
        "first": make_panel_df(
            spark,
            make_weekly_rows("b", [0]) * 200,
            make_weekly_rows("new", [40, 50] * 5) * 3,
            make_weekly_rows("a", [5]),
        ),
        "second": make_panel_df(
            spark,
            make_weekly_rows("b", [100]) * 50,
            make_weekly_rows("new", [45], start=-9) * 30,
        ),
        "third": make_panel_df(
            spark,
            make_weekly_rows("c", [None, 99], start=10),
            make_weekly_rows(None, [1]),
        ),
    }
    tables.build_feature_table(workspace, source)
    ingested_dfs = [panel]
    for delivery_id, delivery_df in deliveries.items():
        ingested_dfs.append(delivery_df)
        assert_same_rows(
            ingest.add_delivery_to_features(
                workspace, source, delivery_id, delivery_df
            ),
            enrich(union_by_name(ingested_dfs)),
        )
    replayed_df = ingest.add_delivery_to_features(
        workspace, source, "first", deliveries["first"]
    )
    assert_same_rows(replayed_df, enrich(union_by_name(ingested_dfs)))


def test_delivery_already_in_source_is_not_double_counted(
    spark, workspace, tmp_path, panel
):
    source = str(tmp_path / "the panel")
    history_df = union_by_name(
        [panel, make_panel_df(spark, make_weekly_rows("entering", [40] * 10) * 3)]
    )
    delivery_df = make_panel_df(
        spark,
        make_weekly_rows("a", [5]) * 61,
        make_weekly_rows("entering", [60]) * 30,
        make_weekly_rows("few", [50]) * 30,
    )
    history_df.write.parquet(source)
    tables.build_feature_table(workspace, source)
    delivery_df.write.parquet(source, "append")
    updated_df = ingest.add_delivery_to_features(
        workspace, source, "first", delivery_df
    )
    assert_same_rows(updated_df, enrich(union_by_name([history_df, delivery_df])))
    assert {"entering", "few"} & set(values(updated_df, "term")) == {"entering"}


def test_backfill_from_overwritten_source_raises(spark, workspace, tmp_path):
    source = str(tmp_path / "panel")
    batch_df = make_panel_df(spark, make_weekly_rows("entering", [40] * 30))
    batch_df.write.parquet(source)
    tables.build_feature_table(workspace, source)
    union_by_name([batch_df, batch_df]).write.parquet(source, "overwrite")
    with pytest.raises(ValueError, match="rewritten"):
        ingest.add_delivery_to_features(workspace, source, "first", batch_df)


def test_delivery_can_be_retried_after_partial_failure(
    spark, workspace, source, panel, monkeypatch
):
    delivery_df = make_panel_df(spark, make_weekly_rows("a", [5, 6]))
    tables.build_feature_table(workspace, source)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "store_features", lambda *args: 1 / 0)
        ingest.add_delivery_to_features(workspace, source, "first", delivery_df)
    updated_df = ingest.add_delivery_to_features(
        workspace, source, "first", delivery_df
    )
    assert_same_rows(updated_df, enrich(union_by_name([panel, delivery_df])))


def test_upsert_is_idempotent_for_scores_and_quarantined_rows(spark, workspace):
    earlier_date = date(2024, 1, 1)
    later_date = date(2024, 2, 1)

    def make_delivery_df(*rows):
        return create_literal_df(
            spark,
            [("North", term, nth_sunday(0), 1, *rest) for term, *rest in rows],
            schemas.DELIVERY,
        )

    ingest.upsert_delivery(
        workspace,
        make_delivery_df(
            ("tie", 9, earlier_date),
            ("stale", 9, later_date),
            ("blanked", 9, earlier_date),
        ),
    )
    updates_df = make_delivery_df(
        ("tie", 1, earlier_date),
        ("stale", 1, None),
        ("blanked", None, later_date),
        *[(None, 1, later_date)] * 2,
    )
    for _ in range(2):
        merged_df = ingest.upsert_delivery(workspace, updates_df)
        assert dict(values(merged_df, "term", "score")) == {
            "tie": 1,
            "stale": 9,
            "blanked": None,
        }
        assert values(
            workspace.table(names.NULL_KEY_SCORES_TABLE).read(), "copies"
        ) == [2]


def test_null_key_rows_are_counted_per_delivery(spark, workspace):
    for delivery_id, copies in (("first", 3), ("second", 1), ("second", 1)):
        delivery_df = create_literal_df(
            spark,
            [("North", None, nth_sunday(0), 1, 5, None)] * copies,
            schemas.DELIVERY,
        )
        ingest.upsert_delivery(workspace, delivery_df, delivery_id)
    quarantined_df = workspace.table(names.NULL_KEY_SCORES_TABLE).read()
    assert dict(values(quarantined_df, "delivery_id", "copies")) == {
        "first": 3,
        "second": 1,
    }


def test_upsert_writes_only_delivery_rows(spark, workspace, panel):
    history_df = panel.selectExpr("*", "week AS refresh_date")
    initial_count = ingest.upsert_delivery(workspace, history_df).count()
    merged_df = ingest.upsert_delivery(
        workspace, history_df.filter("term = 'a' AND dma_name = 'market 0'")
    )
    assert (
        count_rows_on_disk(workspace.table(names.CURRENT_SCORES_TABLE))
        == initial_count + 10
    )
    assert dict(values(merged_df.groupBy("merge_action").count())) == {
        "UPDATED": 10,
        "KEPT": initial_count - 10,
    }


def test_completing_run_appends_one_row_and_preserves_concurrent_entry(
    spark, workspace, monkeypatch
):
    log_table = workspace.table(names.RETRAIN_LOG_TABLE)
    now = datetime(2025, 1, 1, tzinfo=UTC)
    original_closing_record = training.closing_record

    def start_run(procedure):
        log_table.append(
            create_literal_df(
                spark, [(procedure, now, None, "STARTED", None)], schemas.RETRAIN_LOG
            )
        )

    def close_with_concurrent_start(*args):
        start_run("theirs")
        return original_closing_record(*args)

    start_run("ours")
    monkeypatch.setattr(training, "closing_record", close_with_concurrent_start)
    log_df = training.complete_latest_run(workspace, "ours", now, "done")
    assert dict(values(log_df, "procedure_name", "status")) == {
        "ours": "COMPLETED",
        "theirs": "STARTED",
    }
    assert count_rows_on_disk(log_table) == 3


def test_train_grid_raises_underlying_error_when_all_configs_fail(workspace, features):
    with pytest.raises(ValueError, match="no order lies between"):
        training.train_grid(
            workspace,
            features.series(),
            [ModelConfig("broken", **INVALID_MODEL_OPTIONS)],
        )


def test_training_on_term_subset_matches_fits_from_full_training(spark, odd_dir):
    fits = index_by_key(model_queries.fit_term_models(spark, odd_dir), "term")
    frequent_terms = dict(values(run_sql(odd_dir, ranking_queries.FREQUENT_TERMS_SQL)))
    fit_stats = {
        term: (fits[term]["n_obs"], fits[term]["aic"]) for term in frequent_terms
    }

    basket_fits = index_by_key(model_queries.train_basket_model(spark, odd_dir), "term")
    assert basket_fits == {term: fits[term] for term in model_queries.BASKET}
    actions = {1: "CREATED", 2: "REUSED"}
    expected_calls = [
        (call_number, term, action, 12, *fit_stats[term])
        for call_number, action in actions.items()
        for term in frequent_terms
    ]
    assert_same_rows(
        model_queries.ensure_production_model(spark, odd_dir), expected_calls
    )
    expected_retrained = [
        (term, row_count, *fit_stats[term], "COMPLETED", 141)
        for term, row_count in frequent_terms.items()
    ]
    assert_same_rows(model_queries.retrain_models(spark, odd_dir), expected_retrained)
    health_metrics = dict(
        values(
            monitoring_queries.model_health_metrics(spark, odd_dir),
            "metric_name",
            "metric_value",
        )
    )
    assert health_metrics["MODEL_AIC"] == pytest.approx(
        np.mean([aic for _, aic in fit_stats.values()])
    )

    changes = index_by_key(model_queries.retrain_changed_terms(spark, odd_dir), "term")
    assert all(changes[term]["aic_before"] == fit["aic"] for term, fit in fits.items())
    expected = {
        "one row short": "NEW",
        "barely eligible": "DROPPED",
        "constant": "REFIT",
        "ended early": "KEPT",
    }
    assert {term: changes[term]["action"] for term in expected} == expected


def test_job_results_match_for_stored_and_computed_features(
    workspace, source, features
):
    stored_features = FeatureSet(tables.build_feature_table(workspace, source))
    for job in (
        tables.write_health_metrics,
        tables.write_profile_metrics,
        tables.write_weekly_report,
    ):
        assert values(job(workspace, stored_features, nth_sunday(9))) == values(
            job(workspace, features, nth_sunday(9))
        )
