import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, count_rows_on_disk, values
from tidemark.plans.rows import create_literal_df
from tidemark.session import CHECKPOINT_SETTING, default_settings, get_shared_folder
from tidemark.sources.workspace import MANIFEST, Workspace


def test_replace_accepts_dataframe_derived_from_same_table(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 0.5D AS half"))
    assert_same_rows(table.read(), [(0.0,), (0.5,), (1.0,)])
    assert snapshot_df.count() == 3


def test_failed_write_preserves_existing_rows_and_needs_no_cleanup(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) AS id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert Workspace(spark, workspace.root).table("numbers").read().count() == 5


def test_partitioned_table_preserves_column_order_even_when_empty(spark, workspace):
    df = spark.range(4).selectExpr("id % 2 AS part", "id")
    for input_df in (df, df.limit(0)):
        workspace.table("parts").replace(input_df, partition_by=["part"])
        assert workspace.table("parts").read().dtypes == df.dtypes
        assert_same_rows(workspace.table("parts").read(), input_df)


def test_append_creates_table_and_fills_missing_columns_with_null(spark, workspace):
    table = workspace.table("log")
    table.append(spark.range(1), "note string, id bigint")
    table.append(spark.sql("SELECT 7 AS id, 'x' AS note"))
    assert_same_rows(table.read(), [(None, 0), ("x", 7)])
    with pytest.raises(ValueError, match="other"):
        table.append(spark.sql("SELECT 1 AS other"))


def test_upsert_matches_null_keys_supports_deletes_and_is_idempotent(spark, workspace):
    table = workspace.table("values")
    schema = "key string, value bigint"
    table.upsert(
        create_literal_df(spark, [("a", 1), ("b", 2), (None, 3)], schema), ["key"]
    )
    for _ in range(2):
        table.upsert(
            create_literal_df(spark, [("b", -1), (None, 4), ("c", 5)], schema),
            ["key"],
            keep="value > 0",
        )
        assert_same_rows(table.read(), [("a", 1), (None, 4), ("c", 5)])


def test_upsert_writes_only_changed_rows_and_preserves_reader_snapshots(
    spark, workspace
):
    table = workspace.table("large")
    table.upsert(spark.range(100_000).selectExpr("id", "0 AS batch"), ["id"])
    snapshot_df = table.read()
    for batch in range(1, 11):
        table.upsert(
            spark.range(batch, batch + 5, 1, 1).selectExpr("id", f"{batch} AS batch"),
            ["id"],
        )
    assert count_rows_on_disk(table) == 100_000 + 10 * 5
    assert dict(values(table.read().filter("batch > 0"))) == {
        key: min(key, 10) for key in range(1, 15)
    }
    assert snapshot_df.filter("batch = 0").count() == table.read().count() == 100_000


def test_changes_are_compacted_when_they_exceed_base_table_size(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("tidemark.sources.workspace.FEWEST_CHANGES", 3)
    table = workspace.table("small")
    database = workspace.share()
    for batch in range(5):
        table.upsert(
            spark.range(batch, batch + 2, 1, 1).selectExpr("id", f"{batch} AS batch"),
            ["id"],
        )
        expected = [(key, min(key, batch)) for key in range(batch + 2)]
        assert_same_rows(table.read(), expected)
        assert_same_rows(spark.table(database.qualified("small")), expected)
    assert len(table.read().inputFiles()) == 2 and workspace.objects() == [
        ("TABLE", "small")
    ]


def test_retention_deletes_only_expired_versions_from_current_run(spark, workspace):
    workspace.table("numbers").replace(spark.range(1))
    new_workspace = Workspace(spark, workspace.root, retention=timedelta(hours=1))
    for row_count in range(5):
        new_workspace.table("numbers").replace(spark.range(row_count))
    versions = sorted(Path(new_workspace.table("numbers").folder.path).iterdir())
    assert len(versions) == 6 and new_workspace.expired() == []

    for version in versions[:4]:
        os.utime(version / MANIFEST, (0, 0))
    new_workspace.table("numbers").replace(spark.range(9))
    assert [version.exists() for version in versions] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert new_workspace.expired() == [str(versions[0])]


def test_view_reflects_table_writes_from_any_session(spark, workspace):
    workspace.table("numbers").replace(spark.range(3))
    database = workspace.share()
    reader_session = spark.newSession()
    writer_session = spark.newSession()
    table_name = database.qualified("numbers")
    view_name = database.qualified("number_count")
    database.put_view("number_count", f"SELECT count(*) AS n FROM {table_name}")
    assert values(reader_session.table(view_name), "n") == [3]

    table = Workspace(writer_session, workspace.root).table("numbers")
    table.replace(writer_session.range(5).selectExpr("id", "'wider' AS note"))
    table.append(writer_session.range(1))
    assert values(writer_session.table(view_name), "n") == [6]
    reader_session.sql(f"REFRESH TABLE {table_name}")
    assert values(reader_session.table(view_name), "n") == [6]


def test_lists_only_existing_views(spark, workspace):
    database = workspace.share()
    database.put_view("answer", "SELECT 42 AS value")
    assert Workspace(spark, workspace.root).objects() == [("VIEW", "answer")]
    spark.sql(f"DROP VIEW {database.qualified('answer')}")
    assert workspace.objects() == []


def test_table_not_owned_by_workspace_is_never_altered_or_dropped(spark, workspace):
    database = workspace.share("someone_elses")
    spark.range(2).write.saveAsTable(database.qualified("numbers"))
    with pytest.raises(ValueError, match="does not belong"):
        workspace.table("numbers").replace(spark.range(7))
    assert spark.table("someone_elses.numbers").count() == 2
    with pytest.raises(ValueError, match="already shared"):
        workspace.share("another_name")


def test_raises_on_missing_table_or_unsafe_name(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.model("absent").read()
    with pytest.raises(ValueError):
        workspace.table("../elsewhere")


def test_scratch_workspace_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in Workspace.scratch(spark).root.path


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark, setting):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    setting(configured_key, 7)
    with default_settings(spark, {configured_key: "1", unset_key: "2"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("7", "2")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "7",
        None,
    )
