"""Test that upserts into the current scores table give the same results regardless of file layout."""

import pytest

from tests.support import assert_same_rows, nth_sunday, values
from tidemark.jobs import ingest, names
from tidemark.operators import revisions
from tidemark.plans.rows import create_literal_df
from tidemark.sources import schemas
from tidemark.sources import workspace as workspaces


def scores(spark, terms, score):
    return create_literal_df(
        spark,
        [("North", term, nth_sunday(0), 1, score, nth_sunday(1)) for term in terms],
        schemas.DELIVERY,
    )


def collect_merge_results(df):
    return sorted(values(df, "term", "score", "merge_action"))


def test_upsert_handles_empty_input_null_keys_and_duplicates(spark, workspace):
    def upsert_rows(*rows):
        return ingest.upsert_delivery(
            workspace, create_literal_df(spark, rows, schemas.DELIVERY)
        )

    null_key_rows = [
        (None, "a", nth_sunday(0), 1, 1, None),
        ("North", "a", None, 1, 1, None),
    ]
    assert values(upsert_rows()) == values(upsert_rows(*null_key_rows)) == []
    upsert_rows(
        *[
            ("", "", nth_sunday(0), None, None, None),
            (" ", "", nth_sunday(0), 2, 5, None),
        ]
        * 3
    )
    merged_df = upsert_rows(("", "", nth_sunday(0), None, None, None), *null_key_rows)
    expected = [
        ("", "", nth_sunday(0), None, None, None, "UPDATED"),
        ("", " ", nth_sunday(0), 2, 5, None, "KEPT"),
    ]
    assert_same_rows(merged_df, expected)
    assert values(upsert_rows(), "merge_action") == ["KEPT"] * 2
    assert_same_rows(merged_df, expected)


def test_bucket_count_increases_as_table_grows(spark, workspace, monkeypatch):
    table = workspace.table(names.CURRENT_SCORES_TABLE)
    database = workspace.share()
    for num_buckets, terms in ((2, "ab"), (2, "bc"), (5, "cd")):
        monkeypatch.setattr(
            revisions, "tasks_for", lambda *_, num_buckets=num_buckets: num_buckets
        )
        merged_df = ingest.upsert_delivery(workspace, scores(spark, terms, num_buckets))
        assert table.buckets().count == num_buckets
    expected = [
        ("a", 2, "KEPT"),
        ("b", 2, "KEPT"),
        ("c", 5, "UPDATED"),
        ("d", 5, "INSERTED"),
    ]
    assert (
        collect_merge_results(merged_df)
        == collect_merge_results(
            spark.table(database.qualified(names.CURRENT_SCORES_TABLE))
        )
        == expected
    )


@pytest.mark.parametrize("most_changes", [1, 1024], ids=["compacted", "appended"])
def test_upsert_converts_unbucketed_table_to_bucketed(
    spark, workspace, monkeypatch, most_changes
):
    monkeypatch.setattr(workspaces, "FEWEST_CHANGES", most_changes)
    monkeypatch.setattr(workspaces, "MOST_CHANGES", most_changes)
    table = workspace.table(names.CURRENT_SCORES_TABLE)
    table.replace(scores(spark, "ab", 9).selectExpr("*", "'INSERTED' AS merge_action"))
    merged_df = ingest.upsert_delivery(workspace, scores(spark, "bc", 1))
    assert (
        collect_merge_results(merged_df)
        == [("a", 9, "KEPT"), ("b", 1, "UPDATED"), ("c", 1, "INSERTED")]
        and table.buckets()
    )


def test_failed_upsert_can_be_retried(spark, workspace):
    ingest.upsert_delivery(workspace, scores(spark, "ab", 9))
    updates_df = scores(spark, "bc", 1)
    failing_df = updates_df.repartition(2).selectExpr(
        "* EXCEPT (rank)", "IF(term = 'c', raise_error('stop'), rank) AS rank"
    )
    with pytest.raises(Exception, match="stop"):
        ingest.upsert_delivery(workspace, failing_df, "updates")
    assert not spark.catalog.listTables(pattern="tidemark_buckets*")
    merged_df = ingest.upsert_delivery(workspace, updates_df, "updates")
    assert collect_merge_results(merged_df) == [
        ("a", 9, "KEPT"),
        ("b", 1, "UPDATED"),
        ("c", 1, "INSERTED"),
    ]
