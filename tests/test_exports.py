"""Tests for parsing and loading CSV exports. The malformed lines are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, values
from tidemark.jobs import ingest, names
from tidemark.plans.rows import create_literal_df
from tidemark.queries.ingest import export_quality
from tidemark.sources import exports, schemas

REJECT_REASONS = {
    "": "BLANK_LINE",
    'North,"tea,2024-01-07,1,2': "BAD_QUOTING",
    'North,t"e"a,2024-01-07,1,2': "BAD_QUOTING",
    'North,"tea" ,2024-01-07,1,2': "BAD_QUOTING",
    'North,tea,2024-01-07,1,2,"': "BAD_QUOTING",
    '"': "BAD_QUOTING",
    " ": "WRONG_FIELD_COUNT",
    "North,tea,2024-01-07,1": "WRONG_FIELD_COUNT",
    "North,tea,2024-01-07,1,2,": "WRONG_FIELD_COUNT",
    'North,"",2024-01-07,1,2': "MISSING_TERM",
    "North,tea,,1,2": "BAD_WEEK",
    "North,tea,2023-02-29,1,2": "BAD_WEEK",
    "North,tea,2024-1-07,1,2": "BAD_WEEK",
    "North,tea,2024-01-07 ,1,2": "BAD_WEEK",
    "North,tea,0000-01-07,1,2": "BAD_WEEK",
    "DMA_NAME,term,week,rank,score": "BAD_WEEK",
    "North,tea,2024-01-07,+1,2": "BAD_RANK",
    "North,tea,2024-01-07,1234567890123456789,2": "BAD_RANK",
    "North,tea,2024-01-07,1,2.0": "BAD_SCORE",
    "North,tea,2024-01-07,1,٣": "BAD_SCORE",
    "North,tea,2024-01-07,1,2\n": "BAD_SCORE",
    "North,tea,2024-01-07,1,101": "SCORE_TOO_HIGH",
}


def make_export_lines_df(spark, lines, first_id=0):
    return create_literal_df(
        spark,
        [(i, "a.csv", line) for i, line in enumerate(lines, first_id)],
        schemas.EXPORT_LINES,
    )


def test_malformed_lines_are_rejected_with_expected_reason(spark):
    rejected = exports.get_rejected_lines(
        exports.parse_lines(make_export_lines_df(spark, REJECT_REASONS))
    )
    assert dict(values(rejected, "raw_line", "reason")) == REJECT_REASONS


TEXT_STRATEGY = st.text(
    st.sampled_from("a ,\"\\'\né\U0001f600"), min_size=1, max_size=8
)
RECORD_STRATEGY = st.tuples(
    st.none() | TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.dates(date(1, 1, 1)),
    st.none() | st.integers(0, 10**18 - 1),
    st.none() | st.integers(0, 100),
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(RECORD_STRATEGY, min_size=20, max_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, rows, quoting):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        values(
            exports.get_valid_rows(
                exports.parse_lines(make_export_lines_df(spark, map(to_csv_line, rows)))
            ).drop("line_id")
        )
        == rows
    )


def test_long_quoted_field_is_not_truncated(spark):
    line = 'North,"' + 'a"",' * 100_000 + '",2024-01-07,1,2'
    assert values(
        exports.get_valid_rows(
            exports.parse_lines(make_export_lines_df(spark, [line]))
        ),
        "term",
    ) == ['a",' * 100_000]


def test_load_export_is_idempotent_and_accounts_for_every_line(spark, workspace):
    valid_line = "North,tea,2024-01-07,1,2"
    first_export = make_export_lines_df(
        spark, [exports.HEADER, valid_line, valid_line, "cut,short"]
    )
    for lines in (
        first_export,
        first_export,
        make_export_lines_df(spark, [valid_line], first_id=4),
    ):
        loaded = ingest.load_export(workspace, lines)
    assert sorted(values(loaded, "line_id")) == [1, 2, 4]
    rejected = workspace.table(names.REJECTED_LINES_TABLE).read().drop("export_id")
    assert_same_rows(rejected, [("a.csv", 3, "cut,short", "WRONG_FIELD_COUNT")])


@pytest.mark.parametrize("ids", [("January", "February"), (None, None)])
def test_exports_with_same_line_ids_and_file_names_are_both_retained(
    spark, workspace, ids
):
    for export_id, month in zip(ids, (1, 2)):
        loaded = ingest.load_export(
            workspace,
            make_export_lines_df(spark, [f"North,tea,2024-0{month}-04,1,2", "cut"]),
            export_id,
        )
    assert_same_rows(
        loaded.select("line_id", "week"), [(0, date(2024, 1, 4)), (0, date(2024, 2, 4))]
    )
    assert workspace.table(names.REJECTED_LINES_TABLE).read().count() == 2


def test_export_quality_counts_every_line_except_header(spark, odd_dir):
    outcome_counts = dict(
        values(export_quality(spark, odd_dir), "outcome", "line_count")
    )
    reasons_seen_once = (
        "MISSING_TERM",
        "SCORE_TOO_HIGH",
        "BAD_RANK",
        "WRONG_FIELD_COUNT",
        "BLANK_LINE",
    )
    assert outcome_counts == {
        "GOOD": 4,
        "BAD_WEEK": 2,
        "BAD_QUOTING": 2,
        **dict.fromkeys(reasons_seen_once, 1),
    }
