"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tidemark.operators.series import pack_series, weekly_means
from tidemark.plans.rows import create_literal_df
from tidemark.sources import schemas

FIRST_SUNDAY = date(2023, 1, 1)


def nth_sunday(n):
    return FIRST_SUNDAY + timedelta(weeks=int(n))


def make_weekly_rows(term, scores, market="North", start=0):
    """Build panel rows for consecutive weeks."""
    return [
        (market, term, nth_sunday(start + i), 1, score)
        for i, score in enumerate(scores)
    ]


def make_panel_df(spark, *row_lists):
    return create_literal_df(
        spark, [row for rows in row_lists for row in rows], schemas.PANEL
    )


def make_weekly_df(spark, scores_by_term):
    """Build a DataFrame of weekly means from per-term score lists. Scores may be fractional."""
    rows = [
        (term, nth_sunday(i), None if score is None else float(score))
        for term, scores in scores_by_term.items()
        for i, score in enumerate(scores)
    ]
    return weekly_means(
        create_literal_df(spark, rows, "term string, week date, score double")
    )


def make_series_df(spark, scores_by_term):
    return pack_series(make_weekly_df(spark, scores_by_term))


def collect_records(result):
    """Collect DataFrame or Arrow table rows as dicts, converting timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    table = result.toArrow() if hasattr(result, "toArrow") else result
    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(result, *columns):
    """Collect rows in order as tuples of ``columns`` (default: all), or as scalars if one column is given."""
    rows = [
        tuple(row[column] for column in columns or row)
        for row in collect_records(result)
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(result, *keys):
    """Map each key to its row, asserting that keys are unique."""
    groups = group_by_key(result, *keys)
    assert all(len(rows) == 1 for rows in groups.values())
    return {key: rows[0] for key, rows in groups.items()}


def group_by_key(result, *keys):
    groups = defaultdict(list)
    for row in collect_records(result):
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows and their duplicate counts match, allowing for floating-point rounding error."""
    actual, expected = (
        rows if isinstance(rows, list) else values(rows) for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got}, expected {wanted}"


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def count_rows_on_disk(table):
    """Count all rows ever written to a table, across the Parquet files of every version."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.folder.path).rglob("*.parquet")
    )
