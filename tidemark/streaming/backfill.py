"""Backfill utilities that replay historical deliveries through a stream in batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import date_literal
from tidemark.sources.folders import Folder
from tidemark.sources.inputs import stream_deliveries


def split_by_week_range(deliveries: DataFrame, periods: int) -> list[DataFrame]:
    """Split deliveries into week ranges so each week partition is written once. Null weeks go in the last range."""
    min_week, max_week = deliveries.selectExpr("min(week)", "max(week)").first()
    period_expr = "NULL"
    if min_week is not None:
        period_expr = f"datediff(week, {date_literal(min_week)}) * {periods}L DIV {(max_week - min_week).days + 1}"
    return [
        deliveries.filter(f"coalesce({period_expr}, {periods - 1}) = {index}")
        for index in range(periods)
    ]


def replay_batches(
    batches: Sequence[DataFrame],
    input_dir: Folder,
    start: Callable[[DataFrame], list[StreamingQuery]],
) -> None:
    """Start queries on ``input_dir``, write and fully process each batch in turn, then stop the queries."""
    input_dir.create()
    queries = start(stream_deliveries(input_dir.spark, input_dir.path))
    try:
        for batch_df in batches:
            batch_df.write.parquet(input_dir.path, "append")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
