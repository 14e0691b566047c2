"""Idempotent streaming sinks for workspace tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.plans.layout import PARALLEL_WRITE_CONF, cluster_for_write
from tidemark.session import (
    PARTITIONS_SETTING,
    default_settings,
    get_fixed_partition_count,
)
from tidemark.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamTarget:
    """The output workspace and trigger for streaming queries.

    Queries trigger every ``interval`` (e.g. "5 minutes"). If it is unset, they process all available data and stop.
    """

    workspace: Workspace
    interval: str | None = None

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to a table using Spark's file sink, whose metadata log provides exactly-once semantics."""
        table = self.workspace.table(name)
        table.declare(df.schema, partition_by)
        writer = self._writer(name, cluster_for_write(df, partition_by))
        with default_settings(df.sparkSession, PARALLEL_WRITE_CONF):
            return writer.start(
                table.location().path, "parquet", "append", list(partition_by) or None
            )

    def on_changes(
        self, name: str, agg_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``batch_fn`` with each micro-batch's updated rows and batch ID.

        ``batch_fn`` should read the updated rows only once, and must be idempotent as batches can be replayed.
        """
        spark = agg_df.sparkSession
        with default_settings(
            spark, {PARTITIONS_SETTING: str(get_fixed_partition_count(spark))}
        ):
            return (
                self._writer(name, agg_df)
                .outputMode("update")
                .foreachBatch(batch_fn)
                .start()
            )

    def on_batches(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch and its ID. ``batch_fn`` must be idempotent."""
        return self._writer(name, df).foreachBatch(batch_fn).start()

    def upsert(
        self, name: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate with one row per key into a table. Each batch writes only changed rows."""
        table = self.workspace.table(name)
        table.declare(agg_df.schema)
        return self.on_changes(
            name, agg_df, lambda changes, batch_id: table.upsert(changes, keys)
        )

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", self.workspace.stream_checkpoint(name)
        ).trigger(**trigger)


def await_queries(queries: Sequence[StreamingQuery], poll_seconds: float = 5) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()
