"""Deduplication of repeated and restated deliveries to the current score per term, market and week.

Precedence is by latest delivery date, then latest merge, then highest score, then highest rank. Nulls always sort
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.codes import DictionaryEncoder
from tidemark.plans.layout import INPUT_BYTES_PER_TASK, tasks_for, partial_deduplicate
from tidemark.sources.catalog import BucketSpec

KEY_COLUMNS = ("term", "dma_name", "week")
KEY_NOT_NULL = " AND ".join(f"{column} IS NOT NULL" for column in KEY_COLUMNS)
_PRECEDENCE_COLUMNS = ("refresh_date", "score", "rank")

# Co-locate a term's markets so that the term column compresses well even when a task reads only a single week.
_BUCKET_BY = ("term", "week")


def choose_buckets(
    rows: DataFrame, current_spec: BucketSpec | None = None
) -> BucketSpec:
    """Return ``current_spec`` if each bucket of ``rows`` still fits in a task, else a new spec sized for 2x growth."""
    max_buckets = int(
        rows.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    if current_spec and current_spec.count >= min(tasks_for(rows), max_buckets):
        return current_spec
    return BucketSpec(
        min(tasks_for(rows, INPUT_BYTES_PER_TASK // 2), max_buckets), _BUCKET_BY
    )


def current_scores() -> str:
    """Return the SQL template that selects each key's current row across all merges, with the latest merge's action.

    Each merge stores one row per key, so a key in the latest merge is an insert if it has no other row. All rows of a
    key are in one bucket, so no shuffle is needed.
    """
    return """
SELECT term, dma_name, week, rank, score, refresh_date,
       CASE WHEN merge_no != {latest} THEN 'KEPT' WHEN is_alone THEN 'INSERTED' ELSE 'UPDATED' END AS merge_action
FROM (SELECT *, row_number() OVER rivals AS place, lead(merge_no) OVER rivals IS NULL AS is_alone
      FROM (SELECT *, coalesce(change_no, 0) AS merge_no FROM {rows})
      WINDOW rivals AS (PARTITION BY term, dma_name, week ORDER BY refresh_date DESC, merge_no DESC))
WHERE place = 1"""


def deduplicate_delivery(delivery: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Return one row per fully non-null key, marked as inserted. Rows are deduplicated map-side before the shuffle."""
    order_by = ", ".join(f"{column} DESC" for column in _PRECEDENCE_COLUMNS)
    market_encoder = DictionaryEncoder(delivery, "dma_name")
    return market_encoder.decode(
        bucket_spec.deal(
            partial_deduplicate(
                market_encoder.encode(delivery.filter(KEY_NOT_NULL)),
                (*_BUCKET_BY, "dma_name"),
                _PRECEDENCE_COLUMNS,
            )
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(KEY_COLUMNS)} ORDER BY {order_by}) AS place",
        )
        .filter("place = 1")
        .selectExpr(
            *KEY_COLUMNS, "rank", "score", "refresh_date", "'INSERTED' AS merge_action"
        )
    )
