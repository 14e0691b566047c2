"""Utilities for distributing rows evenly across partitions and output files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData

from tidemark.functions.columns import named_columns
from tidemark.kernels import batches
from tidemark.session import get_fixed_partition_count

# Partitioned writes have per-file overhead as well as a per-byte cost, so even small tables should use every core.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# A score takes about 5 bytes in Parquet but over 100 in memory, so Spark's default partition size would cause spills.
MIB = 1024 * 1024
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 * MIB,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 6 * MIB,
}
INPUT_BYTES_PER_TASK = 6 * MIB

# High enough that few keys hash to the same partition; adaptive query execution (AQE) coalesces the small ones.
PACKED_BATCH_PARTITIONS = 1000
LARGE_PACKED_BATCH_ROWS = 100_000

COPIES_PER_CHUNK = 10_000

# Salt used as the last sort key to split tied rows by source partition ID, which is stable across task retries.
_SOURCE_PARTITION_EXPR = "spark_partition_id() AS origin"


def sort_with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Apply a salted ``orderBy`` so that large groups of tied rows are not all sorted by a single task."""
    return (
        df.selectExpr("*", _SOURCE_PARTITION_EXPR)
        .orderBy(*columns, "origin")
        .drop("origin")
    )


def cluster_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    pre_partitioned: bool = False,
) -> DataFrame:
    """Distribute rows for writing, producing few files per partition and splitting skewed partitions across tasks.

    With ``cluster_by``, each file is sorted by those columns so that filters on them can skip most row groups.
    Partitioned tables use a rebalance, which avoids the extra pass a range shuffle needs to sample its input.
    Set ``pre_partitioned`` to skip the rebalance when the rows are already distributed by the partition columns.
    """
    if not partition_by:
        return sort_with_salt(df, *cluster_by) if cluster_by else df
    balanced_df = df if pre_partitioned else df.hint("rebalance", *partition_by)
    return (
        balanced_df.sortWithinPartitions(*partition_by, *cluster_by)
        if cluster_by
        else balanced_df
    )


def rebalance_by_key(df: DataFrame, key: str, sort_by: Sequence[str]) -> DataFrame:
    """Rebalance by a low-cardinality ``key``, shuffling rows as compressed columnar batches sorted by ``sort_by``.

    Spark splits skewed keys by byte size, so run this with ``SMALL_PARTITION_CONF``. Large batches of identical rows
    compress to very few bytes, so they are salted with their source partition ID instead.
    """
    schema = (
        df.select(key)
        .schema.toNullable()
        .add("row_count", "long")
        .add("parcel", "binary")
    )
    needs_salt = f"row_count > greatest(length(parcel), {LARGE_PACKED_BATCH_ROWS})"
    return (
        df.mapInArrow(partial(batches.pack, key=key, sort_by=sort_by), schema)
        .selectExpr("*", f"IF({needs_salt}, spark_partition_id(), -1) AS origin")
        .hint("rebalance", PACKED_BATCH_PARTITIONS, key, "origin")
        .mapInArrow(batches.unpack, df.schema.toNullable())
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores; AQE would otherwise coalesce it into a few tasks."""
    return df.repartition(get_fixed_partition_count(df.sparkSession), *keys)


def tasks_for(df: DataFrame, bytes_per_task: int = INPUT_BYTES_PER_TASK) -> int:
    """Estimate the partition count needed for each task to cover ``bytes_per_task`` of the source tables of ``df``.

    Sources of unknown size are ignored, as are checkpoints and caches, whose size estimates may be far too high.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    tables = [
        source
        for source in sources
        if source.nodeName() not in ("LogicalRDD", "InMemoryRelation")
    ]
    known_bytes = sum(
        size
        for table in tables
        if (size := int(str(table.stats().sizeInBytes()))) < 2**63 - 1
    )
    return max(
        get_fixed_partition_count(df.sparkSession), known_bytes // bytes_per_task + 1
    )


def partial_deduplicate(
    df: DataFrame, keys: Sequence[str], highest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate map-side by ``keys``, keeping the greatest row by ``highest`` in each chunk of a partition.

    ``copies`` counts the input rows that each output row represents. A key appears once per chunk, so the caller
    must do the final deduplication. This reduces shuffle volume but, unlike Spark's partial aggregation, never
    spills and lets the caller choose the shuffle key. The sorted output also compresses well.
    """
    projected_df = df.select(*keys, *highest)
    schema = projected_df.schema.toNullable().add("copies", "long")
    return projected_df.mapInArrow(
        partial(batches.thin, keys=keys, highest=highest), schema
    )


def partial_aggregate(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and ``value_sum`` by ``keys`` within each chunk of a partition.

    As with ``partial_deduplicate``, the caller chooses the shuffle key and merges the partial results.
    """
    schema = (
        df.select(*keys)
        .schema.toNullable()
        .add("row_count", "long")
        .add("value_count", "long")
    )
    projected_df = df.selectExpr(*keys, f"double({value_col}) AS value")
    return projected_df.mapInArrow(
        partial(batches.tally, keys=keys), schema.add("value_sum", "double")
    )


def group_by_hash(df: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality ``keys`` to aggregate structs or arrays. Adds a ``key_hash`` column to the result.

    Spark uses sort-based aggregation for these types and compares an eight-byte key prefix first. A leading hash
    resolves nearly every comparison on that prefix, whereas a leading term would require full string comparisons.
    """
    return df.groupBy(*named_columns(key_hash=f"xxhash64({', '.join(keys)})"), *keys)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks."""
    columns = [column for column in df.columns if column != count_col]
    chunks_df = df.selectExpr(
        "*",
        f"explode(sequence(0L, {count_col} - 1, {COPIES_PER_CHUNK}L)) AS copies_before",
    )
    return (
        repartition_across_cores(chunks_df, *columns, "copies_before")
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count_col} - copies_before, {COPIES_PER_CHUNK}L)))",
        )
        .select(*columns)
    )
