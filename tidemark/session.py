"""Spark session configuration and shared storage for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tidemark.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings only improve efficiency; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize.

    Use the default parallelism in local mode. On a cluster, use ``spark.sql.shuffle.partitions`` if it is larger.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if _is_local_mode(spark)
        else max(parallelism, int(spark.conf.get(PARTITIONS_SETTING)))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    If no checkpoint directory is set, fall back to a temporary directory that is deleted when the application
    exits. This fallback is only available in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        Folder(spark, configured_dir).uri()
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = Folder(spark, tempfile.gettempdir()) / f"tidemark-{uuid.uuid4().hex}"
        temp_dir.create(temporary=True)
        sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    folder = Folder(spark, get_shared_folder(spark)) / f"scratch-{uuid.uuid4().hex}"
    folder.create(temporary=True)
    return folder


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def sizes_at_most(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap the session's byte-size settings at ``limits``, restoring the original values on exit."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    original_values = {
        key: spark.conf.get(key, None)
        for key, limit in limits.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    for key in original_values:
        spark.conf.set(key, str(limits[key]))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
