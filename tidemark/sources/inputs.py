"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.columns import cast, named_columns
from tidemark.plans.joins import Lookup
from tidemark.plans.rows import create_literal_df
from tidemark.sources import schemas
from tidemark.sources.folders import Folder

CATALOG_PREFIX = "table:"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table in ``data_dir``, which may be a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path`` with an explicit schema."""
    return spark.read.schema(schema).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return read_parquet(
        spark, table_path(data_dir, table_name), schemas.INPUT_TABLES[table_name]
    )


def scan_panel(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read the five panel columns and cast them to their declared types.

    ``source`` is a Parquet path, ``table:NAME`` or a DataFrame. A missing column raises an error, so an incorrect
    path cannot silently produce an all-null panel.
    """
    if isinstance(source, DataFrame):
        df = source
    elif str(source).startswith(CATALOG_PREFIX):
        df = spark.table(str(source).removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.parquet(str(source))
    panel_schema = StructType.fromDDL(schemas.PANEL)
    return df.select(
        *named_columns(
            **{field.name: cast(field.name, field.dataType) for field in panel_schema}
        )
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of ``df`` as a DataFrame with a single ``file`` column."""
    return create_literal_df(
        df.sparkSession, [(path,) for path in df.inputFiles()], "file string"
    ).coalesce(1)


def rescan_panel(spark: SparkSession, source: str, files_df: DataFrame) -> DataFrame:
    """Re-read the panel, excluding files added since ``files_df`` was listed. If it is empty, read the whole source."""
    panel_df = scan_panel(spark, source)
    path_template = "regexp_replace({}, '^[^/]*/+', '') AS path"
    file_lookup = Lookup(files_df.selectExpr(path_template.format("file")), ["path"])
    if file_lookup.is_empty:
        return panel_df
    return file_lookup.join(
        panel_df.selectExpr("*", path_template.format("input_file_name()")), "left_semi"
    ).drop("path")


def stream_deliveries(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read score deliveries as a stream from a directory of incoming Parquet files or from a single file."""
    # By default Spark ignores a file that is moved in with a modification time more than a week old.
    reader = spark.readStream.schema(schemas.DELIVERY).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Folder(spark, source_path).is_file():
        # The file source only accepts directories and globs, so build a glob that matches only this file.
        return reader.parquet(re.sub(r"(\w)$", r"[\1]", str(source_path)))
    return reader.parquet(str(source_path))
