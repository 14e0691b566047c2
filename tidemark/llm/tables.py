"""Schemas and reader for the input tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.inputs import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in ``SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
