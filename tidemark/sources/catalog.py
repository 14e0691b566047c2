"""Spark catalog integration that lets any session query a workspace with SQL."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.dates import date_literal
from tidemark.session import default_settings

# Name of the single-row view that holds the end date for trailing windows.
REPORT_DATE = "report_date"
CHANGES_SUFFIX = "_changes"

# Each task writes a single bucket. Without this setting, Spark would still sort the task's rows by bucket ID first.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``columns``, which co-locates rows with the same key so that readers can avoid a shuffle.

    Spark only supports bucketing for catalog tables, so the directory is temporarily registered as an external
    table in the current database while it is opened or written. Dropping that table does not delete any files.
    """

    count: int
    columns: tuple[str, ...]

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.columns)

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        with self._entered(spark, location, schema) as table:
            return spark.table(table)

    def append(self, df: DataFrame, location: str) -> None:
        spark = df.sparkSession
        with self._entered(spark, location, df.schema) as table, default_settings(
            spark, _UNSORTED_WRITES
        ):
            self.deal(df).write.insertInto(table)

    @contextmanager
    def _entered(
        self, spark: SparkSession, location: str, schema: StructType
    ) -> Iterator[str]:
        table = f"tidemark_buckets_{uuid.uuid4().hex}"
        spark.sql(_build_external_table_ddl(table, location, schema, self))
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")


class Database:
    """A database of external tables and persistent views over workspace directories. Never copies or deletes data."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self._location = location

    def qualified(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    @property
    def today(self) -> str:
        """A scalar subquery that lets a view look up the report date at query time."""
        return f"(SELECT day FROM {self.qualified(REPORT_DATE)})"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(f"`{self.name}`")

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_to_sql_literal(self._location)}"
        )

    def set_report_date(self, as_of: date | None) -> None:
        """Set the report date used by views. If ``as_of`` is None, they use the current date at query time."""
        self.put_view(
            REPORT_DATE,
            f"SELECT {date_literal(as_of) if as_of else 'current_date()'} AS day",
        )

    def put_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def views(self) -> list[str]:
        if not self.exists():
            return []
        view_rows = self.spark.sql(f"SHOW VIEWS IN `{self.name}`").collect()
        return sorted(
            view.viewName
            for view in view_rows
            if not view.isTemporary and view.viewName != REPORT_DATE
        )

    def put_table(
        self,
        name: str,
        location: str,
        schema: StructType,
        resolve_sql: str | None = None,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Register ``location`` as ``name``. For a change log, ``name`` is a view that applies ``resolve_sql`` to it."""
        changes_table = name + CHANGES_SUFFIX
        has_view = self.spark.catalog.tableExists(self.qualified(changes_table))
        if not resolve_sql and not has_view:
            return self._point(name, location, schema, bucket_spec)
        if not has_view and self._properties(name, location):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self._point(changes_table, location, schema, bucket_spec)
        self.put_view(
            name,
            (resolve_sql or "SELECT * FROM {rows}").format(
                rows=self.qualified(changes_table)
            ),
        )

    def _point(
        self,
        name: str,
        location: str,
        schema: StructType,
        bucket_spec: BucketSpec | None,
    ) -> None:
        """Create or update an external table that points to ``location``.

        If the schema and bucketing are unchanged, the update is atomic, so readers never see a missing table.
        """
        table = self.qualified(name)
        properties = self._properties(name, location)
        layout = schema.simpleString() + (
            f" {bucket_spec.clause}" if bucket_spec else ""
        )
        if properties.get("tidemark.columns") == layout:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_to_sql_literal(location)}"
            )
            return
        if properties:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"{_build_external_table_ddl(table, location, schema, bucket_spec)} "
            f"TBLPROPERTIES ('tidemark.folder' = {_to_sql_literal(_parent_path(location))}, 'tidemark.columns' = {_to_sql_literal(layout)})"
        )

    def _properties(self, name: str, location: str) -> dict[str, str]:
        """Return the table's properties, or an empty dict if it does not exist.

        Raise ValueError if the table was not registered for this directory, so unrelated tables are never modified.
        """
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )
        if properties.get("tidemark.folder") != _parent_path(location):
            raise ValueError(
                f"{self.name}.{name} exists and does not belong to this workspace"
            )
        return properties


def _build_external_table_ddl(
    table: str, location: str, schema: StructType, bucket_spec: BucketSpec | None
) -> str:
    columns_ddl = schema.toNullable().toDDL()
    bucket_clause = bucket_spec.clause if bucket_spec else ""
    return f"CREATE TABLE {table} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {_to_sql_literal(location)}"


def _parent_path(location: str) -> str:
    return location.rpartition("/")[0]


def _to_sql_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
