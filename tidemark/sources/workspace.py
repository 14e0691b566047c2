"""Job output storage: a directory of named Parquet tables and models that can be registered in a catalog database.

Overwriting a Parquet directory deletes the existing data before the new data is written. To avoid this, each
overwrite creates a new version directory that is committed by writing its manifest, so a failed job leaves the
previous version readable. Incremental changes are appended and merged on read. Each table assumes a single writer.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.columns import cast, named_columns
from tidemark.plans.concurrency import run_all
from tidemark.plans.layout import PARALLEL_WRITE_CONF, cluster_for_write
from tidemark.session import default_settings, create_scratch_folder
from tidemark.sources.catalog import BucketSpec, Database
from tidemark.sources.folders import Folder

MANIFEST = "_manifest.json"
DATABASE = "_database"
RETENTION = timedelta(days=1)

# Compact once the table has doubled in size and has at least FEWEST_CHANGES change sets, or always at MOST_CHANGES.
FEWEST_CHANGES, MOST_CHANGES = 16, 1024

_CHANGE_FILE_PATTERN = re.compile(r"_change-\d{8}\.json")
_NAME_PATTERN = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that run partition discovery with one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


class StoredTable:
    """A versioned Parquet table that stays readable during an overwrite, even one derived from its own data."""

    def __init__(self, workspace: Workspace, folder: Folder, name: str) -> None:
        self.spark = workspace.spark
        self.folder = folder / name
        self.name = name
        self._workspace = workspace
        self._own_versions: set[str] = set()

    def location(self) -> Folder | None:
        """Return the directory of the latest committed version, or None if there is none."""
        return next(
            (
                version
                for version in reversed(self._versions())
                if (version / MANIFEST).exists()
            ),
            None,
        )

    def exists(self) -> bool:
        return self.location() is not None

    def expired(self) -> list[str]:
        """Return the paths of versions that have been superseded for longer than the workspace's retention period."""
        cutoff, versions, num_expired = (
            time.time() - self._workspace.retention.total_seconds(),
            self._versions(),
            0,
        )
        for index, version in enumerate(versions):
            if (version / MANIFEST).exists():
                if (version / MANIFEST).modified() > cutoff:
                    break
                num_expired = index
        return [version.path for version in versions[:num_expired]]

    def properties(self) -> dict:
        """Return the table properties of the current version."""
        return self._current()[1]["properties"]

    def buckets(self) -> BucketSpec | None:
        """Return the bucket spec of the current version, or None if it is not bucketed."""
        return _buckets(self._current()[1])

    def companion(self, name: str) -> DataFrame:
        """Read a small side table stored with the current version."""
        return self.spark.read.parquet((self._current()[0] / "_with" / name).path)

    def read(self) -> DataFrame:
        """Read the current version. The result stays valid for the retention period after the next overwrite."""
        version, manifest = self._current()
        schema, merge_query = self._layout(version, manifest)
        if bucket_spec := _buckets(manifest):
            df = bucket_spec.read(self.spark, version.uri(), schema)
        else:
            with default_settings(self.spark, listing_settings(self.spark)):
                df = self.spark.read.schema(schema).parquet(version.path)
        if merge_query:
            return self.spark.sql(merge_query, rows=df)
        return df.select(*schema.names) if manifest["partition_by"] else df

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        properties: Mapping[str, object] | None = None,
        companions: Mapping[str, DataFrame] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table's data and schema with ``rows``, sorted by ``cluster_by`` within each file.

        Set ``arranged`` to skip the shuffle when ``rows`` is already partitioned by ``partition_by``.
        """

        def write_data(path: str) -> None:
            writer = cluster_for_write(
                rows, partition_by, cluster_by, arranged
            ).write.partitionBy(*partition_by)
            side_writes = [
                partial(df.write.parquet, f"{path}/_with/{name}")
                for name, df in (companions or {}).items()
            ]
            with default_settings(
                rows.sparkSession, PARALLEL_WRITE_CONF if partition_by else {}
            ):
                run_all(
                    self.spark, partial(writer.parquet, path, "append"), *side_writes
                )

        self._add_version(write_data, rows.schema, partition_by, properties)

    def replace_in_buckets(
        self,
        rows: DataFrame,
        bucket_spec: BucketSpec,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the table like ``replace``, bucketing ``rows`` and all later appends by ``bucket_spec``."""

        def write_data(path: str) -> None:
            bucket_spec.append(rows, Folder(self.spark, path).uri())

        self._add_version(write_data, rows.schema, (), properties, bucket_spec)

    def declare(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._add_version(lambda path: None, schema, partition_by, None)

    def create_if_absent(self, build_fn: Callable[[], DataFrame]) -> bool:
        """Create the table from ``build_fn()`` if it does not exist, and return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            self.replace(build_fn())
        return is_missing

    def append(self, rows: DataFrame, schema: StructType | str | None = None) -> None:
        """Append rows, first creating the table with ``schema`` if needed. Missing columns are filled with nulls."""
        self.declare(schema or rows.schema)
        version, manifest = self._current()
        fields = StructType.fromJson(manifest["schema"])
        provided = set(rows.columns)
        if unknown_columns := provided - set(fields.names):
            raise ValueError(f"{self.folder} has no columns {sorted(unknown_columns)}")
        exprs = {
            field.name: cast(
                f"`{field.name}`" if field.name in provided else "NULL", field.dataType
            )
            for field in fields
        }
        _append_rows(
            rows.select(*named_columns(**exprs)),
            version,
            _buckets(manifest),
            manifest["partition_by"],
        )
        self.announce()

    def append_changes(
        self, changes: DataFrame, resolve: str, compact: bool = True
    ) -> None:
        """Append a change set to be merged on read. The cost scales with the number of changes, not the table size.

        ``resolve`` is the merge query that readers run over ``{rows}``. In it, ``change_no`` holds each change set's
        sequence number (null for base rows), and ``{latest}`` is replaced with the most recent sequence number.
        """
        version, manifest = self._current()
        seq_no = len(self._change_notes(version)) + 1
        bucket_spec = _buckets(manifest)
        change_metadata = {"resolve": resolve.replace("{latest}", str(seq_no))}
        version.write_text(f"_change-{seq_no:08d}.json", json.dumps(change_metadata))
        _append_rows(
            changes.selectExpr("*", f"{seq_no} AS change_no"), version, bucket_spec
        )
        if (
            compact
            and seq_no >= FEWEST_CHANGES
            and (seq_no >= MOST_CHANGES or version.size() > 2 * manifest["bytes"])
        ):
            if bucket_spec:
                self.replace_in_buckets(
                    self.read(), bucket_spec, manifest["properties"]
                )
            else:
                self.replace(self.read(), properties=manifest["properties"])
        else:
            self.announce()

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: str = "true"
    ) -> None:
        """Upsert ``changes``, which must have one row per key. Key matching is null-safe.

        A change that does not satisfy the ``keep`` predicate deletes its key. The operation is idempotent.
        """
        if not self.exists() or not (
            self._current()[1]["bytes"] or self.location().names("[a-z]*")
        ):
            return self.replace(changes.filter(keep))
        quoted_cols = [f"`{col}`" for col in changes.columns]
        exprs = [
            (
                col
                if col[1:-1] in keys
                else f"max_by({col}, coalesce(change_no, 0)) AS {col}"
            )
            for col in quoted_cols
        ]
        merge_query = f"SELECT * FROM (SELECT {', '.join(exprs)} FROM {{rows}} GROUP BY ALL) WHERE {keep}"
        self.append_changes(changes, merge_query)

    def announce(self) -> None:
        """Register the current version in the workspace's database, if that database exists in this catalog."""
        database = self._workspace.database()
        if database and database.exists():
            version, manifest = self._current()
            database.put_table(
                self.name,
                version.uri(),
                *self._layout(version, manifest),
                _buckets(manifest),
            )

    def _versions(self) -> list[Folder]:
        return [
            self.folder / name
            for name in self.folder.names()
            if re.fullmatch(r"v\d{8}", name)
        ]

    def _change_notes(self, version: Folder) -> list[str]:
        return [
            name
            for name in version.names("_change-*")
            if _CHANGE_FILE_PATTERN.fullmatch(name)
        ]

    def _current(self) -> tuple[Folder, dict]:
        version = self.location()
        if version is None:
            raise FileNotFoundError(f"nothing is stored at {self.folder}")
        return version, json.loads(version.read_text(MANIFEST))

    def _layout(self, version: Folder, manifest: dict) -> tuple[StructType, str | None]:
        """Return the data file schema and the merge query, which is None if the version has no change sets."""
        schema = StructType.fromJson(manifest["schema"])
        change_files = self._change_notes(version)
        if not change_files:
            return schema, None
        return (
            schema.add("change_no", "integer"),
            json.loads(version.read_text(change_files[-1]))["resolve"],
        )

    def _add_version(
        self,
        write_data: Callable[[str], None],
        schema: StructType,
        partition_by: Sequence[str],
        properties: Mapping | None,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        version_no = (
            max((int(version.path[-8:]) for version in self._versions()), default=0) + 1
        )
        version = self.folder / f"v{version_no:08d}"
        version.create()
        write_data(version.path)
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "properties": properties or {},
        }
        if bucket_spec:
            manifest |= {
                "bucket_count": bucket_spec.count,
                "bucket_by": bucket_spec.columns,
            }
        version.write_text(
            MANIFEST,
            json.dumps(manifest | {"bytes": 0 if partition_by else version.size()}),
        )
        self.announce()
        for path in self._own_versions.intersection(
            self.expired() if self._own_versions else ()
        ):
            Folder(self.spark, path).remove()
            self._own_versions.remove(path)
        self._own_versions.add(version.path)


class Workspace:
    """A root directory containing ``tables`` and ``models``, created if it does not exist.

    A superseded table version expires after ``retention``, which must cover the longest-running read. A run deletes
    only the expired versions that it wrote; ``expired`` lists the rest for external cleanup.
    """

    KINDS = {"TABLE": "tables", "MODEL": "models"}

    def __init__(
        self, spark: SparkSession, root: object, retention: timedelta = RETENTION
    ) -> None:
        self.spark, self.retention = spark, retention
        self.root = Folder(spark, root)
        self.root.create()
        self._opened: dict[tuple[str, str], StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty temporary workspace in the shared directory that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return self._open("tables", name)

    def model(self, name: str) -> StoredTable:
        """Return a handle to the named model, stored as a table with one row per series."""
        return self._open("models", name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return (self.root / "checkpoints" / _validate_name(name)).path

    def database(self) -> Database | None:
        """Return the database the workspace is registered under, or None if it has not been shared."""
        return (
            self._database(self.root.read_text(DATABASE))
            if (self.root / DATABASE).exists()
            else None
        )

    def share(self, name: str | None = None) -> Database:
        """Register all tables and models in a catalog database, creating the database if needed.

        The name is persisted in the workspace, so later writes from any session keep the database in sync.
        ``name`` defaults to the persisted name or, if there is none, to one derived from the workspace path.
        """
        saved_db = self.database()
        if saved_db and name not in (None, saved_db.name):
            raise ValueError(f"{self.root} is already shared as {saved_db.name}")
        db = saved_db or self._database(
            name or f"tidemark_{hashlib.md5(self.root.uri().encode()).hexdigest()[:12]}"
        )
        db.create()
        if not saved_db:
            self.root.write_text(DATABASE, db.name)
        for _, table in self._stored():
            table.announce()
        return db

    def objects(self) -> list[tuple[str, str]]:
        """Return ``(kind, name)`` for the workspace's tables and models and the catalog views defined on them."""
        stored = [(kind, table.name) for kind, table in self._stored()]
        database = self.database()
        views = (
            [name for name in database.views() if ("TABLE", name) not in stored]
            if database
            else []
        )
        return stored + [("VIEW", name) for name in views]

    def expired(self) -> list[str]:
        """Return the paths of all expired table and model versions."""
        return [path for _, table in self._stored() for path in table.expired()]

    def _database(self, name: str) -> Database:
        return Database(
            self.spark, _validate_name(name), (self.root / "database").uri()
        )

    def _stored(self) -> list[tuple[str, StoredTable]]:
        return [
            (kind, table)
            for kind, folder in self.KINDS.items()
            for name in (self.root / folder).names()
            if _NAME_PATTERN.fullmatch(name)
            and (table := self._open(folder, name)).exists()
        ]

    def _open(self, folder: str, name: str) -> StoredTable:
        return self._opened.setdefault(
            (folder, name), StoredTable(self, self.root / folder, _validate_name(name))
        )


def _buckets(manifest: dict) -> BucketSpec | None:
    return (
        BucketSpec(manifest["bucket_count"], tuple(manifest["bucket_by"]))
        if "bucket_by" in manifest
        else None
    )


def _append_rows(
    rows: DataFrame,
    version: Folder,
    bucket_spec: BucketSpec | None,
    partition_by: Sequence[str] = (),
) -> None:
    if bucket_spec:
        bucket_spec.append(rows, version.uri())
    else:
        rows.write.parquet(version.path, "append", partition_by or None)


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid name: use letters, digits and '_'")
    return name
