"""Ingestion jobs for exports and new deliveries. All are idempotent, so retrying after a failure adds no duplicates.

Each export or delivery is identified by an id. If none is given, a hash of its rows is used instead. This costs an
extra scan, and two deliveries with identical rows are then treated as the same delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import named_columns
from tidemark.jobs import names
from tidemark.jobs.tables import by_week, replace_table, store_features
from tidemark.operators import revisions
from tidemark.operators.features import (
    PANEL_COLUMNS,
    eligible_terms,
    build_feature_rows,
    merge_term_sums,
    term_sums,
)
from tidemark.plans.concurrency import run_all
from tidemark.plans.joins import Lookup
from tidemark.plans.layout import SMALL_PARTITION_CONF
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure
from tidemark.plans.rows import union_by_name
from tidemark.session import sizes_at_most
from tidemark.sources import exports
from tidemark.sources.inputs import rescan_panel
from tidemark.sources.workspace import Workspace

# Each delivery adds files to the week partitions it touches, so the partitions are compacted every N deliveries.
DELIVERIES_PER_MERGE = 4


def load_export(
    workspace: Workspace, lines: DataFrame, export_id: str | None = None
) -> DataFrame:
    """Upsert an export's valid lines into the typed table and quarantine invalid lines with a rejection reason.

    Line numbers are only unique within an export, so both tables are keyed by ``export_id`` and ``line_id``.
    """
    export_id_col = F.lit(export_id or _fingerprint(lines))
    keys = ["export_id", "line_id"]
    parsed = checkpoint(
        exports.parse_lines(lines).withColumn(
            "raw_line", F.expr("IF(reason IS NULL, NULL, raw_line)")
        )
    )
    table = workspace.table(names.EXPORTED_SCORES_TABLE)
    quarantine = workspace.table(names.REJECTED_LINES_TABLE)
    run_all(
        workspace.spark,
        lambda: table.upsert(
            exports.get_valid_rows(parsed).withColumn("export_id", export_id_col), keys
        ),
        lambda: quarantine.upsert(
            exports.get_rejected_lines(parsed).withColumn("export_id", export_id_col),
            keys,
        ),
    )
    return table.read()


def upsert_delivery(
    workspace: Workspace, delivery: DataFrame, delivery_id: str | None = None
) -> DataFrame:
    """Upsert a delivery into the table that holds one current score per term, market and week.

    Only the deduplicated delivery is shuffled and written, unless the table needs more buckets. Rows with a null key
    column are quarantined: each distinct row is stored once per delivery, with its occurrence count in ``copies``.
    """
    null_key_rows = (
        delivery.filter(f"NOT ({revisions.KEY_NOT_NULL})")
        .groupBy(*delivery.columns)
        .agg(*named_columns(copies="count(*)"))
    )
    null_key_rows = null_key_rows.withColumn(
        "delivery_id", F.lit(delivery_id or _fingerprint(delivery))
    )
    table = workspace.table(names.CURRENT_SCORES_TABLE)
    quarantine = workspace.table(names.NULL_KEY_SCORES_TABLE)

    def upsert_scores() -> None:
        if table.exists():
            existing_rows = table.read()
            buckets = revisions.choose_buckets(
                union_by_name([existing_rows, delivery]), table.buckets()
            )
            if buckets != table.buckets():
                table.replace_in_buckets(existing_rows, buckets)
            table.append_changes(
                revisions.deduplicate_delivery(delivery, buckets),
                revisions.current_scores(),
            )
        else:
            buckets = revisions.choose_buckets(delivery)
            table.replace_in_buckets(
                revisions.deduplicate_delivery(delivery, buckets), buckets
            )

    with sizes_at_most(workspace.spark, SMALL_PARTITION_CONF):
        run_all(
            workspace.spark,
            upsert_scores,
            lambda: quarantine.upsert(
                null_key_rows, [*delivery.columns, "delivery_id"]
            ),
        )
    return table.read()


def add_delivery_to_features(
    workspace: Workspace, source: str, delivery_id: str, delivery: DataFrame
) -> DataFrame:
    """Incrementally apply a delivery to the feature table built from ``source``. The result matches a full rebuild.

    Historical statistics come from the term sums stored with the table. The source is only rescanned to backfill
    newly eligible terms, using just the files the table was built from, so it may already contain the delivery.
    Delivery ids are committed together with the rows, and an id that was already applied is skipped.
    Existing rows are already partitioned by week, so their statistics are updated without a shuffle.
    """
    table = workspace.table(names.FEATURES_TABLE)
    properties = table.properties()
    applied_ids = properties["deliveries"]
    min_week = date.fromisoformat(properties["min_week"])
    if delivery_id in applied_ids:
        return table.read()

    previous_sums = table.companion(names.TERM_SUMS_TABLE)
    source_files = table.companion(names.SOURCE_FILES_TABLE)
    delivery = replace_table(
        workspace, f"delivery_{len(applied_ids)}", delivery.select(*PANEL_COLUMNS)
    )
    sums = checkpoint(merge_term_sums(previous_sums, term_sums(delivery)))
    stats = eligible_terms(sums)
    existing_rows = table.read().select(*PANEL_COLUMNS)
    new_dfs = [delivery]

    newly_eligible = previous_sums.join(stats, "term", "left_semi").join(
        eligible_terms(previous_sums), "term", "left_anti"
    )
    newly_eligible, expected = checkpoint_and_measure(
        newly_eligible.select("term", "frequency"), rows="sum(frequency)"
    )
    if expected["rows"]:
        previous_deliveries = [
            workspace.table(f"delivery_{index}").read()
            for index in range(len(applied_ids))
        ]
        history = union_by_name(
            [rescan_panel(workspace.spark, source, source_files), *previous_deliveries]
        )
        backfill_rows, actual = checkpoint_and_measure(
            Lookup(newly_eligible, ["term"], weight="frequency").join(
                history, "left_semi"
            ),
            rows="count(*)",
        )
        if actual != expected:
            raise ValueError(
                f"{source} was rewritten after the feature table was built from it; rebuild the table"
            )
        new_dfs.append(backfill_rows)
    if (len(applied_ids) + 1) % DELIVERIES_PER_MERGE:
        features = build_feature_rows(
            union_by_name(new_dfs), stats, min_week, by_week, [existing_rows]
        )
    else:
        features = build_feature_rows(
            union_by_name([existing_rows, *new_dfs]), stats, min_week, by_week
        )
    return store_features(
        workspace, features, min_week, sums, source_files, [*applied_ids, delivery_id]
    )


def _fingerprint(rows: DataFrame) -> str:
    return rows.selectExpr(
        "concat_ws('/', count(*), sum(CAST(xxhash64(*) AS DECIMAL(38))))"
    ).first()[0]
