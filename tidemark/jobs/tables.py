"""Jobs that build the feature, anomaly, monitoring and report tables. Each reads back and returns its table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidemark.jobs import names
from tidemark.operators import monitoring
from tidemark.operators.anomalies import detect_anomalies
from tidemark.operators.feature_sets import FeatureSet
from tidemark.operators.features import (
    ANALYSIS_START,
    eligible_terms,
    build_feature_rows,
    term_sums,
)
from tidemark.plans.layout import SMALL_PARTITION_CONF, rebalance_by_key
from tidemark.plans.lineage import checkpoint
from tidemark.session import default_settings, sizes_at_most
from tidemark.sources.inputs import list_input_files, scan_panel
from tidemark.sources.workspace import Workspace

# Every week partition repeats the terms and their statistics, which the default codec compresses poorly. These
# columns contain short sorted runs, which compress better without dictionary encoding.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("term", "avg_score", "score_stddev")
    },
}


def replace_table(workspace: Workspace, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite the data and schema of table ``name`` with ``rows``."""
    table = workspace.table(name)
    table.replace(rows)
    return table.read()


def by_week(rows: DataFrame) -> DataFrame:
    """Repartition rows by week, as required by ``store_features``."""
    return rebalance_by_key(rows, "week", ["term", "dma_name"])


def store_features(
    workspace: Workspace,
    rows: DataFrame,
    min_week: date,
    sums: DataFrame,
    source_files: DataFrame,
    delivery_ids: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the feature table, partitioned by week for partition pruning and sorted by term and market.

    ``rows`` must already be repartitioned with ``by_week``. The corresponding term ``sums``, ``source_files`` and
    ``delivery_ids`` are stored with the table.
    """
    table = workspace.table(names.FEATURES_TABLE)
    properties = {"min_week": min_week.isoformat(), "deliveries": list(delivery_ids)}
    companions = {names.TERM_SUMS_TABLE: sums, names.SOURCE_FILES_TABLE: source_files}
    with sizes_at_most(rows.sparkSession, SMALL_PARTITION_CONF), default_settings(
        rows.sparkSession, _PARQUET_COMPRESSION_CONF
    ):
        table.replace(
            rows, ["week"], ["term", "dma_name"], properties, companions, arranged=True
        )
    return table.read()


def build_feature_table(
    workspace: Workspace, source: str | DataFrame, min_week: date = ANALYSIS_START
) -> DataFrame:
    """Rebuild the feature table from the panel at ``source``, which is read once for statistics and once for rows."""
    panel = scan_panel(workspace.spark, source)
    sums = checkpoint(term_sums(panel))
    rows = build_feature_rows(panel, eligible_terms(sums), min_week, by_week)
    return store_features(workspace, rows, min_week, sums, list_input_files(panel))


def load_features(workspace: Workspace) -> FeatureSet:
    """Load the feature table as a ``FeatureSet`` for downstream jobs."""
    return FeatureSet(workspace.table(names.FEATURES_TABLE).read())


def build_anomaly_table(workspace: Workspace, features: FeatureSet) -> DataFrame:
    """Create the anomaly table if it does not exist. An existing table is left unchanged."""
    table = workspace.table(names.ANOMALIES_TABLE)
    table.create_if_absent(lambda: detect_anomalies(features.rows))
    return table.read()


def rebuild_anomaly_table(workspace: Workspace, features: FeatureSet) -> DataFrame:
    """Overwrite the anomaly table."""
    return replace_table(
        workspace, names.ANOMALIES_TABLE, detect_anomalies(features.rows)
    )


def write_health_metrics(
    workspace: Workspace, features: FeatureSet, as_of: date
) -> DataFrame:
    """Overwrite the monitoring table with volume, coverage and freshness metrics and their statuses."""
    term_totals = features.totals(is_fresh=monitoring.is_fresh(as_of))
    return _replace_metrics(workspace, monitoring.health_metrics(term_totals, as_of))


def write_profile_metrics(
    workspace: Workspace, features: FeatureSet, as_of: date
) -> DataFrame:
    """Overwrite the monitoring table with counts of rows, terms, markets and missing scores."""
    return _replace_metrics(
        workspace, monitoring.profile_metrics(features.pair_parts(), as_of)
    )


def write_model_health_metrics(
    workspace: Workspace, features: FeatureSet, as_of: date
) -> DataFrame | None:
    """Overwrite the monitoring table with the data profile and the simple model's health, if that model exists."""
    model = workspace.model(names.SIMPLE_MODEL)
    if not model.exists():
        return None
    return _replace_metrics(
        workspace,
        monitoring.model_health_metrics(features.pair_parts(), model.read(), as_of),
    )


def _replace_metrics(workspace: Workspace, metrics: DataFrame) -> DataFrame:
    return replace_table(workspace, names.METRICS_TABLE, metrics).orderBy(
        "metric_category", "metric_name"
    )


def write_weekly_report(
    workspace: Workspace, features: FeatureSet, as_of: date
) -> DataFrame:
    """Overwrite the report table with a one-row summary of the seven days up to ``as_of``."""
    last_week = features.last_days(as_of, monitoring.REPORT_DAYS)
    return replace_table(
        workspace,
        names.REPORT_TABLE,
        monitoring.weekly_report(last_week.pair_parts(), as_of),
    )
