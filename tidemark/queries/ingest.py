"""Queries for building the feature table and ingesting exports and incremental deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import named_columns
from tidemark.jobs import ingest, tables
from tidemark.queries.standard import FEATURES_CTE, FEATURES_TEMPLATE, panel
from tidemark.sources import exports
from tidemark.sources.inputs import read_table, table_path
from tidemark.sources.workspace import Workspace

INTEREST_LEVEL_SQL = """CASE WHEN score > 80 THEN 'VERY_HIGH' WHEN score > 60 THEN 'HIGH'
    WHEN score > 40 THEN 'MEDIUM' WHEN score > 20 THEN 'LOW' ELSE 'VERY_LOW' END"""


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: eligible terms' rows with term statistics, interest levels, outlier flags."""
    return tables.build_feature_table(
        Workspace.scratch(spark), table_path(data_dir, "panel")
    )


FEATURE_TABLE_SQL = f"""WITH {FEATURES_CTE}
SELECT dma_name, term, week, rank, score, CAST(week AS TIMESTAMP) AS timestamp, term_avg AS avg_score,
       term_sd AS score_stddev, {INTEREST_LEVEL_SQL} AS interest_level,
       coalesce(abs(z) > 2, false) AS is_statistical_outlier
FROM features"""


def refresh_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, refresh it incrementally with the new deliveries, and return a per-term summary."""
    workspace = Workspace.scratch(spark)
    panel_path = table_path(data_dir, "panel")
    tables.build_feature_table(workspace, panel_path)
    updated = ingest.add_delivery_to_features(
        workspace, panel_path, "updates", panel(spark, data_dir, "panel_updates")
    )
    return updated.groupBy("term").agg(
        *named_columns(
            row_count="count(*)",
            last_week="max(week)",
            avg_score="max(avg_score)",
            score_stddev="max(score_stddev)",
            outlier_rows="count_if(is_statistical_outlier)",
        )
    )


UPDATED_FEATURES_SQL = f"""
WITH extended AS (SELECT * FROM panel UNION ALL SELECT * FROM panel_updates),
{FEATURES_TEMPLATE.format(source="extended", min_week="2023-01-01")}
SELECT term, count(*) AS row_count, max(week) AS last_week, term_avg AS avg_score, term_sd AS score_stddev,
       count(*) FILTER (abs(z) > 2) AS outlier_rows
FROM features GROUP BY term, term_avg, term_sd"""


def merge_panel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest score per term, market and week, then upsert new, late-arriving and restated scores."""
    workspace = Workspace.scratch(spark)
    ingest.upsert_delivery(workspace, read_table(spark, data_dir, "panel"), "history")
    return ingest.upsert_delivery(
        workspace, read_table(spark, data_dir, "panel_updates"), "updates"
    )


MERGED_SCORES_SQL = """
SELECT term, dma_name, week, rank, score, refresh_date,
       CASE WHEN bool_and(is_update) OVER own THEN 'INSERTED' WHEN is_update THEN 'UPDATED' ELSE 'KEPT' END
           AS merge_action
FROM (SELECT *, false AS is_update FROM panel UNION ALL SELECT *, true FROM panel_updates)
WHERE term IS NOT NULL AND dma_name IS NOT NULL AND week IS NOT NULL
WINDOW own AS (PARTITION BY term, dma_name, week)
QUALIFY row_number() OVER (
    own ORDER BY refresh_date DESC NULLS LAST, is_update DESC, score DESC NULLS LAST, rank DESC NULLS LAST
) = 1"""


def load_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into a typed table, quarantining invalid lines, and return the table."""
    lines_df = read_table(spark, data_dir, "panel_export")
    return ingest.load_export(Workspace.scratch(spark), lines_df, "export").drop(
        "export_id"
    )


CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$"
EXPORTED_SCORES_SQL = f"""
WITH records AS (
    SELECT line_id,
           unnest(regexp_extract(raw_line, '{CSV_RECORD_PATTERN}', ['dma_name', 'term', 'week', 'rank', 'score']))
    FROM panel_export WHERE regexp_matches(raw_line, '{CSV_RECORD_PATTERN}')
),
fields AS (
    SELECT line_id,
           nullif(replace(regexp_replace(COLUMNS(* EXCLUDE (line_id)), '(?s)^"(.*)"$', '\\1'), '""', '"'), '')
    FROM records
)
SELECT line_id, market AS dma_name, phrase AS term, try_cast(day AS DATE) AS week, try_cast(place AS BIGINT) AS rank,
       try_cast(points AS BIGINT) AS score
FROM fields AS f (line_id, market, phrase, day, place, points)
WHERE phrase IS NOT NULL
  AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(day AS DATE) >= DATE '0001-01-01'
  AND regexp_full_match(coalesce(place, '0'), '[0-9]{{1,18}}')
  AND regexp_full_match(coalesce(points, '0'), '[0-9]{{1,18}}') AND coalesce(try_cast(points AS BIGINT), 0) <= 100"""


def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid line counts and rejection reasons for each export file, as a data quality check before loading."""
    return exports.summarize_export_quality(
        exports.parse_lines(read_table(spark, data_dir, "panel_export"))
    )
