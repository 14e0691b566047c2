"""Queries over the pipeline run log and the retraining log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import names, training
from tidemark.operators import logs
from tidemark.queries.standard import create_workspace_with_table
from tidemark.sources.inputs import read_table

RUN_END_TIME = datetime(2025, 9, 29, tzinfo=UTC)


def complete_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the latest retraining run as completed in a stored copy of the log, and return the updated log."""
    workspace = create_workspace_with_table(spark, data_dir, names.RETRAIN_LOG_TABLE)
    return training.complete_latest_run(
        workspace, names.RETRAINING, RUN_END_TIME, "retraining finished"
    )


COMPLETED_LOG_SQL = """
SELECT procedure_name, start_time, if(closes, TIMESTAMPTZ '2025-09-29 00:00:00+00', end_time) AS end_time,
       if(closes, 'COMPLETED', status) AS status, if(closes, 'retraining finished', message) AS message
FROM (
    SELECT *, procedure_name = 'simple_retrain_models'
              AND start_time = max(start_time) OVER (PARTITION BY procedure_name) AS closes
    FROM retrain_log
)"""


def latest_step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each refresh step, which determines whether downstream steps can run."""
    return logs.latest_step_status(read_table(spark, data_dir, "run_log"))


LATEST_STEP_STATUS_SQL = """
SELECT pipeline_name, step_name, start_time, status,
       start_time = max(start_time) OVER (PARTITION BY step_name) AS is_newest
FROM run_log QUALIFY row_number() OVER (PARTITION BY pipeline_name, step_name ORDER BY start_time DESC, status) = 1"""


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and duration of each logged step of the full refresh."""
    return logs.step_durations(
        read_table(spark, data_dir, "run_log"), names.FULL_REFRESH
    )


STEP_DURATIONS_SQL = """
SELECT step_name, start_time, status, message,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS BIGINT) AS duration_seconds
FROM run_log WHERE pipeline_name = 'complete_pipeline' ORDER BY start_time"""


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each refresh step's failure rate and the mean duration of its successful runs."""
    return logs.step_reliability(read_table(spark, data_dir, "run_log"))


STEP_RELIABILITY_SQL = """
SELECT pipeline_name, step_name, count(*) AS entries, count(*) FILTER (status = 'FAILED') AS failures,
       failures / entries AS failure_rate,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6)
           FILTER (status = 'SUCCESS' AND end_time > start_time) AS avg_seconds,
       max(start_time) FILTER (status = 'SUCCESS') AS last_success
FROM (SELECT DISTINCT * FROM run_log) GROUP BY pipeline_name, step_name"""


def retraining_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unfinished runs and the last completion time for each retraining procedure."""
    return logs.retraining_status(read_table(spark, data_dir, "retrain_log"))


RETRAINING_STATUS_SQL = """
SELECT procedure_name, count(*) AS runs, count(*) FILTER (status = 'STARTED') AS open_runs,
       max(start_time) AS last_started, max(end_time) FILTER (status = 'COMPLETED') AS last_completed,
       bool_or(status = 'STARTED' AND start_time = newest) AS is_open
FROM (SELECT DISTINCT *, max(start_time) OVER (PARTITION BY procedure_name) AS newest FROM retrain_log)
GROUP BY procedure_name"""
