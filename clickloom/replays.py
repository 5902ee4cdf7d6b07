"""Replays of date-dependent jobs on a fixed schedule: the last two weekly runs of Q1 2024.

Jobs never read the system clock or assume a date. A replay executes a job's runs on that quarter's logs, starting
from an empty target, to try the job out or compare it with its SQL equivalent. Each replay is named after its job.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.identity import restatement
from clickloom.learning import predictions
from clickloom.plans import builds, late_data, publishing, refreshes, runs
from clickloom.quality import freshness, volumes
from clickloom.scratch import resolve_output_dir

LAST_RUN = datetime(2024, 3, 18)
NEXT_RUN = datetime(2024, 3, 25)
CHECK_TIME = datetime(2024, 4, 1, 6)
TRAINING_END = datetime(2024, 3, 11)


def events_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.events_fact_incremental(spark, data_dir, last_run=LAST_RUN)


def pageview_sessions_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.pageview_sessions_fact_incremental(
        spark, data_dir, last_run=LAST_RUN
    )


def sessions_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.sessions_fact_incremental(spark, data_dir, last_run=LAST_RUN)


def active_users_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.active_users_since_mark(spark, data_dir, last_run=LAST_RUN)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.incremental_drift_audit(spark, data_dir, last_run=LAST_RUN)


def identity_merge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.identity_merge_refresh(spark, data_dir, last_run=LAST_RUN)


def pageviews_day_partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.pageviews_day_partitioned_upsert(
        spark, data_dir, last_run=LAST_RUN
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_twice(runs.warehouse_refresh, spark, data_dir)


def warehouse_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_twice(late_data.warehouse_late_data_refresh, spark, data_dir)


def warehouse_identity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_twice(late_data.warehouse_identity_refresh, spark, data_dir)


def warehouse_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_twice(publishing.warehouse_published_tables, spark, data_dir)


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.warehouse_refresh_restart(spark, data_dir, cutoffs=(LAST_RUN, NEXT_RUN))


def warehouse_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return builds.warehouse_build_all(spark, data_dir, as_of=CHECK_TIME)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness.source_freshness(spark, data_dir, as_of=CHECK_TIME)


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.event_volume_anomalies(spark, data_dir, as_of=CHECK_TIME)


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.conversion_propensity(spark, data_dir, cutoff=TRAINING_END)


def return_visit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.return_visit_prediction(spark, data_dir, cutoff=LAST_RUN)


def _run_twice(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    target_dir = resolve_output_dir(spark, None)
    job(spark, data_dir, target_dir, synced_before=LAST_RUN)
    return job(spark, data_dir, target_dir)
