"""Materialize deduplicated logs for reuse across reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.joins import union_all
from clickloom.scratch import resolve_output_dir
from clickloom.session import run_concurrently
from clickloom.sources.schemas import LOGS, record_id_column
from clickloom.sources.tables import (
    Sources,
    open_clean_log_table,
    is_usable,
    filter_usable,
)


def clean_logs_build(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each cleaned log so that reports can skip deduplication, and return counts of kept and dropped rows.

    Reports read these tables when ``spark.clickloom.cleanLogsDir`` points to ``target_dir``, and then see a snapshot
    as of this run. ``unusable_rows`` have a null user id or time, and ``superseded_rows`` were dropped as duplicates.
    """
    sources, target_dir = Sources(spark, data_dir), resolve_output_dir(
        spark, target_dir
    )

    def write_clean_log(log: str) -> DataFrame:
        raw_df = sources.raw(log)
        clean_table = open_clean_log_table(spark, target_dir, log).replace(
            get_latest_records(filter_usable(raw_df), [record_id_column(log)])
        )
        clean_count = F.lit(clean_table.read().count()).cast("long")
        return raw_df.select(
            F.lit(log).alias("source"),
            F.count("*").alias("raw_rows"),
            F.count_if(~is_usable()).alias("unusable_rows"),
            (F.count_if(is_usable()) - clean_count).alias("superseded_rows"),
            clean_count.alias("clean_rows"),
        )

    return union_all(
        run_concurrently(spark, *(partial(write_clean_log, log) for log in LOGS))
    )
