"""Ingest the tracker's JSON Lines export into source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.operators.joins import union_all
from clickloom.scratch import PARQUET_CODEC, resolve_output_dir
from clickloom.sources.schemas import SCHEMAS, TRACKER_LOGS, record_id_column
from clickloom.sources.tables import (
    ALL_FILES_OPTIONS,
    LOADED,
    RAW_LINE,
    read_ingested_rows,
)
from clickloom.streaming.batches import await_and_stop_queries, start

EXPORT_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def load_exports(
    spark: SparkSession, export_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest new event, pageview and session files from ``<export_dir>/<log>/``, and summarize the stored rows.

    Other jobs can then read the loaded rows by passing ``loaded:<target_dir>`` as ``data_dir``.
    """
    target_dir = resolve_output_dir(spark, target_dir)
    load_new_files(spark, export_dir, target_dir)
    ingested_df = union_all(
        read_ingested_rows(spark, target_dir, log).select(
            F.lit(log).alias("source"),
            F.to_date("synced_at").alias("sync_day"),
            "outcome",
            F.col(record_id_column(log)).alias("id"),
            "time",
        )
        for log in TRACKER_LOGS
    )
    return ingested_df.groupBy("source", "sync_day", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def load_new_files(spark: SparkSession, export_dir: str, target_dir: str) -> None:
    """Append each log's new files to the Parquet table ``<target_dir>/<log>``, partitioned by ``outcome``.

    Valid rows are ``loaded``. The rest are quarantined by reason: ``malformed`` (the raw line is kept),
    ``no_user`` or ``no_time``. Spark's file sink provides exactly-once semantics, so reruns are idempotent.
    """
    await_and_stop_queries(
        *(
            _start_load_stream(spark, f"{export_dir}/{log}", f"{target_dir}/{log}", log)
            for log in TRACKER_LOGS
        )
    )


def _start_load_stream(
    spark: SparkSession, source_dir: str, table_path: str, log: str
) -> StreamingQuery:
    reader = spark.readStream.options(
        **EXPORT_FORMAT, **ALL_FILES_OPTIONS, columnNameOfCorruptRecord=RAW_LINE
    )
    df = reader.schema(StructType(list(SCHEMAS[log])).add(RAW_LINE, "string")).json(
        source_dir, recursiveFileLookup=True
    )
    is_malformed = (
        F.col(RAW_LINE).isNotNull()
        | F.isnull(record_id_column(log))
        | F.isnull("synced_at")
    )
    reason = (
        F.when(is_malformed, "malformed")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("time"), "no_time")
    )
    classified_df = df.withColumn("outcome", reason.otherwise(LOADED))
    writer = classified_df.writeStream.format("parquet").partitionBy("outcome")
    return start(
        spark, writer.options(path=table_path, compression=PARQUET_CODEC), table_path
    )
