"""Exactly-once micro-batch writes to a streaming job's tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.functions.times import truncate_to_week
from clickloom.scratch import working_tables, materialize_parquet
from clickloom.storage.layouts import Layout
from clickloom.storage.merging import merge
from clickloom.storage.table import Table, collect_partition_names

TRIGGER_INTERVAL_SETTING = "spark.clickloom.triggerInterval"
BEFORE_FIRST_BATCH = -1
# Every N batches, also compact the small files in the partitions being rewritten.
COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class MicroBatch:
    """Access to the job's tables for one micro-batch, which can commit to each table at most once.

    On restart, Spark replays the last batch with the same rows. Tables that already committed it are skipped.
    """

    spark: SparkSession
    job_dir: str
    number: int

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.job_dir}/{name}")

    def merge(
        self,
        table: Table,
        layout: Layout,
        source_df: DataFrame,
        replace_keys: DataFrame | Sequence[str],
        within: Collection[str] | None,
        **note: object,
    ) -> Table:
        """Idempotently `merge` ``source_df`` into the table, creating the table if needed.

        ``replace_keys`` is either a DataFrame of the keys to replace or the names of key columns in ``source_df``.
        """
        last_batch_id = table.note.get("batch", self.number - 1)
        note = {**note, "batch": self.number}
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of the stream's checkpoint; the two must be kept together"
            )
        if last_batch_id == self.number:
            return table
        if not table.exists:
            return table.replace(source_df, note, layout)
        source_df = materialize_parquet(source_df)
        keys_df = (
            replace_keys
            if isinstance(replace_keys, DataFrame)
            else source_df.select(*replace_keys)
        )
        return merge(
            table,
            source_df,
            keys_df,
            note,
            within,
            regroup=self.number % COMPACTION_INTERVAL == 0,
        )


def latest_record_agg(*columns: Column | str, only_if: Column | None = None) -> Column:
    """Aggregate a record's latest version into a ``latest`` struct of ``time``, ``synced_at`` and ``columns``."""
    record = F.struct("time", "synced_at", *columns)
    return F.max(record if only_if is None else F.when(only_if, record)).alias("latest")


def get_week_partitions_in_range(
    df: DataFrame, before: timedelta, after: timedelta
) -> set[str]:
    """Return the weekly partitions that overlap ``[time - before, time + after]`` for any row."""
    bounds = df.select(
        truncate_to_week(F.col("time") - before).alias("first"),
        truncate_to_week(F.col("time") + after).alias("last"),
    )
    weeks = bounds.selectExpr("explode(sequence(first, last, INTERVAL 7 DAYS)) AS week")
    return collect_partition_names(weeks, F.col("week"))


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> StreamingQuery:
    """Start a query that processes the data available since the checkpoint under ``job_dir``.

    If `TRIGGER_INTERVAL_SETTING` is set, for example to "5 minutes", the query keeps running until it is stopped.
    """
    interval = spark.conf.get(TRIGGER_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{job_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_and_stop_queries(*queries: StreamingQuery) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_stream(
    updates: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    output_table: str,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch's new or changed rows, then return the job's ``output_table``.

    Each batch is materialized first, so the state store is updated only once however often the batch is read. It is
    read back in the caller's session, because adaptive query execution is disabled in the streaming session.
    """
    spark = updates.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(spark):
            process_batch(
                materialize_parquet(batch_df, session=spark),
                MicroBatch(spark, job_dir, batch_id),
            )

    await_and_stop_queries(
        start(
            spark,
            updates.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            ),
            job_dir,
        )
    )
    if not Table(spark, f"{job_dir}/{output_table}").exists:
        materialize_and_process(
            spark.createDataFrame([], updates.schema), BEFORE_FIRST_BATCH
        )
    return Table(spark, f"{job_dir}/{output_table}").read()
