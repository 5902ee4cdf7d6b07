"""Read the source tables, raw or deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.times import timestamp
from clickloom.operators.dedupe import get_latest_records
from clickloom.sources.schemas import LOGS, SCHEMAS, TRACKER_LOGS, record_id_column
from clickloom.storage.table import Table

CATALOG_PREFIX = "catalog:"
LOADED_PREFIX = "loaded:"
LOADED, RAW_LINE = "loaded", "raw_line"
CLEAN_LOGS_DIR_SETTING = "spark.clickloom.cleanLogsDir"
MAX_BYTES_PER_TRIGGER_SETTING = "spark.clickloom.maxBytesPerTrigger"

# By default, a file stream skips new files timestamped over a week before the newest one, which can drop backfills.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Sources:
    """Reader for the ``<name>.parquet`` tables under ``data_dir``, each a single file or a directory.

    A ``data_dir`` of the form ``catalog:<database>`` reads the tables of that database instead. With
    ``loaded:<folder>``, the tracker's logs are read from the `load_exports` output in that directory.

    ``synced_before`` is an exclusive cutoff on the sync time of log rows. It pins a scheduled run to a snapshot of
    the growing logs, so that all of its steps and any retries read the same data.
    """

    spark: SparkSession
    data_dir: str
    synced_before: datetime | None = None

    def raw(self, name: str) -> DataFrame:
        """Read a table as synced, without deduplication."""
        if self._database:
            df = self.spark.table(f"{self._database}.{name}")
        elif self._is_loaded(name):
            df = read_ingested_rows(self.spark, self._folder, name).filter(
                F.col("outcome") == LOADED
            )
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self._folder}/{name}.parquet"
            )
        df = _conform_to_schema(df, name)
        if self.synced_before and name in LOGS:
            return df.filter(F.col("synced_at") < timestamp(self.synced_before))
        return df

    def migrations(self) -> DataFrame:
        """Read the identity merges. They have no sync time, so ``synced_before`` filters on event time."""
        df = self.raw("user_migrations")
        return (
            df.filter(F.col("time") < timestamp(self.synced_before))
            if self.synced_before
            else df
        )

    def sync_span(self, log: str) -> tuple[datetime | None, datetime | None]:
        """Return the log's first and last sync times. Unlike event times, they are unaffected by device clock skew."""
        return tuple(self.raw(log).agg(F.min("synced_at"), F.max("synced_at")).first())

    def sync_mark(self, log: str) -> datetime | None:
        """Return the sync watermark for rows not yet read. It is inclusive because the last sync may be incomplete."""
        _, last_sync = Sources(self.spark, self.data_dir).sync_span(log)
        return last_sync and min(last_sync, self.synced_before or last_sync)

    def latest(self, log: str) -> DataFrame:
        """Return the latest version of each record, even if its user id or time is null."""
        return get_latest_records(self.raw(log), [record_id_column(log)])

    def clean(self, log: str, **derived: Column) -> DataFrame:
        """Drop rows with a null user id or time, then return the latest version of each record for analysis.

        ``derived`` columns are computed before the shuffle so that their large input columns can be pruned from it.
        """
        if clean_table := self._stored_clean(log):
            return clean_table.read().withColumns(derived)
        return get_latest_records(
            filter_usable(self.raw(log)).withColumns(derived), [record_id_column(log)]
        )

    def events_where(self, condition: Column) -> DataFrame:
        """Return matching clean events. A retry can change an event, so the filter is applied after deduplication."""
        return self.clean("all_events").filter(condition)

    def events_named(self, names: Sequence[str]) -> DataFrame:
        return self.events_where(F.col("event_table_name").isin(*names))

    def stream(self, name: str) -> DataFrame:
        """Read the raw table as a file stream. The brace glob allows the path to be a single file too."""
        reader = self.spark.readStream.options(**ALL_FILES_OPTIONS)
        if max_bytes := self.spark.conf.get(MAX_BYTES_PER_TRIGGER_SETTING, None):
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        if self._database:
            return _conform_to_schema(reader.table(f"{self._database}.{name}"), name)
        if self._is_loaded(name):
            ingested_df = reader.schema(_ingested_schema(name)).parquet(
                f"{self._folder}/{name}"
            )
            return _conform_to_schema(
                ingested_df.filter(F.col("outcome") == LOADED), name
            )
        return reader.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{{{name}.parquet}}", recursiveFileLookup=True
        )

    @property
    def _database(self) -> str | None:
        return (
            self.data_dir.removeprefix(CATALOG_PREFIX)
            if str(self.data_dir).startswith(CATALOG_PREFIX)
            else None
        )

    @property
    def _folder(self) -> str:
        return str(self.data_dir).removeprefix(LOADED_PREFIX)

    def _is_loaded(self, name: str) -> bool:
        return name in TRACKER_LOGS and str(self.data_dir).startswith(LOADED_PREFIX)

    def _stored_clean(self, log: str) -> Table | None:
        clean_logs_dir = self.spark.conf.get(CLEAN_LOGS_DIR_SETTING, None)
        return (
            open_clean_log_table(self.spark, clean_logs_dir, log)
            if clean_logs_dir and not self.synced_before
            else None
        )


def open_clean_log_table(spark: SparkSession, base_dir: str, log: str) -> Table:
    return Table(spark, f"{base_dir}/clean_{log}")


def read_ingested_rows(spark: SparkSession, base_dir: str, log: str) -> DataFrame:
    """Read all rows ingested from a log's export files, with their ``outcome``."""
    return spark.read.schema(_ingested_schema(log)).parquet(f"{base_dir}/{log}")


def filter_synced_since(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep rows synced at or after a `Sources.sync_mark` watermark, or all rows if it is None (the log was empty)."""
    return df.filter(F.col("synced_at") >= timestamp(watermark)) if watermark else df


def is_usable() -> Column:
    """Return a predicate matching log rows with a non-null ``user_id`` and ``time``."""
    return F.expr("user_id IS NOT NULL AND time IS NOT NULL")


def filter_usable(df: DataFrame) -> DataFrame:
    return df.filter(is_usable())


def _ingested_schema(log: str) -> StructType:
    return (
        StructType(list(SCHEMAS[log])).add(RAW_LINE, "string").add("outcome", "string")
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns and cast them to their types. Selecting first makes a missing column an error."""
    return df.selectExpr(*SCHEMAS[name].names).to(SCHEMAS[name])
