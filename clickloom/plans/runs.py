"""Restartable scheduled refreshes of all three facts, with a run log of merge metrics."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import from_iso
from clickloom.plans.warehouse import EVENTS, FACTS, Fact, Warehouse
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources
from clickloom.storage.table import Table

LOG_SCHEMA = (
    "run int, fact string, mark timestamp_ntz, active_users bigint, "
    "rows_inserted bigint, rows_replaced bigint, rows_stored bigint"
)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    synced_before: datetime | None = None,
) -> DataFrame:
    """Run one scheduled refresh (initial or incremental) of all three facts and return the stored run log.

    A run is complete only once it is logged. After an interruption, the next call resumes the same run and skips
    completed facts. Log entries are copied from each fact's metadata, so the two stay consistent.
    """
    warehouse = Warehouse(spark, target_dir, settings)
    sources = Sources(spark, data_dir, synced_before)
    run_log = warehouse.table("refresh_log")
    run = run_log.note.get("run", 0) + 1
    warehouse.for_each_fact(lambda fact: warehouse.refresh(fact, sources, run))
    entries = [_build_log_entry(fact, warehouse.fact(fact), run) for fact in FACTS]
    entries_df = spark.createDataFrame(pa.Table.from_pylist(entries), LOG_SCHEMA)
    return run_log.replace(
        (run_log.read().union(entries_df) if run_log.exists else entries_df).hint(
            "rebalance"
        ),
        note={"run": run},
    ).read()


def warehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    cutoffs: tuple[datetime, ...],
    stopped_run: int = 2,
) -> DataFrame:
    """Simulate failure recovery with a schedule in which one run stops after the events fact and is restarted.

    On a new target, there is one run per sync cutoff and a final run over all data.
    """
    target_dir = Warehouse(spark, target_dir).target_dir
    for run, cutoff in enumerate((*cutoffs, None), start=1):
        if run == stopped_run:
            Warehouse(spark, target_dir, settings).refresh(
                EVENTS, Sources(spark, data_dir, cutoff), run
            )
        run_log = warehouse_refresh(spark, data_dir, target_dir, settings, cutoff)
    return run_log


def _build_log_entry(fact: Fact, table: Table, run: int) -> dict:
    if table.note["run"] != run:
        raise RuntimeError(
            f"{table.path} is ahead of the refresh log; the two must be kept together"
        )
    metrics = table.note["tally"]
    return {"run": run, "fact": fact.name, **metrics, "mark": from_iso(metrics["mark"])}
