"""Jobs that apply channel rule changes and user erasure requests to existing fact tables."""

from __future__ import annotations

import warnings

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.graphs import find_upstream_nodes
from clickloom.operators.joins import among, union_all
from clickloom.plans.builds import daily_totals
from clickloom.plans.warehouse import ERASED_USERS, FACTS, SESSIONS, Fact, Warehouse
from clickloom.scratch import materialize_parquet
from clickloom.sources.channel_rules import load_channel_rules
from clickloom.sources.tables import Sources
from clickloom.storage.merging import merge


def channel_rules_change_relabel(
    spark: SparkSession, csv_path: str, target_dir: str
) -> DataFrame:
    """Load updated channel rules, apply them to the sessions fact, and flag the sessions whose channel changed.

    Later builds and refreshes of this target require the setting ``channel_source = "rules"``.
    """
    warehouse = Warehouse(spark, target_dir)
    previous_df = (
        warehouse.fact(SESSIONS)
        .read()
        .select("session_id", "user_id", F.col("channel").alias("previous_channel"))
    )
    load_channel_rules(spark, csv_path, target_dir)
    comparison_df = previous_df.join(
        warehouse.relabel().read().select("session_id", "channel"), "session_id"
    )
    return comparison_df.withColumn(
        "relabelled", F.col("channel") != F.col("previous_channel")
    )


def warehouse_user_erasure(
    spark: SparkSession, data_dir: str, requests_path: str, target_dir: str
) -> DataFrame:
    """Permanently erase the users in a Parquet table of ``user_id``, and their previous ids, from the fact tables.

    See `erase_users`. Returns counts of erased rows, remaining rows and remaining users per fact and day.
    """
    warehouse = Warehouse(spark, target_dir)
    erased_counts = erase_users(
        warehouse,
        spark.read.parquet(requests_path),
        Sources(spark, data_dir).migrations(),
    )
    return erasure_report(warehouse, erased_counts)


def erase_users(
    warehouse: Warehouse, requests: DataFrame, migrations: DataFrame
) -> DataFrame:
    """Delete the rows of the requested ids and all ids ever migrated to them. Return counts per fact and day.

    The ids are persisted first, so every later build and refresh excludes them. Affected partitions are
    rewritten. A job never deletes files written by an earlier run, so superseded folders from earlier runs are listed
    in the ``erasure_leftovers`` table, with a warning. Erasure is only complete once those folders have been removed.
    """
    erased_users_table = warehouse.table(ERASED_USERS)
    requested_ids = union_all(
        [
            requests.select("user_id").dropna(),
            *([erased_users_table.read()] if erased_users_table.exists else []),
        ]
    )
    edges = (
        migrations.select("from_user_id", "to_user_id").dropna().toDF("node", "next")
    )
    ids_to_erase = erased_users_table.replace(
        find_upstream_nodes(requested_ids.toDF("node"), edges)
        .toDF("user_id")
        .hint("rebalance")
    ).read()
    matched_df = union_all(
        among(warehouse.fact(fact).read(), ids_to_erase).selectExpr(
            f"'{fact.name}' AS fact", f"date({fact.time}) AS day"
        )
        for fact in FACTS
    )
    erased_counts = materialize_parquet(
        matched_df.groupBy("fact", "day").agg(F.count("*").alias("rows_erased"))
    )
    superseded_folders = []

    def erase_from_fact(fact: Fact) -> None:
        table = warehouse.fact(fact)
        superseded_folders.extend(
            merge(
                table, table.read(()), ids_to_erase, table.note
            ).remove_own_superseded()
        )

    warehouse.for_each_fact(erase_from_fact)
    arrow_table = pa.table({"folder": pa.array(superseded_folders, pa.string())})
    cleanup_table = warehouse.table("erasure_leftovers").replace(
        warehouse.spark.createDataFrame(arrow_table)
    )
    if superseded_folders:
        warnings.warn(
            f"Erased rows may remain in the {len(superseded_folders)} folders listed in {cleanup_table.path}",
            stacklevel=2,
        )
    return erased_counts


def erasure_report(warehouse: Warehouse, erased_counts: DataFrame) -> DataFrame:
    """Combine the counts from `erase_users` with the remaining row and user counts per fact and day."""
    column_mapping = {
        "rows_erased": "rows_erased",
        "rows_left": "row_count",
        "users_left": "user_count",
    }
    grouped = union_all([erased_counts, daily_totals(warehouse)]).groupBy("fact", "day")
    return grouped.agg(
        *(
            F.zeroifnull(F.sum(column)).alias(name)
            for name, column in column_mapping.items()
        )
    )
