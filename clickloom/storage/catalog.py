"""Publish tables to the catalog so that they can be queried by name from Spark SQL."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from clickloom.storage.layouts import Distributed
from clickloom.storage.table import NULL_PARTITION, Table


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def publish(table: Table, name: str) -> None:
    """Atomically point the database-qualified view ``name`` at the current version of a partitioned table.

    The version is registered as an external Parquet table ``<name>_v<version>_<id>``, so no files are copied, and none
    are deleted when earlier versions are dropped. For a hash-distributed table, the view includes a predicate relating
    ``slice`` to the key, which lets Spark prune to a single partition when a query filters on the key.
    """
    spark, layout = table.spark, table.layout
    versioned_name = f"{name}_v{table.version}_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"CREATE TABLE {versioned_name} ({table.scan(()).schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({layout.column}) LOCATION {_quote_sql_string(table.path)}"
    )
    partition_specs = [
        f"PARTITION ({layout.column} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}) LOCATION {_quote_sql_string(location)}"
        for value, location in table.folders.items()
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {versioned_name} ADD {' '.join(partition_specs)}")
    where_clause = (
        f"WHERE {layout.column} = {layout.slice_sql}"
        if isinstance(layout, Distributed)
        else ""
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT * FROM {versioned_name} {where_clause}"
    )
    spark.sql(f"ALTER VIEW {name} AS SELECT * FROM {versioned_name} {where_clause}")

    database, _, view = name.lower().rpartition(".")
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{view}_v*'").collect():
        existing_name = f"{database}.{row.tableName}"
        if (
            re.fullmatch(rf"{view}_v\d+_[0-9a-f]{{8}}", row.tableName)
            and existing_name != versioned_name.lower()
        ):
            spark.sql(f"DROP TABLE {existing_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
