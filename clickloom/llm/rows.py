"""Scalable row indexing and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import deterministic_uniform, unique_column_name
from clickloom.scratch import materialize_parquet

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
ROW_BITS = 33


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global index sorted by ``order_by``, with each task processing only one range partition.

    Ties are salted with the source partition id to limit skew. Only per-partition counts are collected.
    """
    salt_col = unique_column_name(df, "origin")
    partitioned = (
        df.withColumn(salt_col, F.spark_partition_id())
        .repartitionByRange(*order_by, salt_col)
        .drop(salt_col)
    )
    with_ids = materialize_parquet(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(name, ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return with_ids.withColumn(
        name, long_array(list(offsets))[partition_id] + F.col(name) % 2**ROW_BITS
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by hashing the unique ``key``. Most other rows are filtered out before the sort."""
    uniform = deterministic_uniform(key, F.lit("sample"))
    return (
        df.filter(uniform * df.count() <= 2 * size + 100)
        .orderBy(uniform, key)
        .limit(size)
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>``, sending the values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(str(list(map(int, values)))), "array<bigint>")
