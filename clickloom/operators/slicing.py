"""Skew handling: range-partition the rows of hot keys into slices small enough for one task to sort.

A window sends all rows of a key to one task, and adaptive query execution cannot split it. Hot keys are
therefore detected on a hash sample and split at the sample's quantiles. The boundaries follow the data
distribution, so they also handle a burst within one minute or rows that all share a timestamp. Results do
not depend on the boundaries: the sample only determines how work is distributed, and every row is processed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from clickloom.functions.values import flag
from clickloom.scratch import materialize_checkpoint
from clickloom.session import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.clickloom.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Inputs small enough to sort in one task, such as micro-batches, skip sampling unless SLICE_ROWS_SETTING is set.
ONE_TASK_BYTES = 16 * 2**20
SAMPLES_PER_SLICE = 16
MAX_CUTS = 16_384

TASK_BYTES_SETTING = "spark.clickloom.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20
# Approximate in-memory sizes: overhead per row, bytes per field, and extra bytes per string field.
ROW_BYTES, FIELD_BYTES, TEXT_BYTES = 40, 8, 24

IS_HOT, SLICE = "_is_hot", "_slice"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class KeyProfile:
    """Sample-based statistics: the estimated row count and the ``xxhash64`` of each hot key."""

    size: int
    hot_hashes: list[int]


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add `IS_HOT` and a `SLICE` index that increases with ``order_by`` per hot key. Add neither if no key is hot.

    The last column of ``order_by`` is the row id. Sampling on it lets Spark push the filter down to the
    scan, below any deduplication by that id. Slices grow as needed to keep the number of hot keys and
    of boundaries at or below `MAX_CUTS`, which bounds what is collected here and what callers broadcast.

    Also returns the estimated row count, or 0 for a small input.
    """
    if not is_large(df):
        return df, 0
    stride, samples_per_slice = _get_sampling_params(df)
    id_hash = F.xxhash64(order_by[-1])
    sample = materialize_checkpoint(
        df.filter(id_hash % stride == 0)
        .select(*keys, *order_by)
        .repartition(order_by[-1])
    )

    # The predicate on the first key column is redundant, but Spark can push it below a per-user deduplication.
    hashes = {"key": F.xxhash64(*keys), "first_column": F.xxhash64(keys[0])}
    sample_count, hot_keys = _find_hot_keys(
        sample.withColumns(hashes), samples_per_slice
    )
    if not hot_keys:
        return df, sample_count * stride

    is_hot = reduce(
        and_,
        (
            hash_col.isin([row[name] for row in hot_keys])
            for name, hash_col in hashes.items()
        ),
    )
    helper_cols = {
        IS_HOT: is_hot,
        "_position": F.struct(
            hashes["key"].alias("key"), sort_key(order_by).alias("place")
        ),
    }
    downsample_factor = math.ceil(
        sum(row.size for row in hot_keys) / (MAX_CUTS * samples_per_slice)
    )
    hot_sample = (
        sample.withColumns(helper_cols)
        .filter(IS_HOT)
        .filter(id_hash % (stride * downsample_factor) == 0)
    )
    boundaries = _compute_slice_boundaries(hot_sample, samples_per_slice)
    return (
        _with_slice_index(df.withColumns(helper_cols), boundaries).drop("_position"),
        sample_count * stride,
    )


def spread(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition roughly ``size`` rows by ``keys`` so that each partition can be sorted or grouped in memory.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. On a large log,
    tasks therefore exceed their memory, and every sort in them spills all its rows to disk.
    """
    spark = df.sparkSession
    bytes_per_row = ROW_BYTES + sum(
        FIELD_BYTES + TEXT_BYTES * isinstance(field.dataType, StringType)
        for field in df.schema
    )
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, None) or DEFAULT_TASK_BYTES)
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_waves = math.ceil(size * bytes_per_row / task_bytes / parallelism)
    return (
        df.repartition(num_waves * parallelism, *keys)
        if num_waves > 1
        else df.repartition(*keys)
    )


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` should be profiled before choosing a plan; see `ONE_TASK_BYTES`."""
    return (
        bool(df.sparkSession.conf.get(SLICE_ROWS_SETTING, None))
        or _estimate_size_bytes(df) > ONE_TASK_BYTES
    )


def is_large_without_skew(df: DataFrame, key: str) -> bool:
    return is_large(df) and not profile_keys(df, key).hot_hashes


def profile_keys(df: DataFrame, key: str) -> KeyProfile:
    """Estimate the row count and find hot keys. Samples rows rather than ids to also detect skew from duplicates."""
    stride, samples_per_slice = _get_sampling_params(df)
    hashes = dict.fromkeys(("key", "first_column"), F.xxhash64(key))
    sample = df.select(key).sample(1 / stride, seed=0).withColumns(hashes)
    sample_count, hot_keys = _find_hot_keys(sample, samples_per_slice)
    return KeyProfile(sample_count * stride, [row.key for row in hot_keys])


def sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order_by`` columns, ascending with nulls last."""
    return F.struct(
        *(
            field
            for name in order_by
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )


def _get_sampling_params(df: DataFrame) -> tuple[int, int]:
    """Return the sampling stride (input rows per sampled row) and the number of samples per slice."""
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, None) or DEFAULT_SLICE_ROWS
    )
    stride = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    return stride, rows_per_slice // stride


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _find_hot_keys(sample: DataFrame, samples_per_slice: int) -> tuple[int, list[Row]]:
    """Return the sample's row count and the hot keys with their sample counts.

    A key is hot if it fills a slice and is at least half the size of an average partition.
    """
    key_counts = sample.rollup("key").agg(
        F.count("*").alias("size"), F.max("first_column").alias("first_column")
    )
    top_counts = (
        key_counts.filter(F.col("size") >= samples_per_slice)
        .orderBy(F.desc("size"), "key")
        .limit(MAX_CUTS)
        .collect()
    )
    if not top_counts:
        return 0, []
    grand_total, *candidates = top_counts
    threshold = grand_total.size / get_shuffle_partitions(sample.sparkSession) / 2
    return grand_total.size, [row for row in candidates if row.size >= threshold]


def _compute_slice_boundaries(sample: DataFrame, samples_per_slice: int) -> list[str]:
    """Return the sorted upper bounds of the slices, serialized as JSON so that any column type round-trips."""
    rank = F.row_number().over(Window.partitionBy("_position.key").orderBy("_position"))
    ranked_df = sample.select(
        "_position.key",
        rank.alias("rank"),
        F.to_json("_position", _LOSSLESS_JSON_OPTIONS),
    )
    boundary_rows = (
        ranked_df.filter(F.col("rank") % samples_per_slice == 0)
        .limit(MAX_CUTS)
        .collect()
    )
    return [boundary for _, _, boundary in sorted(boundary_rows)]


def _with_slice_index(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Set each hot row's slice index to the number of boundaries below its ``_position``.

    Uses a binary search with one projection per bit.
    """
    boundaries_type = ArrayType(df.schema["_position"].dataType)
    df = df.withColumn(SLICE, F.when(F.col(IS_HOT), 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            boundaries_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        df = df.withColumn(
            SLICE, 2 * F.col(SLICE) + flag(F.get(midpoints, SLICE) < F.col("_position"))
        )
    return df
