"""Lookup joins against one row per key, structured so that Spark can split skewed partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.slicing import is_large
from clickloom.scratch import materialize_parquet

IDS_PER_PACK = 32
MAX_PACKED_IDS = 2**23


@dataclass(frozen=True)
class MembershipFilter:
    """A null-safe membership test against distinct, materialized keys that avoids shuffling a large table.

    A hash table is many times larger than its IDs, so Spark soon stops broadcasting it and shuffles the whole table
    instead. Packed into short arrays by hash bucket, IDs take little more than 8 bytes each, and up to `MAX_PACKED_IDS`
    are broadcast. Larger key sets, other key types and sessions with broadcasts disabled fall back to `lookup`.
    """

    keys: DataFrame

    def of(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, with the same semantics as `among`."""
        return self._joined(rows, "left_semi")

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row matches a key."""
        return self._joined(rows, "left").select(
            *rows.columns, F.isnotnull("_member").alias(name)
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        member_flag = F.lit(True).alias("_member")
        if not is_large(rows) or not self._pack_count:
            return lookup(
                rows, self.keys.select("*", member_flag), self.keys.columns, how
            )
        [key] = self.keys.columns
        bucket = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self._pack_count))
        packed_keys = self.keys.groupBy(bucket.alias("_pack")).agg(
            F.collect_list(key).alias("_ids"),
            F.bool_or(F.isnull(key)).alias("_has_null"),
            member_flag,
        )
        is_member = F.when(F.isnull(key), F.col("_has_null")).otherwise(
            F.array_contains("_ids", F.col(key))
        )
        return rows.join(
            F.broadcast(packed_keys), (bucket == F.col("_pack")) & is_member, how
        )

    @cached_property
    def _pack_count(self) -> int:
        """Number of hash buckets, or 0 if the keys should not be packed."""
        broadcast_disabled = self.keys.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if broadcast_disabled or [dtype for _, dtype in self.keys.dtypes] != ["bigint"]:
            return 0
        key_count = self.keys.count()
        return key_count // IDS_PER_PACK + 1 if key_count <= MAX_PACKED_IDS else 0


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small; otherwise adaptive query execution (AQE) splits skewed
    partitions of ``rows``. AQE skips the split when an adjacent aggregate or window shares the join's shuffle.
    Null-safe keys give the join its own shuffle, so the split is always available and downstream steps do
    not inherit the skewed partitioning. ``only_if`` is an additional join condition.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    conditions = key_conditions if only_if is None else [*key_conditions, only_if]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def materialize_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys so that Spark knows their actual size and broadcasts them only if small."""
    return materialize_parquet(rows.select(*keys).distinct())


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, using null-safe equality."""
    return lookup(rows, keys, keys.columns, "left_semi")


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys occur in ``other_df``."""
    return among(rows, materialize_distinct_keys(other_df, keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
