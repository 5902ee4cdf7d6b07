"""Read source data for a run and find the users affected by syncs and identity merges since a previous run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.identity.resolution import resolve_users
from clickloom.operators.dedupe import find_superseded_positions, get_latest_records
from clickloom.operators.joins import (
    MembershipFilter,
    among,
    materialize_distinct_keys,
    lookup,
    semi_join,
)
from clickloom.operators.slicing import is_large_without_skew
from clickloom.scratch import materialize_parquet
from clickloom.sources.schemas import record_id_column
from clickloom.sources.tables import Sources, filter_synced_since


@dataclass(frozen=True)
class IdentityResolvedLogs:
    """Source logs with user IDs resolved through the ``successors`` mapping, or unchanged if there is none."""

    sources: Sources
    successors: DataFrame | None = None

    def resolved(self, df: DataFrame) -> DataFrame:
        return (
            resolve_users(df, self.successors).drop("source_user_id")
            if self.successors
            else df
        )

    def history(self, source: str, users: DataFrame | None = None) -> DataFrame:
        """Return all record versions for ``users`` (default: all users), filtering before identity resolution."""
        df = self.sources.raw(source)
        if users and self.successors:
            previous_ids = among(self.successors, users.toDF("to_user_id")).select(
                "from_user_id"
            )
            df = MembershipFilter(
                materialize_distinct_keys(users.union(previous_ids), users.columns)
            ).of(df)
        return (
            MembershipFilter(users).of(self.resolved(df))
            if users
            else self.resolved(df)
        )

    def records_of(self, source: str, users: DataFrame) -> DataFrame:
        """Return the records whose latest version belongs to ``users``. Older versions may belong to any user.

        The result may include duplicates with the same user and timestamp as the latest version.
        """
        keys = [record_id_column(source)]
        if is_large_without_skew(self.sources.raw(source), *keys):
            superseded = materialize_parquet(
                among(find_superseded_positions(self.history(source), *keys), users)
            )
            return lookup(
                self.history(source, users), superseded, superseded.columns, "left_anti"
            )
        versions = semi_join(
            self.sources.raw(source), self.history(source, users), keys
        )
        return among(self.resolved(get_latest_records(versions, keys)), users)

    def users_synced_since(
        self, source: str, watermark: datetime | None, *, with_losers: bool
    ) -> DataFrame:
        """Return the user IDs of newly synced rows and, if ``with_losers``, of all other versions of those records."""
        df = self.sources.raw(source)
        new_rows = filter_synced_since(df, watermark)
        return self.resolved(
            (
                semi_join(df, new_rows, [record_id_column(source)])
                if with_losers
                else new_rows
            ).select("user_id")
        )

    def users_merged_since(self, source: str, previous_mapping: DataFrame) -> DataFrame:
        """Return the users who gain or lose source rows because the user ID mapping has changed."""
        before, after = (
            mapping.select(
                F.col("from_user_id").alias("user_id"), F.col("to_user_id").alias(side)
            )
            for side, mapping in {
                "before": previous_mapping,
                "after": self.successors,
            }.items()
        )
        remapped = materialize_parquet(
            before.join(after, "user_id", "full").filter("NOT before <=> after")
        )
        affected_ids = F.array(
            F.coalesce("before", "user_id"), F.coalesce("after", "user_id")
        )
        return (
            self.sources.raw(source)
            .select("user_id")
            .join(remapped, "user_id")
            .select(F.explode(affected_ids).alias("user_id"))
        )
