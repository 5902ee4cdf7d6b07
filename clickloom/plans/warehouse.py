"""A directory of fact tables and the three strategies for updating them.

A *rebuild* overwrites a fact from the full sources. A *refresh* recomputes the users active since the fact's
high-water mark. A *catch-up* recomputes the users affected by new syncs and identity merges, and matches a rebuild.
Both incremental modes read full user histories, because sequence numbers and sessions depend on all of a user's rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.rules import apply_channel_rules
from clickloom.functions.times import from_iso, timestamp, to_iso, truncate_to_week
from clickloom.identity.resolution import get_latest_migrations
from clickloom.operators.joins import (
    among,
    materialize_distinct_keys,
    lookup,
    union_all,
)
from clickloom.operators.slicing import is_large
from clickloom.plans.facts import events_fact, pageviews_fact, sessions_fact
from clickloom.plans.intake import IdentityResolvedLogs
from clickloom.scratch import resolve_output_dir, working_tables, materialize_parquet
from clickloom.session import run_concurrently, get_shuffle_partitions
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.channel_rules import RULES_TABLE
from clickloom.sources.schemas import SCHEMAS
from clickloom.sources.tables import Sources
from clickloom.storage.layouts import UNPARTITIONED, ByDay, ByWeek, Distributed, Layout
from clickloom.storage.merging import Upsert, merge
from clickloom.storage.table import (
    NULL_PARTITION,
    MetadataFactory,
    Table,
    collect_partition_names,
)

ERASED_USERS = "erased_users"


@dataclass(frozen=True)
class Fact:
    """The definition of a fact table.

    Attributes:
        source: The source table it is built from.
        key: The merge key used for upserts.
        time: The timestamp column used for the high-water mark.
        defined_by: The settings that its rows depend on.
    """

    name: str
    source: str
    key: str
    time: str
    defined_by: tuple[str, ...]


_EVENT_SETTINGS = ("resolve_identities", "funnel_events", "conversion_events")
_PAGEVIEW_SETTINGS = ("resolve_identities", "session_gap_seconds")
_SESSION_SETTINGS = (
    *_EVENT_SETTINGS,
    "conversion_scope",
    "own_domain",
    "attribution_days",
    "channel_source",
)

EVENTS = Fact("events", "all_events", "event_id", "event_time", _EVENT_SETTINGS)
PAGEVIEWS = Fact(
    "pageviews", "pageviews", "pageview_id", "pageview_time", _PAGEVIEW_SETTINGS
)
SESSIONS = Fact(
    "sessions", "sessions", "session_id", "session_start_time", _SESSION_SETTINGS
)
FACTS = (EVENTS, PAGEVIEWS, SESSIONS)


def get_max_time(df: DataFrame, time_column: str = "time") -> datetime | None:
    return df.agg(F.max(time_column)).first()[0]


def filter_events_after(events: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return raw events with a user ID and an event time strictly after the watermark, which excludes late arrivals."""
    return events.filter(
        F.col("user_id").isNotNull() & (F.col("time") > timestamp(watermark))
    )


class Warehouse:
    """Manages the tables under ``target_dir``, which defaults to a new directory in the cluster's shared storage.

    Each fact's metadata records how it was built: its settings, the path of its user ID mapping (``successors``) and,
    if it matches a rebuild, per-source sync watermarks (``sync_marks``). Rows synced at or after those may be missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.target_dir = resolve_output_dir(spark, target_dir)
        self.settings = settings

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.target_dir}/{name}")

    def fact(self, fact: Fact) -> Table:
        return self.table(f"{fact.name}_fact")

    def current(self, fact: Fact) -> Table:
        """Return the fact's table. Raise if it was built with different settings, to avoid mixing incompatible rows."""
        table = self.fact(fact)
        for name, value in self._definition(fact).items():
            if table.note.get(name, value) != value:
                raise ValueError(
                    f"{table.path} was stored with {name} = {table.note[name]}; rebuild it first"
                )
        return table

    def create_views(self) -> None:
        """Register the current snapshot of each fact as a temporary view, such as ``events_fact``."""
        for fact in FACTS:
            self.fact(fact).scan().createOrReplaceTempView(f"{fact.name}_fact")

    def for_each_fact(self, action: Callable[[Fact], object]) -> None:
        """Run ``action`` on events and then on sessions, which depend on them, while pageviews run concurrently."""
        run_concurrently(
            self.spark,
            lambda: (action(EVENTS), action(SESSIONS)),
            lambda: action(PAGEVIEWS),
        )

    def rebuild(self, fact: Fact, sources: Sources) -> Table:
        """Overwrite a fact from the full sources. Session counts depend on the stored events, so build those first."""
        logs, metadata = self._intake(fact, sources)
        metadata["sync_marks"] = self._sync_marks(fact, sources)
        return self._replace(
            fact,
            self.fact(fact),
            self._computed(fact, logs.history(fact.source)),
            metadata,
            sources,
        )

    def rebuild_all(self, sources: Sources) -> None:
        self.for_each_fact(lambda fact: self.rebuild(fact, sources))

    def high_water_mark(self, fact: Fact) -> datetime | None:
        """Return the maximum stored timestamp, reading only the latest partition of a time-partitioned fact."""
        table = self.fact(fact)
        if not table.exists:
            return None
        partitions = sorted(table.folders.keys() - {NULL_PARTITION})
        return get_max_time(
            table.read(
                partitions[-1:] if isinstance(table.layout, ByDay | ByWeek) else None
            ),
            fact.time,
        )

    def refresh(self, fact: Fact, sources: Sources, run: int | None = None) -> Table:
        """Recompute the active users and upsert their rows by key. Without a high-water mark, process all rows.

        If ``run`` is given, merge metrics are saved in the fact's metadata. Run numbers must increase. A fact that
        has already reached this run is skipped, so an interrupted run is safe to retry.
        """
        table = self.current(fact)
        if run is not None and table.note.get("run", run - 1) >= run:
            return table
        (logs, metadata), users = self._intake(fact, sources), None
        with working_tables(self.spark):
            if watermark := self.high_water_mark(fact):
                active_users = logs.resolved(
                    filter_events_after(sources.raw("all_events"), watermark).select(
                        "user_id"
                    )
                )
                users = materialize_distinct_keys(
                    union_all([active_users, *self._merged_users(fact, table, logs)]),
                    ["user_id"],
                )
            fact_df = self._computed(
                fact, logs.history(fact.source, users), users, one_per_event=True
            )

            def build_run_metadata(inserted: int, replaced: int, stored: int) -> dict:
                input_metrics = {
                    "mark": to_iso(watermark),
                    "active_users": users and users.count(),
                }
                merge_metrics = {
                    "rows_inserted": inserted,
                    "rows_replaced": replaced,
                    "rows_stored": stored,
                }
                return metadata | {"run": run, "tally": input_metrics | merge_metrics}

            if not table.exists:
                initial_metadata = (
                    metadata
                    if run is None
                    else lambda row_count: build_run_metadata(row_count, 0, row_count)
                )
                return self._replace(fact, table, fact_df, initial_metadata, sources)
            fact_df = materialize_parquet(fact_df)
            upsert = Upsert.of(
                table,
                fact_df,
                fact.key,
                users or materialize_distinct_keys(fact_df, ["user_id"]),
            )
            return upsert.apply(
                metadata if run is None else build_run_metadata(*upsert.counts())
            )

    def catch_up(self, fact: Fact, sources: Sources) -> Table:
        """Update a fact to match a rebuild by replacing the user histories that changed since its sync watermarks.

        A fact without sync watermarks is rebuilt: either it does not exist or a `refresh` may have missed late rows.
        """
        table = self.current(fact)
        if not (watermarks := table.note.get("sync_marks")):
            return self.rebuild(fact, sources)
        logs, metadata = self._intake(fact, sources)
        metadata["sync_marks"] = self._sync_marks(fact, sources)
        # The events fact is deduplicated per user, so a new version never removes an event from another user.
        synced_users = (
            logs.users_synced_since(
                source, from_iso(watermark), with_losers=source != EVENTS.source
            )
            for source, watermark in watermarks.items()
        )
        with working_tables(self.spark):
            users = materialize_distinct_keys(
                union_all([*synced_users, *self._merged_users(fact, table, logs)]),
                ["user_id"],
            )
            source_df = (
                logs.history(fact.source, users)
                if fact is EVENTS
                else logs.records_of(fact.source, users)
            )
            return merge(
                table,
                materialize_parquet(self._computed(fact, source_df, users)),
                users,
                metadata,
            )

    def catch_up_all(self, sources: Sources) -> None:
        self.for_each_fact(lambda fact: self.catch_up(fact, sources))

    def relabel(self) -> Table:
        """Reapply the loaded channel rules to every stored session, leaving other columns unchanged."""
        table = self.fact(SESSIONS)
        rules = self.table(RULES_TABLE)
        labelled = apply_channel_rules(
            table.read().withColumn("_was", F.col("channel")), rules.read()
        )
        changed = materialize_parquet(
            labelled.filter("channel != _was").drop("_was", "priority")
        )
        metadata = table.note | {
            "channel_source": repr("rules"),
            "rules_version": rules.version,
        }
        return merge(table, changed, changed.select(SESSIONS.key), metadata)

    def _replace(
        self,
        fact: Fact,
        table: Table,
        df: DataFrame,
        metadata: dict | MetadataFactory,
        sources: Sources,
    ) -> Table:
        """Overwrite a fact table. If the source is large and spans few weeks, skip the extra shuffle by week."""
        layout = self._layout(fact)
        source_df = sources.raw(fact.source)
        in_place = False
        if isinstance(layout, ByWeek) and is_large(source_df):
            in_place = layout.writes_in_place(
                collect_partition_names(source_df, truncate_to_week("time"))
            )
        return table.replace(df, metadata, layout, in_place)

    def _computed(
        self,
        fact: Fact,
        source_df: DataFrame,
        users: DataFrame | None = None,
        one_per_event: bool = False,
    ) -> DataFrame:
        """Compute the fact's rows. Erased users are dropped last so older versions of their records cannot reappear."""
        if fact is EVENTS:
            fact_df = events_fact(source_df, self.settings, one_per_event=one_per_event)
        elif fact is PAGEVIEWS:
            fact_df = pageviews_fact(source_df, self.settings)
        else:
            events = self.current(EVENTS).read()
            fact_df = sessions_fact(
                source_df, among(events, users) if users else events, self.settings
            )
            if self.settings.channel_source == "rules":
                fact_df = apply_channel_rules(
                    fact_df, self.table(RULES_TABLE).read()
                ).drop("priority")
        erased_users = self.table(ERASED_USERS)
        return (
            lookup(fact_df, erased_users.read(), ["user_id"], "left_anti")
            if erased_users.exists
            else fact_df
        )

    def _intake(
        self, fact: Fact, sources: Sources
    ) -> tuple[IdentityResolvedLogs, dict]:
        """Return this run's source logs and the fact's metadata. Sessions reuse the events fact's user ID mapping."""
        metadata = self._definition(fact)
        if not self.settings.resolve_identities:
            return IdentityResolvedLogs(sources), metadata
        if fact is SESSIONS:
            metadata["successors"] = self.current(EVENTS).note["successors"]
        else:
            metadata["successors"] = f"user_successors/{uuid.uuid4().hex}"
            get_latest_migrations(sources.migrations()).write.parquet(
                f"{self.target_dir}/{metadata['successors']}"
            )
        return IdentityResolvedLogs(sources, self._successors(metadata)), metadata

    def _successors(self, metadata: dict) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["user_migrations"]).parquet(
            f"{self.target_dir}/{metadata['successors']}"
        )

    def _merged_users(
        self, fact: Fact, table: Table, logs: IdentityResolvedLogs
    ) -> list[DataFrame]:
        source_names = (
            (fact.source, EVENTS.source) if fact is SESSIONS else (fact.source,)
        )
        return [
            logs.users_merged_since(source, self._successors(table.note))
            for source in source_names
            if logs.successors
        ]

    def _sync_marks(self, fact: Fact, sources: Sources) -> dict[str, str | None] | None:
        upstream_watermarks = (
            self.fact(EVENTS).note.get("sync_marks") if fact is SESSIONS else {}
        )
        return (
            None
            if upstream_watermarks is None
            else {
                **upstream_watermarks,
                fact.source: to_iso(sources.sync_mark(fact.source)),
            }
        )

    def _layout(self, fact: Fact) -> Layout:
        by_day = ByDay(fact.time, fact.key)
        distributed = Distributed(
            fact.key, fact.time, get_shuffle_partitions(self.spark)
        )
        layouts = {
            "by_week": ByWeek(fact.time),
            "by_day": by_day,
            "distributed": distributed,
            "published": distributed if fact is EVENTS else by_day,
            "plain": UNPARTITIONED,
        }
        return layouts[self.settings.fact_layout]

    def _definition(self, fact: Fact) -> dict:
        definition = {
            name: repr(getattr(self.settings, name)) for name in fact.defined_by
        }
        if fact is SESSIONS and self.settings.channel_source == "rules":
            definition["rules_version"] = self.table(RULES_TABLE).version
        return definition
