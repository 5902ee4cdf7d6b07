"""Streaming jobs that maintain the fact tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import SECOND, truncate_to_week
from clickloom.identity.resolution import resolve_users, filter_valid_migrations
from clickloom.operators.joins import (
    among,
    materialize_distinct_keys,
    lookup,
    union_all,
)
from clickloom.operators.sessionize import build_session_fragments, merge_into_sessions
from clickloom.plans.facts import (
    EVENTS_FACT_COLUMNS,
    SESSION_COLUMN_RENAMES,
    USER_EVENT_KEYS,
    funnel_count_columns,
    label_events,
    sequence_events,
    sequence_sessions,
    with_funnel_counts,
)
from clickloom.scratch import resolve_output_dir, materialize_parquet
from clickloom.session import get_shuffle_partitions
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources, filter_usable
from clickloom.storage.layouts import ByWeek, Distributed
from clickloom.storage.table import Table, partition_name, collect_partition_names
from clickloom.streaming.batches import (
    BEFORE_FIRST_BATCH,
    MicroBatch,
    latest_record_agg,
    run_stream,
    get_week_partitions_in_range,
)

SESSION_KEYS = ["user_id", "session_id"]


def stream_events_fact(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the events fact table from a stream, resequencing sessions that get late or corrected events.

    Each record updates two state keys, one for its event and one for its session. Both track the session and week of
    every version seen in ``places``.
    """
    sequence = F.col("session_event_sequence")

    def upsert_events(updates: DataFrame, batch: MicroBatch) -> None:
        fact, weeks = batch.table("fact"), None
        events = label_events(
            updates.select("key.event_id", "latest.*").dropna(subset=["event_id"]),
            settings,
        )
        if fact.exists:
            weeks, affected_events = _read_affected_events(fact, updates)
            offsets = affected_events.groupBy(*SESSION_KEYS).agg(
                (F.min("stored_as") - 1).alias("passed")
            )
            sequenced = sequence_events(
                union_all(
                    [events, affected_events.join(events, "event_id", "left_anti")]
                )
            )
            resequenced = lookup(sequenced, offsets, SESSION_KEYS)
            resequenced = resequenced.withColumn(
                "session_event_sequence", sequence + F.zeroifnull("passed")
            )
            changed = resequenced.filter(~sequence.eqNullSafe(F.col("stored_as")))
        else:
            changed = sequence_events(events)
        batch.merge(
            fact,
            ByWeek("event_time"),
            changed.select(*EVENTS_FACT_COLUMNS),
            ["event_id"],
            weeks,
        )

    is_event_key = F.col("of_event")
    state_key = F.struct(
        F.when(is_event_key, F.col("event_id")).alias("event_id"),
        F.when(~is_event_key, F.struct(*SESSION_KEYS)),
    )
    # A batch is often a single file. Repartition so that one task does not do all the partial aggregation.
    event_stream = (
        Sources(spark, data_dir)
        .stream("all_events")
        .repartition("event_id", "time", "synced_at")
    )
    exploded = event_stream.withColumn("of_event", F.explode(F.lit([True, False])))
    updates = exploded.groupBy(state_key.alias("key")).agg(
        latest_record_agg(*SESSION_KEYS, "event_table_name", only_if=is_event_key),
        F.collect_set(
            F.struct(*SESSION_KEYS, truncate_to_week("time").alias("week"))
        ).alias("places"),
    )
    return run_stream(
        updates,
        f"{resolve_output_dir(spark, target_dir)}/stream_events_fact",
        upsert_events,
        "fact",
    )


def stream_pageview_sessions(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize a pageview stream by inactivity gap, merging sessions that a late pageview connects.

    Hits are deduplicated by id, user and time. New hits are merged with the user's existing sessions that start close
    enough to be within the gap, so earlier hits are never sessionized again.
    """
    gap = settings.session_gap_seconds

    def upsert_sessions(hits: DataFrame, batch: MicroBatch) -> None:
        table = batch.table("sessions")
        fragments = build_session_fragments(hits, ["user_id"], gap)
        weeks = None
        max_duration = table.note.get("longest_seconds", 0)
        if table.exists:
            weeks = get_week_partitions_in_range(
                hits, before=(max_duration + gap + 1) * SECOND, after=(gap + 1) * SECOND
            )
            candidate_sessions = among(
                table.read(weeks), materialize_distinct_keys(hits, ["user_id"])
            )
            fragments = union_all(
                [fragments, candidate_sessions.withColumnRenamed("hit_count", "size")]
            )
        sessions = (
            merge_into_sessions(fragments, ["user_id"], gap)
            .drop("session_index")
            .withColumnRenamed("size", "hit_count")
        )
        sessions = materialize_parquet(sessions)
        max_duration = max(
            max_duration, sessions.agg(F.max("duration_seconds")).first()[0] or 0
        )
        batch.merge(
            table,
            ByWeek("start_time"),
            sessions,
            ["user_id"],
            weeks,
            longest_seconds=max_duration,
        )

    hits = (
        filter_usable(Sources(spark, data_dir).stream("pageviews"))
        .select("event_id", "user_id", "time")
        .distinct()
    )
    return run_stream(
        hits,
        f"{resolve_output_dir(spark, target_dir)}/stream_pageview_sessions",
        upsert_sessions,
        "sessions",
    )


def stream_sessions_fact(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each session's funnel counts and conversion flag, whether the session or its events arrive first.

    A session is recomputed when a version of it arrives, or when an in-scope event moves into or out of it. A full
    table scan is needed only when a session loses an event and has no other update in the batch.
    """
    sources = Sources(spark, data_dir)
    week = truncate_to_week("time").alias("week")
    is_in_scope = F.col("event_table_name").isin(*settings.funnel_events) | F.lit(
        settings.conversion_scope == "all"
    )
    columns = [
        "session_id",
        "user_id",
        "session_start_time",
        *funnel_count_columns(settings),
        "is_conversion",
    ]

    def upsert_sessions(updates: DataFrame, batch: MicroBatch) -> None:
        fact = batch.table("fact")
        session_weeks = updates.select(F.inline("places"))
        weeks = collect_partition_names(session_weeks, F.col("week"))
        events = updates.filter("event IS NOT NULL AND size(places) > 0").select(
            "event.event_id", "latest.*"
        )
        scoped_events = label_events(events.filter(is_in_scope), settings)
        events_table = batch.merge(
            batch.table("events"),
            ByWeek("event_time"),
            scoped_events,
            events.select(*USER_EVENT_KEYS),
            weeks,
        )

        session_updates = updates.filter("session IS NOT NULL")
        sessions = (
            session_updates.filter("latest IS NOT NULL")
            .select("latest.*")
            .withColumnsRenamed(SESSION_COLUMN_RENAMES)
        )
        sessions = sessions.select(*columns[:3])
        if fact.exists:
            session_ids = session_weeks.select("session_id").dropna()
            unmatched_ids = materialize_parquet(
                session_ids.subtract(session_updates.select("session"))
            )
            if not unmatched_ids.isEmpty():
                sessions = sessions.union(
                    among(fact.read(), unmatched_ids).select(*sessions.columns)
                )
                weeks = None
        session_events = among(
            events_table.read(weeks),
            materialize_distinct_keys(sessions, ["session_id"]),
        )
        fact_df = with_funnel_counts(sessions, session_events, settings).select(
            *columns
        )
        batch.merge(fact, ByWeek("session_start_time"), fact_df, ["session_id"], weeks)

    events = sources.stream("all_events")
    session_key = F.col("session_id").alias("session")
    session_week = F.struct("session_id", week)
    is_record = F.lit(True).alias("is_copy")
    state_inputs = [
        events.select(
            "*",
            F.struct(*USER_EVENT_KEYS).alias("event"),
            F.when(is_in_scope, session_week).alias("place"),
            is_record,
        ),
        events.filter(is_in_scope & F.isnotnull("session_id")).select(
            session_key, session_week.alias("place")
        ),
        sources.stream("sessions").select(
            *SESSION_KEYS,
            "time",
            "synced_at",
            session_key,
            session_week.alias("place"),
            is_record,
        ),
    ]
    latest = latest_record_agg(
        *SESSION_KEYS, "event_table_name", only_if=F.col("is_copy")
    )
    updates = (
        union_all(state_inputs)
        .groupBy("event", "session")
        .agg(latest, F.collect_set("place").alias("places"))
    )
    return run_stream(
        updates,
        f"{resolve_output_dir(spark, target_dir)}/stream_sessions_fact",
        upsert_sessions,
        "fact",
    )


def stream_identity_restatement(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply a stream of identity merges to existing sessions, reassigning them to their new user and resequencing.

    Sessions are partitioned by user. An id's sessions can only be stored under that id or one of its past or current
    migration ``targets``.
    """
    sources = Sources(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, target_dir)}/stream_identity_restatement"
    layout = Distributed(
        "user_id", "user_id", get_shuffle_partitions(spark), skewed=True
    )
    bootstrap = MicroBatch(spark, job_dir, BEFORE_FIRST_BATCH)
    if not bootstrap.table("sessions").exists:
        sessions = sources.clean("sessions").withColumnsRenamed(SESSION_COLUMN_RENAMES)
        unresolved = sessions.selectExpr(
            "session_id", "user_id AS source_user_id", "user_id", "session_start_time"
        )
        bootstrap.merge(
            bootstrap.table("sessions"),
            layout,
            sequence_sessions(unresolved),
            ["session_id"],
            None,
        )

    def restate_sessions(migrations: DataFrame, batch: MicroBatch) -> None:
        table = batch.table("sessions")
        affected_ids = migrations.select(
            F.explode(F.array_append("targets", F.col("from_user_id"))).alias("user_id")
        )
        users = materialize_distinct_keys(affected_ids, ["user_id"])
        partitions = collect_partition_names(users, table.layout.partition())
        resolved = resolve_users(
            among(table.read(partitions), users),
            migrations.select("from_user_id", "latest.to_user_id"),
        )
        batch.merge(
            table, layout, sequence_sessions(resolved), ["session_id"], partitions
        )

    migrations = (
        filter_valid_migrations(sources.stream("user_migrations"))
        .groupBy("from_user_id")
        .agg(
            F.max(F.struct("time", "to_user_id")).alias("latest"),
            F.collect_set("to_user_id").alias("targets"),
        )
    )
    return run_stream(migrations, job_dir, restate_sessions, "sessions")


def _read_affected_events(
    fact: Table, updates: DataFrame
) -> tuple[set[str], DataFrame]:
    """Return the weekly partitions a batch affects and the existing events in them that may need resequencing.

    If a session receives a record, the state lists all of its weeks. A session that only loses an event is read from
    that event's week onward. The null partition sorts last, as do the events without a timestamp that it holds.
    """
    session_weeks = updates.select(
        F.isnull("key.event_id").alias("is_whole"), F.inline("places")
    )
    week = partition_name(F.col("week"))
    aggs = (
        F.bool_or("is_whole").alias("is_whole"),
        F.collect_set(week).alias("weeks"),
        F.min(week).alias("since"),
    )
    sessions = materialize_parquet(session_weeks.groupBy(*SESSION_KEYS).agg(*aggs))
    known_weeks = sessions.select("is_whole", F.explode("weeks")).distinct().collect()
    later_weeks = {
        name
        for name in fact.folders
        for is_complete, since in known_weeks
        if not is_complete and name > since
    }
    weeks = later_weeks | {name for _, name in known_weeks}
    existing_events = fact.scan(weeks).withColumnRenamed(
        "session_event_sequence", "stored_as"
    )
    affected_events = lookup(
        existing_events,
        sessions.select(*SESSION_KEYS, "since"),
        SESSION_KEYS,
        "left_semi",
        week >= F.col("since"),
    )
    return weeks, materialize_parquet(affected_events.drop("week"))
