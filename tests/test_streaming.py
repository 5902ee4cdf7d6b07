"""Tests that streaming output is independent of row order, batch boundaries and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.functions.times import SECOND, WEEK
from clickloom.jobs import JOBS
from clickloom.sources.tables import MAX_BYTES_PER_TRIGGER_SETTING
from clickloom.storage.layouts import UNPARTITIONED, ByWeek
from clickloom.storage.table import Table
from clickloom.streaming.batches import (
    COMPACTION_INTERVAL,
    TRIGGER_INTERVAL_SETTING,
    MicroBatch,
)
from clickloom.streaming.facts import stream_events_fact, stream_pageview_sessions
from clickloom.streaming.monitors import (
    stream_funnel_hourly,
    stream_paid_touch_conversions,
)
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    compute_expected,
    get_query_plan,
    tuples,
)
from tests.faults import outage_before_commit
from tests.tables import (
    make_timestamp,
    make_edge_case_tables,
    make_event,
    make_df,
    write_tables,
)

TIMESTAMPED_SCHEMA = "id long, time timestamp_ntz"

# Maps each job to its streaming sources and the last table it writes in a micro-batch.
STREAMS = {
    "stream_events_fact": (["all_events"], "fact"),
    "stream_pageview_sessions": (["pageviews"], "sessions"),
    "stream_sessions_fact": (["all_events", "sessions"], "fact"),
    "stream_identity_restatement": (["user_migrations"], "sessions"),
    "stream_funnel_hourly": (["all_events"], "counts"),
    "stream_channel_daily": (["sessions"], "counts"),
    "stream_paid_touch_conversions": (["all_events", "sessions"], "matches"),
}


def check_interrupted_delivery(spark, data_dir, job_name):
    job, (streaming_sources, last_table), target_dir = (
        JOBS[job_name],
        STREAMS[job_name],
        str(data_dir / "target"),
    )
    tables = make_edge_case_tables(seed=3)

    def write_batch(index):
        return write_tables(
            data_dir,
            f"part{index}",
            **{source: tables[source][index::3] for source in streaming_sources},
        )

    write_tables(
        data_dir,
        "static",
        **{
            table: rows
            for table, rows in tables.items()
            if table not in streaming_sources
        },
    )
    job(spark, write_batch(0), target_dir)
    with outage_before_commit(f"{job_name}/{last_table}"), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        job(spark, write_batch(1), target_dir)
    assert_same_table(
        job(spark, write_batch(2), target_dir), compute_expected(job, str(data_dir))
    )


def test_late_pageview_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(file_name, *pageviews):
        sessions_df = stream_pageview_sessions(
            spark, write_tables(tmp_path, file_name, pageviews=pageviews), str(tmp_path)
        )
        return sorted(
            tuples(sessions_df.select("start_time", "hit_count", "duration_seconds"))
        )

    first_view = make_event(1, 1, make_timestamp("10:00"))
    last_view = make_event(2, 1, make_timestamp("11:00"))
    assert ingest_and_get_sessions("first", first_view, last_view) == [
        (make_timestamp("10:00"), 1, 0),
        (make_timestamp("11:00"), 1, 0),
    ]
    assert ingest_and_get_sessions(
        "second", make_event(3, 1, make_timestamp("10:30")), first_view
    ) == [(make_timestamp("10:00"), 3, 3600)]


def test_reassigned_event_resequences_session_without_rewriting_unchanged_partitions(
    spark, tmp_path
):
    target_dir = str(tmp_path / "target")
    initial_events = [
        make_event(1, 1, make_timestamp("10:00", 5)),
        make_event(2, 1, make_timestamp("10:00", 12)),
        make_event(3, 1, make_timestamp("09:00")),
        make_event(4, 1, None),
    ]
    files_before = stream_events_fact(
        spark, write_tables(tmp_path, "first", all_events=initial_events), target_dir
    ).inputFiles()
    reassigned_event = make_event(1, 2, make_timestamp("10:02", 5))
    fact_df = stream_events_fact(
        spark,
        write_tables(tmp_path, "second", all_events=[reassigned_event]),
        target_dir,
    )
    actual = tuples(fact_df.select("event_id", "user_id", "session_event_sequence"))
    assert_same_rows(actual, [(1, 2, 1), (2, 1, 2), (3, 1, 1), (4, 1, 3)])
    assert [
        "week=2024-02-26" in file
        for file in set(files_before) & set(fact_df.inputFiles())
    ] == [True]


def check_old_partitions_are_never_opened(spark, data_dir, job_name):
    """Verify partition pruning by corrupting the first batch's output while processing other users and weeks."""
    job, (streaming_sources, last_table), target_dir = (
        JOBS[job_name],
        STREAMS[job_name],
        data_dir / "target",
    )
    slice_users = tuples(
        spark.range(100)
        .selectExpr("pmod(hash(id), 8) AS slice", "id")
        .groupBy("slice")
        .agg({"id": "min"})
    )
    user_ids = [user_id for _, user_id in slice_users]
    paid_utm = {"utm_source": "bing", "utm_medium": "cpc"}
    rows = [
        make_event(
            user_id,
            user_id,
            make_timestamp("10:00") + 5 * n * WEEK,
            user_id,
            "order_submitted",
        )
        | paid_utm
        for n, user_id in enumerate(user_ids[:4])
    ]
    rows = [
        row | {"from_user_id": row["user_id"], "to_user_id": user_ids[4 + n]}
        for n, row in enumerate(rows)
    ]
    write_tables(
        data_dir, "static", sessions=[] if "sessions" in streaming_sources else rows
    )

    job(
        spark,
        write_tables(data_dir, "part0", **dict.fromkeys(streaming_sources, rows[:1])),
        str(target_dir),
    )
    old_partitions = (
        "week=2024-02-26",
        f"slice={slice_users[0][0]}",
        f"slice={slice_users[4][0]}",
    )
    original_contents = {
        file: file.read_bytes()
        for partition in old_partitions
        for file in target_dir.rglob(f"{partition}/*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    for index in (1, 2, 3):
        write_tables(
            data_dir,
            f"part{index}",
            **dict.fromkeys(streaming_sources, rows[index : index + 1]),
        )
    result_df = job(spark, str(data_dir), str(target_dir))
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert_same_table(result_df, compute_expected(job, str(data_dir)))
    table = Table(spark, f"{target_dir}/{job_name}/{last_table}")
    assert original_contents and table.note["batch"] == 4 and len(table.folders) == 4
    assert "Exchange" not in get_query_plan(result_df)


def test_batches_in_one_weekly_partition_are_compacted_into_one_file(spark, tmp_path):
    for batch_id in range(COMPACTION_INTERVAL - 3, COMPACTION_INTERVAL + 1):
        batch = MicroBatch(spark, str(tmp_path), batch_id)
        batch_df = make_df(
            spark, TIMESTAMPED_SCHEMA, [(batch_id, make_timestamp("10:00"))]
        )
        table = batch.merge(batch.table("rows"), ByWeek("time"), batch_df, ["id"], None)
    assert (
        table.read().count(),
        len(table.folders),
        len(table.read().inputFiles()),
    ) == (4, 1, 1)


def test_duplicates_on_both_sides_produce_one_match_without_join_explosion(
    spark, tmp_path
):
    timestamps = [make_timestamp("10:00") + n * SECOND for n in range(100_000)]
    sessions = [
        make_event(0, 1, timestamp) | {"utm_source": "bing", "utm_medium": "cpc"}
        for timestamp in timestamps
    ]
    orders = [
        make_event(7, 1, timestamp + SECOND / 4, name="order_submitted")
        for timestamp in timestamps
    ]
    matches_df = stream_paid_touch_conversions(
        spark, write_tables(tmp_path, sessions=sessions, all_events=orders)
    )
    assert tuples(matches_df) == [(1, 1, 7, 0.25)]


def test_backfilled_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for n, file_name in enumerate(["recent", "backfill"]):
        write_tables(
            tmp_path,
            file_name,
            all_events=[make_event(n, 1, make_timestamp("10:15"), name="add_to_cart")],
        )
        if file_name == "backfill":
            os.utime(tmp_path / "all_events.parquet" / "backfill.parquet", (0, 0))
        counts_df = stream_funnel_hourly(spark, str(tmp_path), str(tmp_path))
    assert tuples(counts_df) == [(make_timestamp("10:00"), 1, 2, 1)]


def test_stream_processes_files_in_bounded_batches_until_stopped(strained, tmp_path):
    strained.conf.set(TRIGGER_INTERVAL_SETTING, "100 milliseconds")
    strained.conf.set(MAX_BYTES_PER_TRIGGER_SETTING, "1")
    for n in range(2):
        write_tables(
            tmp_path,
            f"part{n}",
            all_events=[make_event(n, 1, make_timestamp("10:15"), name="add_to_cart")],
        )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_funnel_hourly, strained, str(tmp_path), str(tmp_path)
        )
        while not (strained.streams.active or future.done()):
            sleep(0.1)
        for query in strained.streams.active:
            try:
                query.processAllAvailable()
            finally:
                query.stop()
    assert tuples(future.result()) == [(make_timestamp("10:00"), 1, 2, 1)]
    assert Table(strained, f"{tmp_path}/stream_funnel_hourly/counts").note == {
        "batch": 1
    }


def test_merge_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = MicroBatch(spark, "", 5).merge(
        Table(spark, str(tmp_path)), UNPARTITIONED, spark.range(1), ["id"], None
    )
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        MicroBatch(spark, "", 0).merge(
            table, UNPARTITIONED, spark.range(1), ["id"], None
        )
