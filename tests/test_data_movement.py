"""Tests that builds and merges minimize shuffles and writes of full rows. All rows are synthetic."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickloom.operators import joins
from clickloom.operators.slicing import SLICE_ROWS_SETTING
from clickloom.plans import facts
from clickloom.plans.intake import IdentityResolvedLogs
from clickloom.plans.warehouse import EVENTS, PAGEVIEWS, Warehouse
from clickloom.scratch import materialize_parquet
from clickloom.sources.exports import load_new_files
from clickloom.sources.schemas import TRACKER_LOGS
from clickloom.sources.tables import Sources
from clickloom.storage import merging
from clickloom.storage.layouts import ByDay
from clickloom.storage.table import Table
from tests.comparing import assert_same_rows, get_query_plan, tuples
from tests.tables import make_timestamp, make_event, make_df, write_tables


@pytest.fixture
def writes(monkeypatch):
    """Record every DataFrame written as Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def count_shuffles_with_column(column, *dfs):
    """Count the shuffles in the query plans whose input includes the column."""
    plans = "\n".join(get_query_plan(df, "formatted") for df in dfs)
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plans))


def make_pageviews(session, start, end):
    return session.range(start, end).selectExpr(
        "xxhash64(id) AS event_id",
        "id % 10 AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 3)) AS time",
        f"time + make_dt_interval(0, 0, {start}) AS synced_at",
        f"'from {start}' AS title",
    )


@pytest.mark.parametrize("owners", [[], [(1,)], [(1,), (2,), (None,)]])
def test_upsert_matches_on_key_regardless_of_affected_users(strained, tmp_path, owners):
    schema = "id long, user_id long, value string"
    unchanged_rows = [(3, 1, "old"), (3, 2, "old"), (4, None, "old")]
    existing_rows = [
        (1, 1, "old"),
        (1, 2, "old"),
        (2, None, "old"),
        (None, 2, "old"),
        *unchanged_rows,
    ]
    new_rows = [(key, 1, "new") for key in (1, 2, 5, None)]
    table = Table(strained, str(tmp_path)).replace(
        make_df(strained, schema, existing_rows)
    )
    upsert = merging.Upsert.of(
        table,
        make_df(strained, schema, new_rows),
        "id",
        make_df(strained, "user_id long", owners),
    )
    assert upsert.counts() == (1, 3, 7)
    assert_same_rows(tuples(upsert.apply().read()), unchanged_rows + new_rows)


def test_upsert_above_broadcast_threshold_does_not_shuffle_full_rows(
    strained, tmp_path, writes
):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = Table(strained, str(tmp_path)).replace(make_pageviews(strained, 0, 30_000))
    updates_df = make_pageviews(strained, 1, 40_000)
    merging.Upsert.of(
        table,
        materialize_parquet(updates_df),
        "event_id",
        materialize_parquet(updates_df.select("user_id").distinct()),
    ).apply()
    assert count_shuffles_with_column("title", *writes) == 0
    assert dict(tuples(table.read().groupBy("title").agg(F.count("*")))) == {
        "from 0": 1,
        "from 1": 39_999,
    }


def test_first_logged_run_writes_fact_table_once(spark, awkward_dir, writes):
    table = Warehouse(spark).refresh(PAGEVIEWS, Sources(spark, awkward_dir), run=1)
    assert sum("pageview_session_id" in df.columns for df in writes) == 1
    assert table.note["tally"]["rows_inserted"] == table.read().count() > 0


@pytest.fixture
def even(strained):
    """Return a Spark session that treats tables as large but detects no hot keys."""
    strained.conf.set(SLICE_ROWS_SETTING, 1_000_000)
    return strained


def test_deduplicating_by_event_id_adds_no_shuffle(spark, even, sample_dir):
    event_dfs = (
        Sources(session, sample_dir).raw("all_events") for session in (spark, even)
    )
    expected_df, actual_df = (
        facts.events_fact(df, one_per_event=True) for df in event_dfs
    )
    assert count_shuffles_with_column("event_id", actual_df) == 2
    assert_same_rows(tuples(actual_df), tuples(expected_df))


@pytest.mark.parametrize(("weeks", "shuffles"), [(3, 0), (40, 2)])
def test_weekly_partitioning_shuffles_only_for_long_date_ranges(
    even, tmp_path, writes, weeks, shuffles
):
    warehouse = Warehouse(even)
    for run in (1, 2):
        rows = [
            make_event(
                100 * run + n,
                1,
                make_timestamp("10:00") + timedelta(weeks=n, minutes=run),
            )
            for n in range(weeks)
        ]
        table = warehouse.refresh(
            EVENTS, Sources(even, write_tables(tmp_path, f"run{run}", all_events=rows))
        )
    assert count_shuffles_with_column("week", *writes) == shuffles
    assert (len(table.folders), table.read().count()) == (weeks, 2 * weeks)


def test_stored_and_scratch_tables_are_compressed_with_zstd(spark, tmp_path):
    scratch_df = materialize_parquet(make_pageviews(spark, 0, 100))
    stored_df = (
        Table(spark, str(tmp_path))
        .replace(scratch_df, layout=ByDay("time", "event_id"))
        .read()
    )
    footers = (
        pq.read_metadata(file.removeprefix("file://"))
        for file in scratch_df.inputFiles() + stored_df.inputFiles()
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_loaded_exports_are_compressed_with_zstd(spark, tmp_path):
    for log_name in TRACKER_LOGS:
        (tmp_path / log_name).mkdir()
        (tmp_path / log_name / "day.json").write_text(
            '{"event_id": 1, "session_id": 1, "synced_at": "2024-03-01T10:00:00"}'
        )
    load_new_files(spark, str(tmp_path), f"{tmp_path}/loaded")
    footers = map(pq.read_metadata, tmp_path.glob("loaded/*/outcome=*/*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 3


def test_large_event_log_is_deduplicated_and_sequenced_in_one_shuffle(
    spark, even, sample_dir
):
    expected_df, actual_df = (
        facts.events_fact(Sources(session, sample_dir).raw("all_events"))
        for session in (spark, even)
    )
    assert count_shuffles_with_column("event_id", actual_df) == 1
    assert_same_rows(tuples(actual_df), tuples(expected_df))


def test_filtering_records_by_user_does_not_shuffle_full_rows(even, tmp_path, writes):
    even.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    versions = [
        (1, 1, make_timestamp("09:00")),
        (1, 2, make_timestamp("10:00")),
        (2, 2, None),
        (2, 1, make_timestamp("10:00")),
        (3, None, None),
    ]
    sources = Sources(
        even,
        write_tables(
            tmp_path, pageviews=[make_event(*version) for version in versions]
        ),
    )
    user_records_df = IdentityResolvedLogs(sources).records_of(
        "pageviews", materialize_parquet(make_df(even, "user_id long", [(1,), (None,)]))
    )
    assert count_shuffles_with_column("title", user_records_df, *writes) == 0
    assert_same_rows(
        tuples(user_records_df.select("event_id", "user_id")), [(2, 1), (3, None)]
    )


def test_full_pageview_rows_are_shuffled_once(spark, even, sample_dir, writes):
    expected_df, actual_df = (
        facts.pageviews_fact(Sources(session, sample_dir).raw("pageviews"))
        for session in (spark, even)
    )
    assert count_shuffles_with_column("title", actual_df, *writes) == 1
    assert_same_rows(tuples(actual_df), tuples(expected_df))


def test_skewed_user_id_does_not_materialize_full_pageview_rows(
    spark, strained, sample_dir, writes
):
    strained.conf.set(SLICE_ROWS_SETTING, 64)
    pageview_dfs = (
        Sources(session, sample_dir).raw("pageviews") for session in (spark, strained)
    )
    skewed_dfs = (
        df.withColumn("user_id", F.expr("if(user_id % 3 = 0, 7, user_id)"))
        for df in pageview_dfs
    )
    expected_df, actual_df = map(facts.pageviews_fact, skewed_dfs)
    assert "_slice" in get_query_plan(actual_df) and not any(
        "title" in df.columns for df in writes
    )
    assert_same_rows(tuples(actual_df), tuples(expected_df))


def test_skewed_pageview_id_is_partially_deduplicated_before_shuffle(
    strained, sample_dir, writes
):
    strained.conf.set(SLICE_ROWS_SETTING, 64)
    pageviews_df = Sources(strained, sample_dir).raw("pageviews")
    fact_df = facts.pageviews_fact(
        pageviews_df.withColumn("event_id", F.expr("if(event_id % 3 = 0, 7, event_id)"))
    )
    assert (
        "row_number(), 1, Partial"
        in get_query_plan([*writes, fact_df][0]).split("Exchange")[-1]
    )


def test_funnel_counts_add_no_shuffle_of_sessions(even, sample_dir):
    sources = Sources(even, sample_dir)
    fact_df = facts.sessions_fact(
        sources.raw("sessions"),
        facts.prepare_events_for_counts(sources.raw("all_events")),
    )
    assert count_shuffles_with_column("landing_page", fact_df) == 2


def test_upsert_by_day_with_mostly_new_ids_joins_without_shuffling_existing_rows(
    strained, tmp_path, writes
):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = merging.upsert_by_day(
        Table(strained, str(tmp_path)), make_pageviews(strained, 0, 20_000), "event_id"
    )
    writes.clear()
    merging.upsert_by_day(table, make_pageviews(strained, 19_990, 40_000), "event_id")
    assert count_shuffles_with_column("title", *writes) == 2
    assert dict(tuples(table.read().groupBy("title").agg(F.count("*")))) == {
        "from 0": 19_990,
        "from 19990": 20_010,
    }


def test_rebuild_shuffles_full_pageview_rows_once_and_sessions_twice(
    even, sample_dir, writes
):
    Warehouse(even).rebuild_all(Sources(even, sample_dir))
    assert [
        count_shuffles_with_column(column, *writes)
        for column in ("title", "landing_page", "week")
    ] == [1, 2, 0]


@pytest.fixture
def cramped(strained):
    """Return a Spark session whose target task size fits only a few hundred wide rows."""
    strained.conf.set(SLICE_ROWS_SETTING, 64)
    strained.conf.set("spark.sql.shuffle.partitions", 2)
    strained.conf.set("spark.clickloom.taskBytes", 200_000)
    return strained


def max_rows_per_task(df, computed_column):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col(computed_column) >= 0).alias("size")
    )
    return partition_sizes_df.agg(F.max("size")).first()[0]


def make_log(session, empty_dir, table_name, num_rows):
    df = make_pageviews(session, 0, num_rows).withColumns(
        {
            "user_id": F.expr("event_id % 1000"),
            "session_id": F.col("event_id"),
            "event_table_name": F.lit("click"),
        }
    )
    empty_source_df = Sources(session, empty_dir).raw(table_name)
    return materialize_parquet(
        joins.union_all([empty_source_df, df]).select(empty_source_df.columns)
    )


@pytest.mark.parametrize("size", [3_000, 12_000])
def test_task_size_stays_bounded_as_pageviews_grow(cramped, empty_dir, size):
    fact_df = facts.pageviews_fact(make_log(cramped, empty_dir, "pageviews", size))
    assert max_rows_per_task(fact_df, "session_index") < 800


def test_full_pageview_rows_are_sorted_once(even, sample_dir):
    plan = get_query_plan(
        facts.pageviews_fact(Sources(even, sample_dir).raw("pageviews")), "formatted"
    )
    assert len(re.findall(r"\) Sort\nInput .*\btitle#", plan)) == 1


def test_refresh_above_broadcast_threshold_shuffles_only_pageviews_of_affected_users(
    even, tmp_path, writes
):
    even.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    warehouse = Warehouse(even)
    first_batch = [make_event(n, n, make_timestamp("10:00")) for n in (1, 2, 3)]
    warehouse.refresh(
        PAGEVIEWS, Sources(even, write_tables(tmp_path, "first", pageviews=first_batch))
    )
    writes.clear()
    second_batch = [make_event(2, 1, make_timestamp("10:10"))]
    sources = Sources(
        even,
        write_tables(
            tmp_path, "second", pageviews=second_batch, all_events=second_batch
        ),
    )
    fact_df = (
        warehouse.refresh(PAGEVIEWS, sources)
        .read()
        .select("pageview_id", "user_id", "session_sequence_number")
    )
    assert count_shuffles_with_column("title", *writes) == 1
    assert_same_rows(tuples(fact_df), [(1, 1, 1), (2, 1, 2), (3, 3, 1)])


@pytest.mark.parametrize(
    "ids", [[], [None], [0, -5], [None, *range(0, 300, 3)], list(range(200))]
)
def test_membership_filter_is_exact_below_and_above_packed_id_limit(
    even, monkeypatch, ids
):
    even.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_PACKED_IDS", 150)
    id_filter = joins.MembershipFilter(make_df(even, "id long", [(n,) for n in ids]))
    values = [None, None, 0, *range(-9, 400)]
    df = make_df(even, "id long", [(n,) for n in values])
    assert ("Broadcast" in get_query_plan(id_filter.of(df))) == (
        len(ids) <= 150
    ) or not ids
    assert_same_rows(tuples(id_filter.of(df)), [(n,) for n in values if n in ids])
    assert_same_rows(
        tuples(id_filter.marked(df, "found")), [(n, n in ids) for n in values]
    )


@pytest.mark.parametrize("size", [8_000, 24_000])
def test_task_size_stays_bounded_as_events_grow(cramped, empty_dir, size):
    fact_df = facts.events_fact(make_log(cramped, empty_dir, "all_events", size))
    assert max_rows_per_task(fact_df, "session_event_sequence") < 2_500


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_stage_sessions_bounds_task_size_without_sorting_before_shuffle(
    cramped, empty_dir, size
):
    staged_df = facts.stage_sessions(make_log(cramped, empty_dir, "sessions", size))
    assert "Sort" not in get_query_plan(staged_df).split("Exchange")[-1]
    assert max_rows_per_task(staged_df, "session_sequence_num") < 600
