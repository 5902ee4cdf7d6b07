"""Tests for warehouse builds and incremental refreshes across multiple runs against the same target."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.identity.restatement import identity_merge_refresh
from clickloom.plans.builds import warehouse_build_all
from clickloom.plans.corrections import warehouse_user_erasure
from clickloom.plans.late_data import warehouse_late_data_refresh
from clickloom.plans.publishing import warehouse_published_tables
from clickloom.plans.refreshes import events_fact_incremental
from clickloom.plans.runs import warehouse_refresh, warehouse_refresh_restart
from clickloom.plans.warehouse import EVENTS, FACTS, PAGEVIEWS, SESSIONS, Warehouse
from clickloom.replays import CHECK_TIME, LAST_RUN, NEXT_RUN
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULTS
from clickloom.sources.tables import Sources
from clickloom.storage import table as storage
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    compute_expected,
    get_query_plan,
    tuples,
)
from tests.faults import Outage, outage_before_commit
from tests.tables import make_timestamp, make_event, write_tables

IDENTITY_RESOLUTION_SETTINGS = replace(DEFAULTS, resolve_identities=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def sync(spark, tmp_path):
    """Provide a function that appends a file to each given source table and returns the updated sources."""
    return lambda file_name, **tables: Sources(
        spark, write_tables(tmp_path / "sources", file_name, **tables)
    )


def test_late_rows_are_deferred_until_user_has_new_activity(warehouse, sync):
    def sync_and_refresh(file_name, *events):
        fact_df = warehouse.refresh(EVENTS, sync(file_name, all_events=events)).read()
        return sorted(tuples(fact_df.select("event_id", "session_event_sequence")))

    assert sync_and_refresh(
        "first",
        make_event(10, 1, make_timestamp("10:00")),
        make_event(20, 2, make_timestamp("09:45")),
    ) == [(10, 1), (20, 1)]
    new_event = make_event(11, 1, make_timestamp("10:05"))
    late_event = make_event(21, 2, make_timestamp("09:30"))
    boundary_event = make_event(30, 3, make_timestamp("10:00"))
    assert sync_and_refresh("second", new_event, late_event, boundary_event) == [
        (10, 1),
        (11, 2),
        (20, 1),
    ]
    assert sync_and_refresh("third", make_event(22, 2, make_timestamp("11:00"))) == [
        (10, 1),
        (11, 2),
        (20, 2),
        (21, 1),
        (22, 3),
    ]


def test_high_water_mark_decreases_when_latest_row_is_replaced_by_older_duplicate(
    warehouse, sync
):
    older_pageviews = [
        make_event(n, 3, make_timestamp("09:00")) for n in range(100, 2000)
    ]
    warehouse.refresh(
        PAGEVIEWS,
        sync(
            "first",
            pageviews=[make_event(1, 1, make_timestamp("10:00")), *older_pageviews],
        ),
    )
    assert warehouse.high_water_mark(PAGEVIEWS) == make_timestamp("10:00")
    sources = sync(
        "second",
        pageviews=[make_event(1, 2, make_timestamp("08:00"))],
        all_events=[make_event(9, 2, make_timestamp("11:00"))],
    )
    warehouse.refresh(PAGEVIEWS, sources)
    assert warehouse.high_water_mark(PAGEVIEWS) == make_timestamp("09:00")


def test_inactive_users_keep_their_funnel_counts(warehouse, sync):
    for user_id in (1, 2):
        order = make_event(
            user_id,
            user_id,
            make_timestamp("10:00", day=user_id),
            session_id=user_id,
            name="order_submitted",
        )
        sources = sync(f"day{user_id}", sessions=[order], all_events=[order])
        warehouse.refresh(EVENTS, sources)
        fact_df = warehouse.refresh(SESSIONS, sources).read()
    assert_same_rows(
        tuples(fact_df.select("session_id", "funnel_position_3", "is_conversion")),
        [(1, 1, 1), (2, 1, 1)],
    )


@pytest.mark.parametrize(
    ("fact", "change"),
    [
        (EVENTS, {"funnel_events": DEFAULTS.funnel_events[::-1]}),
        (PAGEVIEWS, {"session_gap_seconds": 60}),
        (SESSIONS, {"own_domain": "other.example"}),
    ],
)
def test_refresh_rejects_settings_that_change_fact_definition(
    spark, warehouse, empty_dir, fact, change
):
    sources = Sources(spark, empty_dir)
    warehouse.refresh(EVENTS, sources)
    warehouse.refresh(fact, sources)
    with pytest.raises(ValueError, match=f"{next(iter(change))}.*rebuild"):
        Warehouse(spark, warehouse.target_dir, replace(DEFAULTS, **change)).refresh(
            fact, sources
        )
    Warehouse(
        spark, warehouse.target_dir, replace(DEFAULTS, mobile_gap_seconds=1)
    ).refresh(fact, sources)


@pytest.mark.parametrize(
    ("layout", "column"),
    [("by_week", "week"), ("by_day", "day"), ("distributed", "slice")],
)
def test_refresh_preserves_partition_layout_and_reads_need_no_shuffle_or_join(
    strained, awkward_dir, layout, column
):
    warehouse = Warehouse(strained, settings=replace(DEFAULTS, fact_layout=layout))
    fact_df = events_fact_incremental(
        strained, awkward_dir, warehouse.target_dir, warehouse.settings, LAST_RUN
    )
    assert_same_table(fact_df, compute_expected(events_fact_incremental, awkward_dir))
    fact_df = warehouse.refresh(EVENTS, Sources(strained, awkward_dir)).read()
    assert all(f"/{column}=" in file for file in fact_df.inputFiles())
    assert not re.search("Exchange|Join", get_query_plan(fact_df))


def test_refresh_log_after_retries_matches_uninterrupted_runs(
    spark, warehouse, awkward_dir
):
    outages = {
        LAST_RUN: "pageviews_fact",
        NEXT_RUN: "sessions_fact",
        None: "refresh_log",
    }
    for cutoff, failing_table in outages.items():
        with outage_before_commit(failing_table), pytest.raises(Outage):
            warehouse_refresh(
                spark, awkward_dir, warehouse.target_dir, synced_before=cutoff
            )
        log_df = warehouse_refresh(
            spark, awkward_dir, warehouse.target_dir, synced_before=cutoff
        )
    assert_same_table(log_df, compute_expected(warehouse_refresh_restart, awkward_dir))
    row_counts = [(fact.name, warehouse.fact(fact).read().count()) for fact in FACTS]
    assert_same_rows(
        tuples(log_df.filter("run = 3").select("fact", "rows_stored")), row_counts
    )


def test_refresh_log_counts_rows_of_rebuilt_fact_with_duplicate_keys(
    spark, warehouse, sync
):
    duplicate_events = [
        make_event(event_id, user_id, make_timestamp("10:00"))
        for event_id, user_id in [(1, 1), (1, 2), (2, 3), (2, 4)]
    ]
    warehouse.rebuild(EVENTS, sync("first", all_events=duplicate_events))
    sources = sync("second", all_events=[make_event(3, 1, make_timestamp("11:00"))])
    log_df = warehouse_refresh(spark, sources.data_dir, warehouse.target_dir)
    assert tuples(log_df.filter("fact = 'events'")) == [
        (1, "events", make_timestamp("10:00"), 1, 1, 1, 4)
    ]


def assert_matches_full_rebuild(warehouse, data_dir):
    rebuilt = Warehouse(warehouse.spark, settings=warehouse.settings)
    rebuilt.rebuild_all(Sources(warehouse.spark, data_dir))
    for fact in FACTS:
        assert_same_table(
            warehouse.fact(fact).read(), rebuilt.fact(fact).read().toArrow()
        )


def test_refresh_by_sync_time_matches_full_rebuild_from_any_initial_state(
    spark, sample_dir, awkward_dir
):
    def check_late_data_refresh(data_dir, setup_job, cutoffs, settings=DEFAULTS):
        warehouse = Warehouse(spark, settings=settings)
        for cutoff in cutoffs:
            setup_job(spark, data_dir, warehouse.target_dir, settings, cutoff)
        warehouse_late_data_refresh(spark, data_dir, warehouse.target_dir, settings)
        assert_matches_full_rebuild(warehouse, data_dir)

    run_concurrently(
        spark,
        lambda: check_late_data_refresh(
            sample_dir, warehouse_late_data_refresh, [make_timestamp("00:00", 11)]
        ),
        lambda: check_late_data_refresh(
            awkward_dir, warehouse_late_data_refresh, [make_timestamp("00:00", 3), None]
        ),
        lambda: check_late_data_refresh(
            awkward_dir,
            warehouse_late_data_refresh,
            [make_timestamp("00:00", 5), NEXT_RUN],
            IDENTITY_RESOLUTION_SETTINGS,
        ),
        lambda: check_late_data_refresh(
            awkward_dir, warehouse_refresh, [LAST_RUN, None]
        ),
    )


@pytest.mark.parametrize("update", [Warehouse.refresh, Warehouse.catch_up])
def test_identity_merge_without_new_events_updates_all_facts_after_retry(
    spark, tmp_path, sync, update
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), IDENTITY_RESOLUTION_SETTINGS
    )
    rows = [
        make_event(1, 1, make_timestamp("10:00"), 1, "order_submitted"),
        make_event(2, 2, make_timestamp("10:10"), 2),
    ]
    warehouse.rebuild_all(sync("first", all_events=rows, pageviews=rows, sessions=rows))
    sources = sync("second", user_migrations=[{"from_user_id": 1, "to_user_id": 2}])
    with outage_before_commit("sessions_fact"), pytest.raises(Outage):
        warehouse.for_each_fact(lambda fact: update(warehouse, fact, sources))
    warehouse.for_each_fact(lambda fact: update(warehouse, fact, sources))
    sessions_df = (
        warehouse.fact(SESSIONS)
        .read()
        .select("user_id", "session_sequence_num", "is_conversion")
    )
    assert_same_rows(tuples(sessions_df), [(2, 1, 1), (2, 2, 0)])
    assert_matches_full_rebuild(warehouse, sources.data_dir)


def test_pageview_restatement_includes_new_rows_and_identity_merges(
    spark, warehouse, sync
):
    sources = sync(
        "first",
        pageviews=[
            make_event(1, 1, make_timestamp("10:00")),
            make_event(2, 2, make_timestamp("10:10")),
            make_event(3, 3, make_timestamp("10:00")),
        ],
    )
    identity_merge_refresh(spark, sources.data_dir, warehouse.target_dir)
    sync(
        "second",
        pageviews=[make_event(4, 3, make_timestamp("09:00"))],
        user_migrations=[{"from_user_id": 2, "to_user_id": 1}],
    )
    result_df = identity_merge_refresh(spark, sources.data_dir, warehouse.target_dir)
    expected = [
        (1, 1, 1, 0, 1, False),
        (2, 2, 1, 0, 2, True),
        (3, 3, 3, 1, 1, True),
        (4, 3, 3, 0, 1, False),
    ]
    assert_same_rows(tuples(result_df), expected)


def test_published_tables_return_current_rows_and_prune_partitions(
    spark, warehouse, sync
):
    def sync_and_publish(file_name, rows):
        data_dir = sync(file_name, all_events=rows, pageviews=rows).data_dir
        warehouse_published_tables(
            spark, data_dir, warehouse.target_dir, database="shop"
        )
        return {fact: set(warehouse.fact(fact).folders.values()) for fact in FACTS}

    dirs_before = sync_and_publish(
        "first", [make_event(n, n, make_timestamp("10:00", n)) for n in range(1, 9)]
    )
    dirs_after = sync_and_publish(
        "second", [make_event(8, 8, make_timestamp("11:00", 8))]
    )
    assert [len(dirs_before[fact] - dirs_after[fact]) for fact in FACTS] == [1, 1, 0]
    event_df = spark.sql("SELECT event_time FROM shop.events_fact WHERE event_id = 8")
    assert (
        tuples(event_df) == [(make_timestamp("11:00", 8),)]
        and spark.table("shop.pageviews_fact").count() == 8
    )
    assert re.search(
        r"PartitionFilters: .*\(slice#\d+ = \d\)", get_query_plan(event_df, "formatted")
    )


@pytest.fixture
def erase(spark, tmp_path, warehouse, sync):
    """Build the fact tables and return a function that erases user 3.

    User 3 has earlier IDs through the migrations 1 -> 2 -> 3. Record 9 was reassigned from user 4 to user 3.
    """
    rows = [make_event(n, n, make_timestamp("10:00"), n) for n in (1, 2, 3, 4)]
    rows += [
        make_event(9, 4, make_timestamp("08:00"), 9),
        make_event(9, 3, make_timestamp("09:00"), 9),
    ]
    migrations = [{"from_user_id": n, "to_user_id": n + 1} for n in (1, 2, 3)]
    sources = sync(
        "first",
        all_events=rows,
        pageviews=rows,
        sessions=rows,
        user_migrations=migrations,
    )
    warehouse.rebuild_all(sources)
    spark.sql("SELECT 3L AS user_id").write.parquet(f"{tmp_path}/requests")
    return lambda: warehouse_user_erasure(
        spark, sources.data_dir, f"{tmp_path}/requests", warehouse.target_dir
    )


def test_erased_users_are_purged_from_all_fact_files_and_not_reingested(
    warehouse, sync, erase
):
    assert_same_rows(
        tuples(erase().drop("day")),
        [("events", 4, 2, 1), ("pageviews", 4, 1, 1), ("sessions", 4, 1, 1)],
    )
    warehouse.catch_up_all(
        sync("second", all_events=[make_event(10, 1, make_timestamp("12:00"))])
    )
    files = Path(warehouse.target_dir).glob("*_fact/*/*/*.parquet")
    assert {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
    } == {4}
    assert tuples(warehouse.fact(PAGEVIEWS).read().select("pageview_id")) == [(4,)]


def test_erasure_reports_directories_from_previous_runs_without_deleting_them(
    warehouse, erase, monkeypatch
):
    monkeypatch.setattr(storage, "_written_by_this_run", set())
    with pytest.warns(UserWarning, match="3 folders"):
        erase()
    assert all(
        Path(leftover_dir).is_dir()
        for (leftover_dir,) in tuples(warehouse.table("erasure_leftovers").read())
    )


def test_full_build_stores_data_quality_results_and_is_queryable(
    spark, warehouse, awkward_dir
):
    warehouse_build_all(spark, awkward_dir, warehouse.target_dir, as_of=CHECK_TIME)
    assert warehouse.table("source_key_tests").read().filter("NOT passed").count() > 0
    assert warehouse.table("source_freshness").read().count() == 4
    results_df = warehouse.table("fact_unique_tests").read()
    failing_key_count = warehouse.table("fact_key_failures").read().count()
    assert tuples(results_df.filter("NOT passed").select("fact", "failures")) == [
        ("events", failing_key_count)
    ]
    warehouse.create_views()
    assert (
        spark.sql(
            "SELECT event_id FROM events_fact GROUP BY ALL HAVING count(*) > 1"
        ).count()
        == failing_key_count
    )
