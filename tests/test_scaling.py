"""Scalability tests: hot keys are split across tasks, and scans use column pruning and predicate pushdown."""

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import SECOND
from clickloom.operators import slicing
from clickloom.operators.joins import lookup
from clickloom.operators.range_join import range_join
from clickloom.operators.time_windows import TimedRows
from clickloom.operators.timeline import Timeline
from clickloom.plans.facts import events_fact, pageviews_fact
from clickloom.plans.warehouse import filter_events_after
from clickloom.replays import LAST_RUN
from clickloom.reports.sessions import session_duration_daily
from clickloom.reports.traffic import channel_conversion_report
from clickloom.sources.clean_logs import clean_logs_build
from clickloom.sources.tables import CLEAN_LOGS_DIR_SETTING, Sources
from tests.comparing import assert_same_table, compute_expected, get_query_plan

ROWS, PARTITIONS = 60_000, 32
TIME_DISTRIBUTIONS = {
    "spread over weeks": "id * 60",
    "in one burst": "id / 1000",
    "all at one instant": "0",
}


@pytest.fixture
def cluster(strained):
    """Return a session with shuffle partition coalescing disabled, to simulate a large job."""
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    strained.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    strained.conf.set(slicing.SLICE_ROWS_SETTING, 320)
    return strained


def make_skewed_log(spark, seconds_expr="id", hot_id="-1"):
    """Build an event log in which a third of the rows share one user and one session."""
    return spark.range(ROWS).selectExpr(
        "id AS event_id",
        f"if(id % 3 = 0, {hot_id}, id DIV 10) AS user_id",
        "user_id AS session_id",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, {seconds_expr}) AS time",
        "time AS synced_at",
        "'pageview' AS event_table_name",
    )


def largest_task_share(df):
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("times", TIME_DISTRIBUTIONS)
def test_sessionization_splits_hot_user_across_tasks(cluster, times):
    fact_df = pageviews_fact(make_skewed_log(cluster, TIME_DISTRIBUTIONS[times]))
    assert (
        largest_task_share(fact_df.filter("session_sequence_number > 0"))
        < 3 / PARTITIONS
    )


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_event_numbering_splits_hot_session_across_tasks(cluster, hot_id):
    fact_df = events_fact(make_skewed_log(cluster, hot_id=hot_id))
    assert (
        largest_task_share(fact_df.filter("session_event_sequence > 0"))
        < 3 / PARTITIONS
    )


def test_range_join_splits_hot_user_across_tasks(spark):
    points_df = make_skewed_log(spark).select("user_id", "event_id", "time")
    intervals_df = points_df.selectExpr("user_id", "time AS start").filter(
        "second(start) = 0"
    )
    start = F.col("start")
    joined_df = range_join(
        intervals_df,
        TimedRows(points_df, "event_id"),
        ["user_id"],
        start,
        start + 3600 * SECOND,
    )
    assert largest_task_share(joined_df) < 0.3


def test_slice_count_is_capped(cluster, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 8)
    timeline = Timeline.of(make_skewed_log(cluster), ["user_id"], ["time", "event_id"])
    assert 1 < timeline.hot_rows.select(slicing.SLICE).distinct().count() <= 9


def test_lookup_allows_aqe_skew_join_between_aggregations(cluster):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    events_df = make_skewed_log(cluster)
    joined_df = lookup(events_df, events_df.groupBy("user_id").count(), ["user_id"])
    result_df = joined_df.groupBy("user_id").agg(
        F.max(F.col("event_id") + F.col("count"))
    )
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize(
    ("fact", "log"), [(events_fact, "all_events"), (pageviews_fact, "pageviews")]
)
def test_facts_use_two_shuffles_with_map_side_deduplication(
    spark, sample_dir, fact, log
):
    plan = get_query_plan(fact(Sources(spark, sample_dir).raw(log)))
    assert plan.count("Exchange") == 2
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]


def test_hot_user_does_not_trigger_repeated_deduplication(cluster):
    plan = get_query_plan(pageviews_fact(make_skewed_log(cluster)))
    assert "WindowGroupLimit" not in plan and "Range (" not in plan


def test_events_named_uses_one_scan_and_one_shuffle(strained, sample_dir):
    plan = get_query_plan(Sources(strained, sample_dir).events_named(["add_to_cart"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(session_duration_daily(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<event_id:bigint,time:timestamp_ntz,user_id:bigint,synced_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize("report", [channel_conversion_report, session_duration_daily])
def test_reports_on_stored_clean_logs_skip_deduplication(
    strained, awkward_dir, tmp_path, report
):
    clean_logs_build(strained, awkward_dir, str(tmp_path))
    strained.conf.set(CLEAN_LOGS_DIR_SETTING, str(tmp_path))
    result_df = report(strained, awkward_dir)
    assert "WindowGroupLimit" not in get_query_plan(result_df)
    assert_same_table(result_df, compute_expected(report, awkward_dir))


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir):
    recent_df = filter_events_after(
        Sources(spark, sample_dir).raw("all_events"), LAST_RUN
    )
    assert "GreaterThan(time,2024-03-18T00:00)" in get_query_plan(
        recent_df, "formatted"
    )
