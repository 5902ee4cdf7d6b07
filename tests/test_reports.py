"""Tests for reports at the boundaries of log coverage, using manually computed expected results."""

from datetime import date, datetime

from clickloom.functions.times import DAY, EPOCH
from clickloom.quality.volumes import event_volume_anomalies
from clickloom.reports.funnels import funnel_drop_off_pages
from clickloom.reports.traffic import acquisition_channel_value
from tests.comparing import assert_same_rows, tuples
from tests.tables import make_timestamp, make_event, write_tables


def test_volume_anomalies_flag_outage_and_ignore_outlier_timestamps(spark, tmp_path):
    times = [make_timestamp("10:00", day) for day in range(1, 11) for _ in range(30)]
    events = [
        make_event(n, 1, time) | {"synced_at": time} for n, time in enumerate(times)
    ]
    outliers = [make_event(-1, 1, EPOCH), make_event(-2, 1, datetime(2024, 6, 1))]
    data_dir = write_tables(
        tmp_path,
        all_events=events
        + [row | {"synced_at": make_timestamp("10:00", 5)} for row in outliers],
    )
    actual_df = event_volume_anomalies(
        spark, data_dir, as_of=make_timestamp("06:00", 13), weeks=1
    )
    expected = [
        (8, 30, "normal"),
        (9, 30, "normal"),
        (10, 30, "normal"),
        (11, 0, "drop"),
        (12, 0, "drop"),
    ]
    assert_same_rows(
        tuples(actual_df.selectExpr("day(day)", "event_count", "status")), expected
    )


def test_incomplete_cohorts_and_existing_users_are_flagged(spark, tmp_path):
    first_visits = {
        1: make_timestamp("10:00", 1),
        2: make_timestamp("10:00", 1),
        3: make_timestamp("00:00", 25),
    }
    sessions = [
        make_event(0, user_id, time, user_id) for user_id, time in first_visits.items()
    ]
    sessions.append(sessions[0] | {"synced_at": make_timestamp("11:00", 1)})
    orders = [
        make_event(user_id, user_id, time + DAY) | {"revenue_cents": 100 * user_id}
        for user_id, time in first_visits.items()
    ]
    users = [
        {"user_id": 1, "joindate": first_visits[1]},
        {"user_id": 2, "joindate": datetime(2023, 7, 1)},
    ]
    data_dir = write_tables(
        tmp_path, sessions=sessions, order_events=orders, users=users
    )
    cohorts_df = acquisition_channel_value(spark, data_dir)
    assert_same_rows(
        tuples(
            cohorts_df.select(
                "cohort_week", "is_new", "revenue_cents", "observed_days", "is_complete"
            )
        ),
        [
            (date(2024, 2, 26), True, 100, 30, True),
            (date(2024, 2, 26), False, 200, 30, True),
            (date(2024, 3, 25), True, 300, 7, False),
        ],
    )


def test_funnel_drop_off_counts_sessions_without_pageviews(spark, tmp_path):
    cart_events = [
        make_event(n, n, make_timestamp("10:00"), n, "add_to_cart") for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        all_events=cart_events,
        pageviews=[cart_events[0] | {"path": "/cart"}, cart_events[1]],
    )
    actual_df = funnel_drop_off_pages(spark, data_dir).select(
        "path", "has_pageview", "session_count"
    )
    assert_same_rows(
        tuples(actual_df), [("/cart", True, 1), (None, True, 1), (None, False, 1)]
    )
