"""Tests for the pageviews, events and sessions fact tables against hand-computed results."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickloom.plans.facts import events_fact, pageviews_fact, sessions_fact
from clickloom.settings import DEFAULTS, Settings
from tests.comparing import assert_same_rows, tuples
from tests.tables import make_timestamp, make_event, make_source_df


def test_gap_of_exactly_thirty_minutes_does_not_start_new_session(any_session):
    pageviews = [
        make_event(101, 1, make_timestamp("10:00:00")),
        make_event(102, 1, make_timestamp("10:30:00")),
        make_event(104, 1, make_timestamp("11:00:01")),
        make_event(103, 1, make_timestamp("11:00:01")),
        make_event(105, 1, make_timestamp("11:09:00")),
        make_event(105, 1, make_timestamp("11:10:00")),
        make_event(201, 2, make_timestamp("23:50:00")),
        make_event(202, 2, make_timestamp("00:05:00", day=2)),
        make_event(301, 3, make_timestamp("10:00:00.100")),
        make_event(302, 3, make_timestamp("10:30:00.900")),
        make_event(401, None, make_timestamp("10:00:00")),
        make_event(402, 1, None),
    ]
    fact_df = pageviews_fact(make_source_df(any_session, "pageviews", pageviews))
    session_columns = (
        "session_index",
        "session_sequence_number",
        "session_first_pageview_id",
        "session_last_pageview_id",
    )
    duration = F.col("session_end_epoch") - F.col("session_start_epoch")
    assert_same_rows(
        tuples(
            fact_df.select(
                "pageview_id",
                *session_columns,
                duration,
                F.left("pageview_session_id", F.lit(8)),
            )
        ),
        [
            (101, 0, 1, 101, 102, 1800, "eca26941"),
            (102, 0, 2, 101, 102, 1800, "eca26941"),
            (103, 1, 1, 103, 105, 599, "ea66c06c"),
            (104, 1, 2, 103, 105, 599, "ea66c06c"),
            (105, 1, 3, 103, 105, 599, "ea66c06c"),
            (201, 0, 1, 201, 202, 900, "8303abbb"),
            (202, 0, 2, 201, 202, 900, "8303abbb"),
            (301, 0, 1, 301, 302, 1800, "2dd6b418"),
            (302, 0, 2, 301, 302, 1800, "2dd6b418"),
            (401, *[None] * 6),
            (402, *[None] * 6),
        ],
    )


def test_string_ids_and_extra_columns_pass_through(any_session):
    pageviews_df = make_source_df(
        any_session,
        "pageviews",
        [make_event(n, 1, make_timestamp(f"1{n}:00")) for n in range(9)],
    )
    string_ids = {
        column: F.concat(F.lit("id-"), column) for column in ("event_id", "user_id")
    }
    fact_df = pageviews_fact(
        pageviews_df.withColumns({**string_ids, "theme": F.lit("dark")}),
        Settings(session_gap_seconds=3600),
    )
    actual_df = fact_df.select(
        "session_first_pageview_id", "session_last_pageview_id", "theme"
    ).distinct()
    assert tuples(actual_df) == [("id-0", "id-8", "dark")]


def test_event_id_shared_by_two_users_is_deduplicated_only_with_one_per_event(spark):
    events_df = make_source_df(
        spark,
        "all_events",
        [
            make_event(1, 1, make_timestamp("10:00")),
            make_event(1, 2, make_timestamp("10:01")),
            make_event(2, 1, None),
        ],
    )
    columns = "event_id", "user_id", "session_event_sequence"
    assert_same_rows(
        tuples(events_fact(events_df).select(*columns)),
        [(1, 1, 1), (1, 2, 1), (2, 1, 2)],
    )
    assert_same_rows(
        tuples(events_fact(events_df, one_per_event=True).select(*columns)),
        [(1, 2, 1), (2, 1, 2)],
    )


NO_COUNTS = (None, None, None, None, 0)


@pytest.mark.parametrize(
    ("scope", "wanted"),
    [
        ("funnel", [(2, 0, 1, 1, 1), (1, 0, 0, 0, 0), NO_COUNTS, NO_COUNTS, NO_COUNTS]),
        (
            "all",
            [
                (2, 0, 1, 1, 1),
                (1, 0, 0, 1, 1),
                (0, 0, 0, 1, 1),
                (0, 0, 0, 0, 0),
                NO_COUNTS,
            ],
        ),
    ],
)
def test_funnel_counts_respect_conversion_scope(spark, scope, wanted):
    event_sequences = [
        ["add_to_cart", "add_to_cart", "order_submitted"],
        ["add_to_cart", "account_created"],
        ["account_created"],
        ["pageview"],
        [],
    ]
    session_events = [
        (session_id, name)
        for session_id, names in enumerate(event_sequences)
        for name in names
    ]
    events_df = make_source_df(
        spark,
        "all_events",
        [
            make_event(n, 1, make_timestamp("10:00"), *session_event)
            for n, session_event in enumerate(session_events)
        ],
    )
    sessions_df = make_source_df(
        spark,
        "sessions",
        [{"session_id": n, "user_id": 1} for n in range(len(event_sequences))],
    )
    fact_df = sessions_fact(
        sessions_df, events_fact(events_df), replace(DEFAULTS, conversion_scope=scope)
    )
    count_columns = (
        "funnel_position_1",
        "funnel_position_2",
        "funnel_position_3",
        "conversion_cnt",
        "is_conversion",
    )
    assert tuples(fact_df.orderBy("session_id").select(*count_columns)) == wanted


def test_attribution_windows_preserve_time_of_day_across_dst_transition(strained):
    sessions_df = make_source_df(
        strained, "sessions", [{"session_id": 1, "time": make_timestamp("12:00")}]
    )
    fact_df = sessions_fact(
        sessions_df, events_fact(make_source_df(strained, "all_events", []))
    )
    actual_df = fact_df.select("conversion_lookback_14d", "conversion_lookforward_14d")
    assert tuples(actual_df) == [(datetime(2024, 2, 16, 12), datetime(2024, 3, 15, 12))]
