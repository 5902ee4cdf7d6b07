"""Tests that jobs use the configured event names and funnel length rather than the defaults."""

from dataclasses import replace

import pytest

from clickloom.jobs import JOBS
from clickloom.replays import LAST_RUN
from clickloom.reports.funnels import funnel_ordered_in_session, funnel_step_timing
from clickloom.reports.traffic import channel_conversion_report
from clickloom.settings import DEFAULTS, Settings
from tests.comparing import assert_same_table, compute_expected, tuples
from tests.tables import make_timestamp, make_edge_case_tables, make_event, write_tables

JOBS_THAT_READ_EVENT_NAMES = [
    "sessions_fact_incremental",
    "session_conversions_all_events",
    "source_orphans",
    "mobile_sessionization",
    "funnel_across_sessions",
    "funnel_by_channel_device",
    "abandoned_carts",
    "attribution_first_last_touch",
    "stream_funnel_hourly",
    "stream_paid_touch_conversions",
]


def renamed(event_name):
    return event_name and f"site's {event_name}"


@pytest.fixture(scope="module")
def both_namings(tmp_path_factory):
    tables = make_edge_case_tables(seed=5)
    original_dir = write_tables(tmp_path_factory.mktemp("original"), **tables)
    events = [
        row | {"event_table_name": renamed(row["event_table_name"])}
        for row in tables["all_events"]
    ]
    return original_dir, write_tables(
        tmp_path_factory.mktemp("renamed"), **(tables | {"all_events": events})
    )


@pytest.mark.parametrize("name", JOBS_THAT_READ_EVENT_NAMES)
def test_renaming_events_in_data_and_settings_preserves_results(
    spark, both_namings, ahead, name
):
    original_dir, renamed_dir = both_namings
    settings = Settings(
        funnel_events=tuple(map(renamed, DEFAULTS.funnel_events)),
        conversion_events=tuple(map(renamed, DEFAULTS.conversion_events)),
        pageview_event=renamed(DEFAULTS.pageview_event),
    )

    def check(job_name):
        job = JOBS[job_name]
        job_kwargs = {"last_run": LAST_RUN} if job_name.endswith("incremental") else {}
        assert_same_table(
            job(spark, renamed_dir, settings=settings, **job_kwargs),
            compute_expected(job, original_dir),
        )

    ahead(check, name)


@pytest.mark.parametrize(
    ("funnel", "minutes"),
    [("a", [1]), ("abcd", [1, 3, 4, 6]), ("adcb", [1, 6, None, None])],
)
def test_funnel_supports_any_number_of_steps(spark, tmp_path, funnel, minutes):
    events = [
        make_event(n, 1, make_timestamp(f"10:0{n}"), name=name)
        for n, name in enumerate("bacbcad")
    ]
    data_dir = write_tables(tmp_path, all_events=events)
    settings = Settings(funnel_events=tuple(funnel))
    step_times = [minute and make_timestamp(f"10:0{minute}") for minute in minutes]
    steps_reached = len(list(filter(None, step_times)))
    assert tuples(funnel_ordered_in_session(spark, data_dir, settings)) == [
        (1, 1, *step_times, steps_reached)
    ]
    assert funnel_step_timing(spark, data_dir, settings).count() == steps_reached - 1


@pytest.mark.parametrize(
    ("change", "conversions"),
    [({}, 1), ({"conversion_scope": "all"}, 2), ({"conversion_events": ()}, 0)],
)
def test_reports_respect_conversion_settings(spark, tmp_path, change, conversions):
    rows = [
        make_event(n, 1, make_timestamp("10:00"), n, name)
        for n, name in enumerate(["order_submitted", "account_created", "click"])
    ]
    data_dir = write_tables(tmp_path, sessions=rows, all_events=rows)
    assert (
        channel_conversion_report(spark, data_dir, replace(DEFAULTS, **change))
        .first()
        .conversions
        == conversions
    )


@pytest.mark.parametrize(
    "values",
    [
        {"funnel_events": ()},
        {"funnel_events": ("a", "a")},
        {"conversion_events": "buy"},
        {"conversion_scope": "some"},
        {"fact_layout": "by_hour"},
        {"channel_source": "guess"},
        {"session_gap_seconds": 0},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)
