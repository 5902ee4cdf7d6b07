"""Tests that sketch estimates match the exact results within their documented error bounds."""

import random
from math import ceil, floor

import pytest

from clickloom.functions.times import SECOND
from clickloom.reports.estimates import (
    approx_active_users,
    approx_channel_overlap,
    approx_heavy_pages,
    approx_session_duration_quantiles,
)
from tests.comparing import compute_expected, tuples
from tests.tables import DEFAULT_SYNCED_AT, make_timestamp, make_event, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write data for a single week with more users, sessions and pages than the sketches can represent exactly."""
    rng = random.Random(0)
    rows = [
        make_event(
            n,
            rng.randrange(150_000),
            make_timestamp("10:00") + rng.randrange(1800) * SECOND,
            n,
        )
        | {
            "path": f"/{int(rng.paretovariate(0.15))}",
            "referrer": rng.choice([None, "bing", "other"]),
        }
        for n in range(250_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        all_events=rows,
        pageviews=rows,
        sessions=rows,
    )


@pytest.fixture(params=["large_sample_dir", "crowded_dir", "awkward_dir", "empty_dir"])
def both_answers(request, spark):
    """Return a function that runs a job and its exact reference query, indexing each result by its leading key columns."""
    data_dir = request.getfixturevalue(request.param)

    def index_by_key(rows, num_key_columns):
        rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return lambda job, query_name, num_key_columns: (
        index_by_key(tuples(job(spark, data_dir)), num_key_columns),
        index_by_key(
            tuples(compute_expected(job, data_dir, query_name)), num_key_columns
        ),
    )


def test_active_users(both_answers):
    estimated, exact = both_answers(approx_active_users, "exact_active_users", 2)
    assert estimated == {
        key: (pytest.approx(users, rel=0.05, abs=2), days)
        for key, (users, days) in exact.items()
    }


def test_incremental_run_merges_new_rows_into_stored_sketches(spark, tmp_path):
    old_dir = write_tables(
        tmp_path / "old",
        all_events=[
            make_event(1, 1, make_timestamp("10:00")),
            make_event(2, 2, make_timestamp("10:00")),
        ],
    )
    new_dir = write_tables(
        tmp_path / "new",
        all_events=[
            make_event(3, 2, make_timestamp("11:00")),
            make_event(4, 3, make_timestamp("11:00")),
        ],
    )
    approx_active_users(spark, old_dir, str(tmp_path))
    assert (
        tuples(
            approx_active_users(
                spark, new_dir, str(tmp_path), DEFAULT_SYNCED_AT
            ).select("user_estimate")
        )
        == [(3,)] * 3
    )


def test_channel_overlap(both_answers):
    estimated, exact = both_answers(approx_channel_overlap, "exact_channel_overlap", 2)
    assert estimated == {
        key: pytest.approx(sizes, abs=max(2, 0.05 * sizes[0]))
        for key, sizes in exact.items()
    }


def test_duration_quantiles(both_answers):
    estimated, exact = both_answers(
        approx_session_duration_quantiles, "exact_session_durations", 1
    )
    assert estimated.keys() == exact.keys()
    for week, (count, *quantiles) in estimated.items():
        (durations,) = exact[week]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, floor((probability - 0.005) * count))
            max_rank = min(count, ceil((probability + 0.005) * count))
            assert durations[min_rank - 1] <= quantile <= durations[max_rank - 1]


def test_heavy_pages(both_answers):
    estimated, exact = both_answers(approx_heavy_pages, "exact_page_counts", 3)
    assert {
        page for page, (views, total) in exact.items() if views >= 0.005 * total
    } <= estimated.keys()
    for page, (estimate, week_pageviews) in estimated.items():
        views, total = exact[page]
        assert week_pageviews == total and views >= 0.0025 * total
        assert abs(estimate - views) <= ceil(0.0025 * total)
