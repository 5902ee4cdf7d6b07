"""Tests comparing the generic operators with brute-force implementations, with and without hot-key slicing."""

import random
import re
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import SECOND, MICROSECOND
from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.graphs import (
    connected_components,
    resolve_chains,
    find_upstream_nodes,
)
from clickloom.operators.joins import semi_join
from clickloom.operators.pivot import discover_pivot_columns
from clickloom.operators.range_join import BLOCK_ROWS, range_join
from clickloom.operators.sessionize import aggregate_sessions, sessionize
from clickloom.operators.time_windows import (
    TimedRows,
    window_max,
    look_ahead,
    look_back,
    window_min,
    total,
)
from clickloom.operators.timeline import (
    MIN,
    SUM,
    Timeline,
    next_row,
    previous_row,
    row_number,
    running_aggregate,
)
from clickloom.scratch import materialize_parquet
from tests.comparing import assert_same_rows, get_query_plan, tuples
from tests.tables import make_timestamp, make_df

POINTS_SCHEMA = "key long, time timestamp_ntz, id long, value long"
WIDTH = timedelta(seconds=10)


def make_random_points(count, seed=0, seconds=100):
    """Return sorted points skewed to one key, with many timestamps tied or one microsecond past a whole second."""
    rng = random.Random(seed)
    times = (
        make_timestamp("10:00")
        + rng.randrange(seconds) * SECOND
        + rng.choice([0, 0, 1]) * MICROSECOND
        for _ in range(count)
    )
    return sorted(
        (rng.choice([1, 1, 1, 2, n]), time, n, rng.randrange(9))
        for n, time in enumerate(times)
    )


def group_by_key(points):
    return [list(rows) for _, rows in groupby(points, key=lambda point: point[0])]


def test_deduplication_keeps_latest_by_time_then_synced_at_with_nulls_last(spark):
    records = [
        (1, 5, 1, "a"),
        (1, 4, 9, "b"),
        (2, None, 9, "a"),
        (2, 1, 1, "b"),
        (3, None, 1, "b"),
        (3, None, 2, "a"),
    ]
    df = make_df(spark, "id long, time long, synced_at long, name string", records * 2)
    assert_same_rows(
        tuples(get_latest_records(df, ["id"]).select("id", "name")),
        [(1, "a"), (2, "b"), (3, "a")],
    )


def test_timeline_measures_match_unsliced_windows(any_session):
    points = make_random_points(200)
    timeline = Timeline.of(
        make_df(any_session, POINTS_SCHEMA, points), ["key"], ["time", "id"]
    ).measure(
        number=row_number(),
        sum_before=running_aggregate(SUM, F.col("value"), inclusive=False),
        least_ahead=running_aggregate(MIN, F.col("value"), backward=True),
        previous=previous_row("id"),
        next=next_row("id"),
    )
    expected = []
    for rows in group_by_key(points):
        ids = [None, *(row[2] for row in rows), None]
        values = [row[3] for row in rows]
        for n in range(len(rows)):
            expected.append(
                (
                    ids[n + 1],
                    n + 1,
                    sum(values[:n]) if n else None,
                    min(values[n:]),
                    ids[n],
                    ids[n + 2],
                )
            )
    actual_df = timeline.rows.select(
        "id", "number", "sum_before", "least_ahead", "previous.id", "next.id"
    )
    assert_same_rows(tuples(actual_df), expected)


def test_slicing_handles_null_keys_and_timestamps(strained):
    points = [
        (None, None if n % 2 else make_timestamp("10:00"), n, 0) for n in range(40)
    ]
    timeline = Timeline.of(
        make_df(strained, POINTS_SCHEMA, points), ["key"], ["time", "id"]
    )
    assert timeline.has_hot_keys
    actual = tuples(timeline.measure(number=row_number()).rows.select("number", "id"))
    assert_same_rows(actual, enumerate([*range(0, 40, 2), *range(1, 40, 2)], start=1))


@pytest.mark.parametrize("gap", [1, 4, 1000])
def test_sessions_split_at_gaps_in_whole_seconds(any_session, gap):
    points = make_random_points(200, seconds=300)
    expected_rows, expected_sessions = [], []
    for rows in group_by_key(points):
        sessions = [[rows[0]]]
        for previous, row in pairwise(rows):
            if (
                row[1].replace(microsecond=0) - previous[1].replace(microsecond=0)
                > gap * SECOND
            ):
                sessions.append([])
            sessions[-1].append(row)
        for index, session_rows in enumerate(sessions):
            first, last = session_rows[0], session_rows[-1]
            expected_sessions.append(
                (first[0], index, first[1], last[1], len(session_rows), first[2])
            )
            expected_rows += [
                (row[2], index, n, *first[1:3], *last[1:3])
                for n, row in enumerate(session_rows, start=1)
            ]

    rows = make_df(any_session, POINTS_SCHEMA, points)
    sessionized_df = sessionize(Timeline.of(rows, ["key"], ["time", "id"]), gap).rows
    actual_df = sessionized_df.select(
        "id",
        "session_index",
        "session_sequence_number",
        "session_first.*",
        "session_last.*",
    )
    assert_same_rows(tuples(actual_df), expected_rows)
    actual_df = aggregate_sessions(rows, ["key"], gap, entry=["id"]).withColumn(
        "entry", F.col("entry.id")
    )
    assert_same_rows(tuples(actual_df.drop("duration_seconds")), expected_sessions)


@pytest.mark.parametrize(("look", "sign"), [(look_back, -1), (look_ahead, 1)])
def test_time_window_bounds_are_inclusive(any_session, look, sign):
    anchors = make_random_points(60, 1, seconds=40)
    facts = make_random_points(150, 2, seconds=30)
    half_life = 3 * SECOND
    expected = []
    for key, time, anchor_id, _ in anchors:
        window_facts = [
            (sign * (t - time), v)
            for k, t, _, v in facts
            if k == key and 0 * MICROSECOND <= sign * (t - time) <= WIDTH
        ]
        values = [v for _, v in window_facts]
        decayed_sum = sum(v * 0.5 ** (age / half_life) for age, v in window_facts)
        expected.append(
            (anchor_id, sum(values), min(values), max(values), decayed_sum)
            if window_facts
            else (anchor_id, *[None] * 4)
        )

    value = F.col("value")
    inputs = (
        TimedRows(make_df(any_session, POINTS_SCHEMA, points), "id")
        for points in (anchors, facts)
    )
    actual_df = look(
        *inputs,
        ["key"],
        WIDTH,
        a=total(value),
        b=window_min(value),
        c=window_max(value),
        d=total(value, half_life)
    )
    assert_same_rows(tuples(actual_df.select("id", *"abcd")), expected)


def test_rejects_half_life_that_would_overflow(spark):
    points = TimedRows(make_df(spark, POINTS_SCHEMA, []), "id")
    with pytest.raises(ValueError, match="half-lives"):
        look_back(points, points, ["key"], WIDTH, weight=total(F.lit(1), MICROSECOND))


def test_range_join_numbers_points_within_each_interval(any_session):
    points = make_random_points(4 * BLOCK_ROWS, seconds=30)
    intervals = [point[:3] for point in make_random_points(25, seed=1, seconds=50)]
    expected = []
    for key, start, interval_id in intervals:
        matched_ids = [
            point_id
            for k, time, point_id, _ in points
            if k == key and start <= time <= start + WIDTH
        ]
        expected += [
            (interval_id, point_id, n, len(matched_ids))
            for n, point_id in enumerate(matched_ids, start=1)
        ]

    intervals_df, start = make_df(
        any_session, "key long, start timestamp_ntz, span long", intervals
    ), F.col("start")
    actual_df = range_join(
        intervals_df,
        TimedRows(make_df(any_session, POINTS_SCHEMA, points), "id"),
        ["key"],
        start,
        start + WIDTH,
    )
    assert_same_rows(
        tuples(actual_df.select("span", "id", "point_number", "point_count")), expected
    )


@pytest.mark.parametrize(
    ("most_bytes", "is_broadcast"), [("1m", True), ("100b", False)]
)
def test_semi_join_is_exact_and_broadcasts_only_below_threshold(
    strained, most_bytes, is_broadcast
):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", most_bytes)
    left_keys = [None, *range(1000)]
    right_keys = [None, *range(0, 1500, 5)]
    left_df = make_df(strained, "key long", [(key,) for key in left_keys * 2])
    actual_df = semi_join(
        left_df,
        make_df(strained, "key int", [(key,) for key in right_keys * 2]),
        ["key"],
    )
    assert ("BroadcastExchange" in get_query_plan(actual_df)) == is_broadcast
    assert_same_rows(
        tuples(actual_df), [(key,) for key in left_keys * 2 if key in right_keys]
    )


def test_finds_all_upstream_nodes(spark):
    edges = [
        *pairwise(range(11)),
        (5, 50),
        (10, 3),
        (10, 11),
        (60, 50),
        (70, 4),
        (70, 7),
    ]
    actual_df = find_upstream_nodes(
        make_df(spark, "node long", [(10,), (10,), (99,)]),
        make_df(spark, "node long, next long", edges),
    )
    assert sorted(node for (node,) in tuples(actual_df)) == [*range(11), 70, 99]


def test_pivot_rejects_too_many_values(strained):
    strained.conf.set("spark.sql.pivotMaxValues", 3)
    with pytest.raises(ValueError, match="more than 3"):
        discover_pivot_columns(
            strained.range(4).selectExpr("string(id) AS name"), "name"
        )


def test_chains_resolve_to_terminal_node_or_smallest_node_in_cycle(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 2000), 70)
    cycle = rng.sample(range(3000, 4000), 37)
    edges = {
        node: rng.choice([other for other in range(130) if other != node])
        for node in range(120)
    }
    edges |= {
        **dict(pairwise(path)),
        **dict(pairwise([500, 501, *cycle, cycle[0]])),
        600: 601,
        601: 600,
    }
    expected = []
    for node in edges:
        visited = [node]
        while visited[-1] in edges and edges[visited[-1]] not in visited:
            visited.append(edges[visited[-1]])
        has_cycle = visited[-1] in edges
        end_node = (
            min(visited[visited.index(edges[visited[-1]]) :])
            if has_cycle
            else visited[-1]
        )
        expected.append((node, end_node, visited.index(end_node), has_cycle))
    assert_same_rows(
        tuples(resolve_chains(make_df(spark, "node long, next long", edges.items()))),
        expected,
    )


def test_materialization_prevents_compounding_size_estimates(spark):
    df = spark.range(10)
    for _ in range(3):
        df = materialize_parquet(df.join(df, "id").join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", get_query_plan(df, "cost"))


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    components = [list(range(300)), list(range(1000, 1200)), [-1, -2, -3]]
    edges = [
        *pairwise(components[0]),
        *((1100, node) for node in components[1]),
        *pairwise([*components[2], -1]),
        (7000, None),
    ]
    actual_df = connected_components(make_df(spark, "a long, b long", edges))
    actual_components = tuples(
        actual_df.groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in actual_components) == sorted(
        map(sorted, components)
    )
