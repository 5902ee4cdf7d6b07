"""Tests for attribution models with no SQL equivalent, long conversion paths and large rule tables."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickloom.attribution.journeys import (
    conversion_paths,
    paid_touch_conversion_lag,
    touches_before_conversion,
)
from clickloom.attribution.learned import (
    attribution_learned_credit,
    compute_holdout_log_loss,
)
from clickloom.attribution.markov import attribution_markov_removal
from clickloom.attribution.rules import (
    apply_channel_rules,
    channel_rule_mapping,
    channel_rule_usage,
)
from clickloom.functions.times import DAY, WEEK
from clickloom.operators.range_join import BLOCK_ROWS
from clickloom.sources.tables import Sources
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    compute_expected,
    tuples,
)
from tests.tables import DEFAULT_SYNCED_AT, make_timestamp, make_event, write_tables

PAID = {"utm_source": "facebook", "utm_medium": "cpc"}
ORGANIC = {"referrer": "https://www.google.com/"}


def reference_conversion_probability(transitions, removed_channel=None):
    """Compute the conversion probability by propagating probability mass through the Markov chain until absorbed."""
    outgoing_counts = Counter()
    for source, _, count in transitions:
        outgoing_counts[source] += count
    mass = Counter(start=1.0)
    conversion_probability = 0.0
    while mass.total() > 1e-15:
        next_mass = Counter()
        for source, target, count in transitions:
            if source != removed_channel:
                next_mass[target] += mass[source] * count / outgoing_counts[source]
        mass = next_mass
        conversion_probability = conversion_probability + next_mass["success"]
    return conversion_probability


def test_markov_removal_effects_match_iterative_reference(on_all_inputs):
    def check(session, data_dir):
        transitions = tuples(
            compute_expected(attribution_markov_removal, data_dir, "journey_moves")
        )
        baseline = reference_conversion_probability(transitions)
        removal_probabilities = {
            channel: reference_conversion_probability(transitions, channel)
            for channel in {transition[0] for transition in transitions} - {"start"}
        }
        expected = [
            (channel, baseline, probability, 1 - probability / baseline)
            for channel, probability in removal_probabilities.items()
        ]
        assert_same_rows(
            tuples(attribution_markov_removal(session, data_dir)), expected
        )

    on_all_inputs(check)


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sessions=[make_event(0, 1, make_timestamp("10:00"))]
    )
    assert tuples(attribution_markov_removal(spark, data_dir)) == [
        ("Direct", 0.0, 0.0, None)
    ]


def reference_channel_credits(touches, weights):
    """Allocate each conversion across channels by log-odds contribution, then within each channel by time decay."""
    conversion_ids = touches["conversion_session_id"]
    decay = 0.5 ** (
        (
            touches["touch_time"].groupby(conversion_ids).transform("max")
            - touches["touch_time"]
        )
        / WEEK
    )
    exposure = decay.groupby([conversion_ids, touches["channel"]]).transform("sum")
    contribution = (
        touches["channel"].map(weights) * np.log1p(exposure) * decay / exposure
    )
    return (
        (contribution / contribution.groupby(conversion_ids).transform("sum"))
        .groupby(touches["touch_session_id"])
        .agg(["size", "sum"])
    )


def test_learned_credit_matches_pairwise_reference(on_all_inputs):
    def check(session, data_dir):
        credit = attribution_learned_credit(session, data_dir).toArrow()
        weights = dict(tuples(credit.select(["channel", "channel_weight"])))
        expected = reference_channel_credits(
            compute_expected(touches_before_conversion, data_dir).to_pandas(), weights
        )
        actual = credit.select(["touch_session_id", "conversions_touched", "credit"])
        assert_same_rows(tuples(actual), expected.itertuples())

    on_all_inputs(check)


def test_learned_credit_favors_channel_that_drives_conversions(spark, tmp_path):
    rng, sessions, orders = random.Random(0), [], []
    for user_id in range(600):
        traffic_sources = [source for source in (PAID, ORGANIC) if rng.random() < 0.5]
        user_sessions = [
            make_event(user_id, user_id, make_timestamp(f"1{n}:00"), 3 * user_id + n)
            | source
            for n, source in enumerate([*traffic_sources, {}])
        ]
        sessions += user_sessions
        if rng.random() < (0.7 if PAID in traffic_sources else 0.05):
            orders.append(user_sessions[-1] | {"event_table_name": "order_submitted"})
    credit_df = attribution_learned_credit(
        spark, write_tables(tmp_path, sessions=sessions, all_events=orders)
    )
    avg_credit_by_channel = dict(
        tuples(credit_df.groupBy("channel").agg(F.avg("credit")))
    )
    assert (
        avg_credit_by_channel["Facebook Paid"]
        > 4 * avg_credit_by_channel["Organic Search"]
    )


def test_paths_spanning_multiple_blocks_are_not_truncated(spark, tmp_path):
    rng = random.Random(0)
    num_sessions = 6 * BLOCK_ROWS
    times = (
        make_timestamp("00:00") + n * 30 * DAY / num_sessions
        for n in range(num_sessions)
    )
    sessions = [
        make_event(n, 1, t, n, "order_submitted") | rng.choice([PAID, ORGANIC, {}])
        for n, t in enumerate(times)
    ]
    data_dir = write_tables(
        tmp_path, sessions=sessions, all_events=rng.sample(sessions, 20)
    )
    assert_same_table(
        conversion_paths(spark, data_dir), compute_expected(conversion_paths, data_dir)
    )


def test_rules_applied_in_multiple_passes_match_reference_sql(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    labelled_df = apply_channel_rules(
        sources.clean("sessions"), sources.raw("utm_channel_mapping"), rules_per_pass=7
    )
    actual_df = labelled_df.select("session_id", "user_id", "channel", "priority")
    assert_same_table(actual_df, compute_expected(channel_rule_mapping, awkward_dir))


def test_learned_model_beats_baseline_on_held_out_users(spark, large_sample_dir):
    metrics = compute_holdout_log_loss(spark, large_sample_dir).first()
    assert metrics.journeys > 4000 and metrics.log_loss < metrics.baseline_loss


def test_conversion_lag_includes_long_lags_and_accounts_for_censoring(spark, tmp_path):
    touches = [
        make_event(0, user_id, DEFAULT_SYNCED_AT - age_days * DAY, user_id) | PAID
        for user_id, age_days in [(1, 80), (2, 70), (3, 10), (4, 1)]
    ]
    orders = [
        make_event(
            user_id,
            user_id,
            DEFAULT_SYNCED_AT - age_days * DAY,
            10 + user_id,
            "order_submitted",
        )
        for user_id, age_days in [(1, 20), (3, 8)]
    ]
    lags_df = paid_touch_conversion_lag(
        spark, write_tables(tmp_path, sessions=touches + orders, all_events=orders)
    )
    assert_same_rows(
        tuples(lags_df),
        [("Facebook Paid", 2, 1, 3, 1 / 3), ("Facebook Paid", 60, 1, 2, 0.5)],
    )


def test_rule_usage_assigns_one_rule_per_session_and_flags_unnecessary_rules(
    spark, tmp_path
):
    patterns = [
        (1, "Search", "%google%"),
        (1, "Search", "%www.google%"),
        (2, "Mail", "%mail.a%"),
    ]
    patterns += [(3, "Mail", "%mail%"), (4, "Ads", "%ads%")]
    rules = [
        {"priority": priority, "channel": channel, "attribution_referrer": pattern}
        for priority, channel, pattern in patterns
    ]
    referrers = ["www.google.com", "www.google.com", "mail.a.example", "mail.b.example"]
    sessions = [
        make_event(0, 1, make_timestamp("10:00"), n) | {"referrer": referrer}
        for n, referrer in enumerate(referrers)
    ]
    usage_df = channel_rule_usage(
        spark, write_tables(tmp_path, sessions=sessions, utm_channel_mapping=rules)
    )
    assert {row.attribution_referrer: row[-4:] for row in usage_df.collect()} == {
        "%google%": (2, 2, 0, "redundant"),
        "%www.google%": (2, 0, 0, "shadowed"),
        "%mail.a%": (1, 1, 0, "redundant"),
        "%mail%": (2, 1, 1, "active"),
        "%ads%": (0, 0, 0, "unused"),
    }
