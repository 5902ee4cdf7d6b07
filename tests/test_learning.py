"""Tests for the ML jobs. Predictions are evaluated on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import DAY
from clickloom.learning.logistic import target_encode
from clickloom.learning.predictions import with_user_history
from clickloom.learning.segments import user_segments
from clickloom.replays import LAST_RUN, conversion_propensity, return_visit_prediction
from clickloom.session import run_concurrently
from clickloom.sources.tables import Sources
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    compute_expected,
    tuples,
)
from tests.tables import (
    DEFAULT_SYNCED_AT,
    make_timestamp,
    make_edge_case_tables,
    make_event,
    make_df,
    write_tables,
)


def roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.mark.parametrize(
    ("job", "statement", "learned", "greatest"),
    [
        (conversion_propensity, "later_session_outcomes", "score", 1),
        (return_visit_prediction, "return_outcomes", "score", 1),
        (user_segments, "user_activity_counts", "segment", 4),
    ],
)
def test_every_row_has_prediction_in_range(
    on_all_inputs, job, statement, learned, greatest
):
    def check(spark, data_dir):
        result_df = job(spark, data_dir)
        assert_same_table(
            result_df.drop(learned), compute_expected(job, data_dir, statement)
        )
        assert all(
            0 <= value <= greatest for (value,) in tuples(result_df.select(learned))
        )

    on_all_inputs(check)


@pytest.mark.parametrize(
    ("job", "outcome", "least_area"),
    [
        (conversion_propensity, "converted", 0.62),
        (return_visit_prediction, "returned", 0.8),
    ],
)
def test_held_out_scores_meet_min_auc_and_are_calibrated(
    spark, large_sample_dir, job, outcome, least_area
):
    scored_pdf = job(spark, large_sample_dir).toArrow().to_pandas()
    assert roc_auc(scored_pdf["score"], scored_pdf[outcome]) >= least_area
    assert scored_pdf["score"].mean() == pytest.approx(
        scored_pdf[outcome].mean(), rel=0.25
    )


def test_segments_explain_most_of_the_variance(spark, large_sample_dir):
    users_pdf = user_segments(spark, large_sample_dir).toArrow().to_pandas()
    features = np.log1p(users_pdf.filter(like="_count"))
    within_cluster_sse = (
        ((features - features.groupby(users_pdf["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "job", [conversion_propensity, return_visit_prediction, user_segments]
)
def test_results_do_not_depend_on_partitioning(spark, sample_dir, job):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", 3)
    other_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    results = run_concurrently(
        spark, lambda: job(spark, sample_dir), lambda: job(other_spark, sample_dir)
    )
    assert_same_rows(*map(tuples, results))


def test_return_scores_ignore_sessions_after_cutoff(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    baseline_scores = tuples(
        return_visit_prediction(spark, write_tables(tmp_path, **tables)).select(
            "user_id", "score"
        )
    )
    return_visits = [
        make_event(0, user_id, LAST_RUN + DAY, 10_000 + n)
        for n, (user_id, _) in enumerate(baseline_scores)
    ]
    rescored_df = return_visit_prediction(
        spark, write_tables(tmp_path, "later", sessions=return_visits)
    )
    assert_same_rows(
        tuples(rescored_df.select("user_id", "score").where("returned")),
        baseline_scores,
    )


def test_propensity_ignores_events_after_session_start(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    user_id = 4242
    earlier_order = make_event(
        9001, user_id, make_timestamp("10:00", 20), 8001, "order_submitted"
    )
    tables["sessions"] += [
        earlier_order,
        make_event(0, user_id, make_timestamp("10:00", 21), 8002),
    ]
    tables["all_events"].append(earlier_order)

    def score_session(data_dir):
        return conversion_propensity(spark, data_dir).where("session_id = 8002").first()

    before = score_session(write_tables(tmp_path, **tables))
    later_events = [
        make_event(9002, user_id, make_timestamp("10:05", 21), 8002, "order_submitted"),
        {**earlier_order, "time": DEFAULT_SYNCED_AT},
    ]
    after = score_session(write_tables(tmp_path, "later", all_events=later_events))
    assert (before.converted, after.converted) == (False, True)
    assert after.score == before.score


def test_target_encoding_computes_lift_for_rare_category(spark):
    train_rows = [(f"common {n % 99}", False) for n in range(990)] + [
        ("rare", True)
    ] * 10
    test_rows = [("rare", False), ("common 0", False), ("unseen", False)]
    df = make_df(
        spark,
        "id long, section string, won boolean",
        [(n, *row) for n, row in enumerate(train_rows + test_rows)],
    )
    encoded_df = (
        target_encode(df, ["section"], "won", F.col("id") < 1000, "id")
        .where("id >= 1000")
        .select("id", "section")
    )
    assert_same_rows(
        tuples(encoded_df),
        [(1000, np.log(20 / 10.1)), (1001, np.log(10 / 10.1)), (1002, 0.0)],
    )


def test_user_history_counts_all_strictly_earlier_activity(spark, tmp_path):
    rows = [
        make_event(n, 1, make_timestamp("10:00") - days * DAY, n, "order_submitted")
        for n, days in enumerate([120, 0])
    ]
    sources = Sources(spark, write_tables(tmp_path, sessions=rows, all_events=rows))
    history_df = with_user_history(
        sources.clean("sessions").select("user_id", "session_id", "time"), sources
    )
    assert_same_rows(
        tuples(history_df.select("session_id", "visits", "wins")),
        [(0, 0, 0), (1, 1, 1)],
    )
