"""Tests that quality rules are sparse, compile to equivalent Spark expressions and generalize to held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm.labels import sample_labelled_texts
from clickloom.llm.logistic import Feature, fit_logistic, probability
from clickloom.llm.quality_classifier import fit_quality, score_quality
from clickloom.llm.queries import quality_scores, toxicity_scores
from clickloom.llm.text_statistics import text_statistics
from clickloom.llm.tree_rules import evaluate_rule, fit_tree_rules
from tests.comparing import tuples
from tests.llm.corpus import (
    make_documents,
    held_out_accuracy,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_colliding_columns,
)
from tests.tables import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text(spark):
    stats = (
        make_documents(spark, ["Ab ab ab.\n1 #\n1 #"])
        .select(text_statistics("text").alias("of"))
        .first()
        .of
    )
    assert (stats.words, stats.line_words, stats.distinct_word_share) == (
        7,
        7 / 3,
        5 / 7,
    )
    assert (
        stats.duplicate_line_share,
        stats.ended_line_share,
        stats.distinct_pair_share,
    ) == (1 / 3, 1 / 3, 5 / 6)
    assert (stats.upper_share, stats.digit_share, stats.symbol_share) == (
        1 / 17,
        2 / 17,
        2 / 17,
    )


def test_tree_rules_learn_conjunction():
    statistics = np.random.default_rng(0).random((2000, 4))
    labels = (statistics[:, 0] > 0.5) & (statistics[:, 2] <= 0.3)
    rules = fit_tree_rules(statistics, labels.astype(float), trees=20, depth=3)
    assert (
        max((evaluate_rule(rule, statistics) == labels).mean() for rule in rules)
        > 0.995
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = (rng.random((500, 12)) < 0.4).astype(float)
    labels = (
        rng.random(500) < probability(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_logistic(
        [Feature.of(column) for column in features.T], labels, lasso=10
    )
    gradient = features.T @ (labels - probability(intercept + features @ weights))
    assert gradient[:2] == pytest.approx([10, -10], abs=0.1)
    assert np.abs(gradient).max() < 10.1 and np.count_nonzero(weights) <= 4


def test_compiled_rules_match_fitted_model_scores(spark):
    texts = [
        generate_prose(60, n).upper() if n % 4 == 0 else generate_prose(60, n)
        for n in range(120)
    ]
    model = fit_quality(
        make_documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(120)]),
    )
    scored_rows = score_quality(
        with_colliding_columns(
            make_documents(spark, [*make_edge_case_rows(), (0, texts[0])])
        ),
        model,
    ).collect()
    statistics = np.array([row.statistics for row in scored_rows])
    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, statistics)
        for rule, weight in model.weights.items()
    )
    assert [row.score for row in scored_rows] == pytest.approx(probability(log_odds))
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] < 0.2 and scores[4] > 0.8 and scores[1] == scores[2]
    assert 0 < len(model.describe()) < 10


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(4, 1), (5, 1), (1, None)], 0.7, 1)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, low, high):
    docs_df = make_documents(spark, make_edge_case_rows())
    model = fit_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    ((score,),) = set(tuples(score_quality(docs_df, model).select("score")))
    assert low <= score <= high
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    labels_df = docs_df.withColumn("quality", F.lit(1))
    first, second = (
        set(
            tuples(
                sample_labelled_texts(docs_df, labels_df.repartition(n), "quality", 50)
            )
        )
        for n in (2, 5)
    )
    assert len(first) == 50 and first == second


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "quality"))
    assert held_out_accuracy(quality_scores(spark, large_sample_dir), labels) > 0.99


@pytest.mark.parametrize(
    ("job", "fold", "folds"), [(quality_scores, 2, 4), (toxicity_scores, 0, 5)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, job, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        {"doc_id": n, "quality": q ^ is_held_out(n), "toxic": t ^ is_held_out(n)}
        for n, q, t in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = sorted(tuples(job(spark, sample_dir)))
    assert scores == sorted(tuples(job(spark, str(tmp_path))))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)
