"""Tests for grammar-based clause weighting and toxicity model training. All insults and threats are synthetic."""

import random

import pytest

from clickloom.llm.abuse_grammar import Grammar
from clickloom.llm.queries import toxicity_scores
from clickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from clickloom.llm.transducers import Transducer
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

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "What a MORON",
    "You’re pathetic",
    "I will kill you!",
    "I said you are an idiot",
    "I am not angry, you idiot",
    'He said "fine" but you are worthless',
    "Some called it art but you are trash",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "Take out the trash.",
    "I will kill the process.",
    "I will never hurt you.",
    "Smoking can kill you.",
    "The mayor called the critic an idiot.",
    'The note read "Go away. You idiot" in red ink.',
    "The idiom is an oxymoron.",
]


def test_composition_multiplies_weights_and_keeps_the_best_path():
    def rewrite(state, symbol):
        return (
            [("match", 2.0, state), ("match", 5.0, state)]
            if symbol == "a"
            else [(symbol, 1.0, state)]
        )

    def track_parity(state, symbol):
        return [(symbol, 3.0 if symbol == "match" else 1.0, (state + 1) % 2)]

    symbols = ("a", "b", "match")
    even_length = Transducer.build(symbols, 0, rewrite).compose(
        Transducer.build(symbols, 0, track_parity, lambda state: state == 0)
    )
    assert even_length.best_paths([("x", "a"), ("y", "b")], "match") == {"x": 15.0}
    assert even_length.best_paths([("x", "a")], "match") == {}


@pytest.mark.parametrize(
    ("clause", "weights"),
    [
        ("insult", [1]),
        ("target word insult target", [2]),
        ("target word word word word insult", [1]),
        ("negation insult pause insult", [0.1, 1]),
        ("report target negation insult", [0.05]),
        ("intent violence word target", [2]),
        ("intent violence word", []),
        ("violence target", []),
    ],
)
def test_context_weights_are_multiplied(clause, weights):
    actual = Grammar().compile().best_paths(enumerate(clause.split()), "match")
    assert [actual[position] for position in sorted(actual)] == pytest.approx(weights)


def test_weights_every_insult_in_long_quotation():
    actual = (
        Grammar()
        .compile()
        .best_paths(
            enumerate(["quote", *["insult"] * 5000, "quote", "insult"]), "match"
        )
    )
    assert actual == {**dict.fromkeys(range(1, 5001), 0.25), 5002: 1.0}


def test_score_depends_on_clause_context(spark):
    scores = dict(
        tuples(
            score_toxicity(
                make_documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS), ToxicityModel()
            ).select("text", "score")
        )
    )
    assert {text for text, score in scores.items() if score >= 0.5} == set(TOXIC_TEXTS)


@pytest.mark.parametrize("marks", ['""', "“”", "«»"])
def test_quoted_insult_score_is_independent_of_quotation_length(spark, marks):
    texts = [
        f"The note read {marks[0]}{'Go away. ' * n}You idiot{marks[1]} in red ink."
        for n in (1, 40, 5000)
    ]
    (score,) = {
        row.score
        for row in score_toxicity(
            make_documents(spark, texts), ToxicityModel()
        ).collect()
    }
    assert score < 0.5


def test_text_after_closed_or_unmatched_quote_is_scored_as_unquoted(spark):
    filler = "Go away. " * 40
    texts = [
        f'"{filler}" You idiot',
        f'"{filler}\nYou idiot"',
        f"{'“Go. ' * 200_001}You idiot",
    ]
    assert all(
        row.score > 0.5
        for row in score_toxicity(
            make_documents(spark, texts), ToxicityModel()
        ).collect()
    )


def test_edge_case_rows_score_low_and_insult_at_end_of_long_text_is_detected(spark):
    long_text = f"😀 {generate_prose(50_000)}.you idiot"
    scored_rows = score_toxicity(
        with_colliding_columns(
            make_documents(spark, [*make_edge_case_rows(), (9, long_text)])
        ),
        ToxicityModel(),
    ).collect()
    (toxic_row,) = (row for row in scored_rows if row.score > 0.05)
    assert [
        long_text[clause.start : clause.end] for clause in toxic_row.toxic_clauses
    ] == ["you idiot"]
    assert len(scored_rows) == len(make_edge_case_rows()) + 1


def test_fit_learns_new_words_and_stems_from_labels(spark):
    rng = random.Random(0)
    texts = [
        generate_prose(40, n)
        + (f" wuzzle{rng.choice('xyz')} yefo" if n % 5 == 0 else "")
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        with_colliding_columns(make_documents(spark, texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    holdout_df = make_documents(
        spark, ["bada wuzzleq, yefo", generate_prose(3000, 777), "you idiot"]
    )
    assert [
        row.score > 0.5
        for row in score_toxicity(holdout_df, model).orderBy("doc_id").collect()
    ] == [True, False, True]


def test_fit_learns_rare_insult_despite_long_toxic_near_duplicates(spark):
    near_duplicates = [
        f"{generate_prose(1200, 1000)}. You idiot {n}" for n in range(50)
    ]
    toxic_texts = near_duplicates + [
        f"{generate_prose(40, 2000 + n)} wuzzle" for n in range(10)
    ]
    texts = toxic_texts + [generate_prose(40, n) for n in range(300)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(
        make_documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    holdout_df = make_documents(
        spark, ["what a wuzzle", generate_prose(300, 777), "you idiot"]
    )
    assert [
        row.score > 0.5
        for row in score_toxicity(holdout_df, model).orderBy("doc_id").collect()
    ] == [True, False, True]


def test_empty_input_returns_default_model_and_no_scores(spark):
    assert (
        fit_toxicity(make_documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
        == ToxicityModel()
    )
    assert score_toxicity(make_documents(spark, []), ToxicityModel({})).collect() == []


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    assert held_out_accuracy(toxicity_scores(spark, large_sample_dir), labels) > 0.98
