"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from clickloom.llm.label_model import fit_label_model
from clickloom.llm.pii import fit_pii, detect_pii_spans, redact_pii
from clickloom.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows, get_query_plan, tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_colliding_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTIONS = {
    "😀 write to a.b@mail.example.org, or 10.0.0.1": "😀 write to [EMAIL], or [IP]",
    "﻿pay 4111 1111 1111 1111﻿+1 (202) 555-0143": "﻿pay [CARD]﻿[PHONE]",
    "from root@192.0.2.7 today": "from [EMAIL] today",
    "Dear Jane Doe, call (202) 555-0143": "Dear [NAME], call [LOCAL_PHONE]",
    "mail jd [at] example [dot] org": "mail [SPELLED_EMAIL]",
    "ssn 123-45-6789, iban DE89 3704 0044 0532 0130 00": "ssn [SSN], iban [IBAN]",
    "born on 01/02/1990, lives at 12 Elm Street": "born on [BIRTH_DATE], lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, General Public License",
    "order 123-45-6789 shipped 2024-03-01",
    "serial 9234567812345671 of build 300.1.2.3",
    "Blue Blue Blue mountains near Lake Placid",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(make_documents(spark, [*REDACTIONS, *NON_PII_TEXTS, None]))


def reference_digest(doc_id, text):
    spans = {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in FORMATS.items()
    }
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(",".join(sum(spans.values(), [])).encode()).hexdigest(),
    )


def test_high_confidence_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = [
        *"@@..+- _😀\n()",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        ".7.7",
        "4111111111111111",
        "+49 30 ",
        "x@y.z",
    ]
    fuzzed = [(-n, "".join(rng.choices(parts, k=40))) for n in range(1, 1500)]
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *fuzzed,
        *(row[:2] for row in make_edge_case_rows()),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_spans(spark, str(tmp_path))
    actual = tuples(report_df)
    assert_same_rows(
        (row[:6] for row in actual), (reference_digest(*row) for row in rows)
    )
    assert all(row[6].count(":") >= 2 * sum(row[1:5]) for row in actual)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))


def test_redacts_regex_and_label_model_spans_and_preserves_other_text(spark, model):
    docs_df = with_colliding_columns(
        make_documents(spark, [*REDACTIONS, *NON_PII_TEXTS, *make_edge_case_rows()])
    )
    expected = [
        (doc_id, REDACTIONS.get(text, text), *rest)
        for doc_id, text, *rest in tuples(docs_df)
    ]
    assert_same_rows(tuples(redact_pii(docs_df, model)), expected)


def test_detection_scales_to_long_runs_and_many_matches(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    spans_df = make_documents(spark, texts).select(
        "doc_id", detect_pii_spans("text", model).alias("spans")
    )
    spans = dict(tuples(spans_df))
    assert [len(spans[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert (spans[4][-1]["start"], spans[4][-1]["end"]) == (159_994, 159_999)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.65, 0.8])
    y_true = np.where(rng.random(40_000) < 0.35, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 3)) < accuracies, y_true, -y_true) * (
        rng.random((40_000, 3)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fitted = fit_label_model(patterns, counts, np.zeros(len(counts), bool))
    assert [fitted.share, *fitted.accuracies] == pytest.approx(
        [0.35, *accuracies], abs=0.02
    )


def test_empty_corpus_falls_back_to_priors(spark):
    assert {
        value
        for fitted in fit_pii(make_documents(spark, []))
        for value in fitted.reliabilities.values()
    } == {0.85}
