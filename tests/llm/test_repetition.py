"""Tests that compare suffix arrays and repetition rules with brute-force implementations."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm.queries import repetition_verdicts
from clickloom.llm.repetition import drop_repetitive, repetition_metrics
from clickloom.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.comparing import assert_same_rows, get_query_plan, tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_colliding_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number:04d}" for number in range(count))


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(symbols):
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip([len(symbols), *suffix_array], suffix_array)
    ]
    assert [part.tolist() for part in build_suffix_array(np.array(symbols, int))] == [
        suffix_array,
        lcp,
    ]

    spans = [
        (start, end)
        for start in range(len(symbols))
        for end in range(start + 2, len(symbols) + 1)
    ]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeats = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal_repeats = sorted(
        (a, b)
        for a, b in repeats
        if (a - 1, b) not in repeats and (a, b + 1) not in repeats
    )
    assert (
        list(zip(*find_maximal_repeats(np.array(symbols, int), 2))) == maximal_repeats
    )


def test_metrics_match_brute_force_ngram_counts(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fuzzed = [
        (-n, "".join(rng.choices(["a ", "a ", "#\n", "\n", "\r"], k=60)))
        for n in range(1, 200)
    ]
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *fuzzed,
        *make_edge_case_rows(),
        (0, "ha " * 200_000),
    ]
    with_colliding_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = repetition_verdicts(spark, str(tmp_path))
    actual = report_df.collect()
    assert_same_rows(
        (row[:7] for row in actual), (reference_metrics(*row[:2]) for row in rows)
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert get_query_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(report_df)


def test_repeats_are_detected_per_document(spark):
    docs_df = make_documents(spark, ["a b c", "x a b c y a b c"]).coalesce(1)
    actual = tuples(
        docs_df.select(repetition_metrics("text", repeat_words=3)["repeats"])
    )
    assert actual == [([],), ([{"start": 1, "end": 4}, {"start": 5, "end": 8}],)]


def test_each_rule_rejects_documents_independently(spark):
    def repeat_with_filler(passage, num_filler_words):
        return f"{passage} {make_numbered_words('f', num_filler_words)} {passage}"

    accepted_texts = [
        generate_prose(20),
        repeat_with_filler(make_numbered_words("p", 15), 70),
        repeat_with_filler(make_numbered_words("p", 200), 5000),
    ]
    rejected_texts = [
        generate_prose(19),
        repeat_with_filler(make_numbered_words("", 15), 69),
        repeat_with_filler(make_numbered_words("a-very-long-word", 10), 80),
        repeat_with_filler(make_numbered_words("p", 201), 5000),
        None,
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, accepted_texts + accepted_texts + rejected_texts)
    )
    assert_same_rows(
        tuples(drop_repetitive(docs_df)),
        [row for row in tuples(docs_df) if row[1] in accepted_texts],
    )
    assert drop_repetitive(docs_df.limit(0)).collect() == []
