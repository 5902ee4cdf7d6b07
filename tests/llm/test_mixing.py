"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import MixConfig, mix_documents, compute_copy_counts
from clickloom.llm.queries import source_mix
from clickloom.session import run_concurrently
from tests.comparing import assert_same_rows, get_query_plan, tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_colliding_columns,
)


def reference_targets(sizes, weights, volume, max_copies):
    capped = set()
    while True:
        budget = volume * sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_copies * sizes[s]
                if s in capped
                else budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_copies * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def group_by_source(rows, get_source=lambda row: row.source):
    grouped = defaultdict(list)
    for row in rows:
        grouped[get_source(row)].append(row)
    return grouped


def assert_mix_matches_targets(grouped, weights, volume, max_copies):
    sizes = {source: sum(row.size for row in rows) for source, rows in grouped.items()}
    for source, target in reference_targets(sizes, weights, volume, max_copies).items():
        rows = grouped[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), max_copies)
            for row in rows
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, rel=1e-3
        )
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if 1e-300 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    docs = {
        doc_id: rest
        for doc_id, *rest in read_sample_rows(
            sample_dir, "documents", "doc_id", "source", "text"
        )
    }
    result_df = source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(text.encode().split()) for n, (_, text) in docs.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    grouped = group_by_source(rows, lambda row: docs[row.doc_id][0])
    assert_mix_matches_targets(
        grouped,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(grouped))},
        1.5,
        2,
    )
    assert "Python" not in get_query_plan(result_df)


def test_meets_extreme_targets_regardless_of_partitioning(spark, strained):
    rng = random.Random(0)
    weights = {"tiny": 0.01, "none": 0, "nearly full": 4.9, "hot": 3, None: 1}
    sources = [*weights, "hot", "hot", "hot"]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.5) + 1), sources[n % len(sources)])
        for n in range(800)
    ]
    docs_df = make_documents(spark, rows)
    config = MixConfig(weights, volume=1.1, max_copies=5)
    shuffled_df = make_documents(strained, rows[::-1]).repartition(3)
    first, second = run_concurrently(
        spark,
        *(
            lambda df=df: compute_copy_counts(df, config).collect()
            for df in (docs_df, shuffled_df)
        ),
    )
    assert_mix_matches_targets(group_by_source(first), weights, 1.1, 5)
    assert_same_rows(first, second)


def test_edge_case_rows_match_copy_counts_and_preserve_columns(spark):
    docs_df = with_colliding_columns(
        make_documents(spark, [*make_edge_case_rows(), (8, "", "blank")])
    )
    config = MixConfig((3, 1, 2), volume=1.5)
    copy_counts, mixed_df = run_concurrently(
        spark,
        lambda: compute_copy_counts(docs_df, config).collect(),
        lambda: mix_documents(docs_df, config),
    )
    assert_mix_matches_targets(
        group_by_source(copy_counts),
        {"blank": 3, "books": 1, "web": 2, "😀": 3, None: 1},
        1.5,
        2,
    )
    assert mixed_df.columns == docs_df.columns and set(tuples(mixed_df)) <= set(
        tuples(docs_df)
    )
    expected = [
        (row.doc_id, row.source) for row in copy_counts for _ in range(row.copies)
    ]
    assert_same_rows(tuples(mixed_df.select("doc_id", "source")), expected)
    assert mixed_df.filter(F.isnull("text")).isEmpty()


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(make_documents(spark, []), MixConfig((1,))).collect() == []


@pytest.mark.parametrize(
    "values",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_config(values):
    with pytest.raises(ValueError):
        MixConfig(**values)
