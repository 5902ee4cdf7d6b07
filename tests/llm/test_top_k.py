"""Tests that top-k search matches brute force and prunes candidates on clustered data."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.expected import read_job_sql
from clickloom.llm.cover_tree import (
    BASE,
    NO_SCORE,
    VectorBlock,
    CoverTree,
    DualTreeSearch,
)
from clickloom.llm.queries import nearest_embeddings
from clickloom.llm.top_k import prune_duplicate_vectors, quantize, top_k_inner_products
from tests.comparing import assert_same_rows, assert_same_table, tuples
from tests.llm.corpus import with_colliding_columns
from tests.tables import make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def make_clustered_vectors(count, seed=0, spread=3, scale=100):
    rng = np.random.default_rng(seed)
    return rng.integers(-scale, scale, (12, 6))[
        rng.integers(12, size=count)
    ] + rng.integers(0, spread, (count, 6))


def test_cover_tree_satisfies_nesting_covering_and_separation():
    vectors = make_clustered_vectors(1500)
    tree = CoverTree(vectors, leaf_rows=48)
    for node, (center, radius, _) in enumerate(zip(*tree.balls)):
        assert np.linalg.norm(
            vectors[tree.members([node])] - center, axis=1
        ).max() == pytest.approx(radius)
        if not tree.is_leaf[node]:
            centers = tree.balls.center[tree.children([node])]
            distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
                np.triu_indices(len(centers), 1)
            ]
            assert (centers[0] == center).all() and distances.min() > radius / BASE
            assert sorted(tree.members(tree.children([node]))) == sorted(
                tree.members([node])
            )


@pytest.mark.parametrize(
    ("spread", "scale", "most_scored"),
    [(3, 100, 0.3), (1, 100, 0.3), (3, 1, 1), (3, 2**29, 0.3)],
)
def test_single_block_search_is_exact_and_prunes_clusters(spread, scale, most_scored):
    block = VectorBlock(
        np.arange(1200)[::-1], make_clustered_vectors(1200, spread=spread, scale=scale)
    )
    search = DualTreeSearch(block, block, 5, np.full(1200, NO_SCORE), leaf_rows=48)
    scores = block.vectors @ block.vectors.T
    np.fill_diagonal(scores, NO_SCORE + 1)
    expected = [
        (row, n, scores[row, n])
        for row in range(1200)
        for n in np.lexsort((block.ids, -scores[row]))[:5]
    ]
    assert sorted(map(tuple, search.hits().T)) == sorted(expected)
    assert search.scored <= most_scored * scores.size


def test_matches_brute_force_across_cells_and_blocks_with_skewed_data(strained):
    data = [
        (n, [9] * 6 if n % 3 == 0 else vector)
        for n, vector in enumerate(make_clustered_vectors(600, spread=60).tolist())
    ]
    vectors_df = make_df(strained, VECTORS_SCHEMA, data)
    actual_df = top_k_inner_products(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        k=7,
        cell_rows=40,
        block_rows=50,
    )
    assert_same_rows(tuples(actual_df), brute_force_top_k(data[::2], data, 7))


def test_pruning_duplicate_vectors_preserves_top_k(spark):
    data = [
        *((n, [5, 5]) for n in range(200)),
        *[(1, [5, 5])] * 30,
        *((n, [n - 205, 3]) for n in range(200, 215)),
    ]
    remaining = tuples(
        prune_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, data), k=3)
    )
    assert sorted(vec_id for vec_id, _ in remaining) == [
        0,
        1,
        1,
        1,
        2,
        3,
        *range(200, 215),
    ]
    assert list(brute_force_top_k(data, remaining, 3)) == list(
        brute_force_top_k(data, data, 3)
    )


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = {
        0: [0.5, -0.01],
        1: [1.0],
        2: [],
        3: [0.0, 0.0],
        4: [-1.0, 2.0, 3.0],
    }
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    embeddings_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [*valid_vectors.items(), (1, [1.0]), *invalid_rows],
    )
    vectors_df = with_colliding_columns(
        embeddings_df.withColumn("vector", quantize(F.col("embedding"), 64))
    )
    data = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in [*valid_vectors.items(), (1, [1.0])]
    ]
    assert_same_rows(
        tuples(top_k_inner_products(vectors_df, vectors_df, k=20)),
        brute_force_top_k(data, data, 20),
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k_inner_products(vectors_df, empty_df, 3).collect()
        == top_k_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as db:
        db.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = db.sql(read_job_sql(nearest_embeddings)).to_arrow_table()
    assert_same_table(nearest_embeddings(spark, sample_dir), expected)
