"""Tests that compare SimHash fingerprints and near-duplicate groups with reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from clickloom.llm.queries import near_duplicate_components
from clickloom.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.tables import make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", range(5))
def test_hamming_edges_produce_same_components_as_all_pairs(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = {value - 2**64 * (value >= 2**63) for value in fingerprints}
    edges = tuples(
        find_hamming_edges(
            make_df(spark, "fingerprint long", [(value,) for value in signed]), radius
        )
    )
    assert len(set(edges)) == len(edges) and set(edges) <= set(
        find_pairs_within_radius(signed, radius)
    )
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_radius(signed, radius)
    )


def test_components_match_reference_for_edge_cases_and_chained_near_duplicates(
    strained, tmp_path
):
    words = generate_prose(1500, 9).split()
    rows = [
        *make_edge_case_rows(),
        (6, "one"),
        (7, "ONE\ttwo"),
        *((50 - n, " ".join(words[3 * n :])) for n in range(30)),
    ]
    make_documents(strained, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    n
                    for n, value in fingerprints
                    if value in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]
    assert_same_rows(
        tuples(near_duplicate_components(strained, str(tmp_path))), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(3000, 9)
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [
                *make_edge_case_rows(),
                (21, text),
                (20, f"{text.upper()} more"),
                (None, text),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        tuples(deduplicated_df)
    ) < set(tuples(docs_df))
    assert_same_rows(
        tuples(deduplicated_df.select("doc_id")),
        [(n,) for n in (1, None, 4, 5, 5, 20, -(2**63), 2**63 - 1)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
