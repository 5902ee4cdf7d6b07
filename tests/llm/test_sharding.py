"""Tests that shard sizes are proportional to weights and that rebalancing moves rows only within affected subtrees."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm.queries import document_shards
from clickloom.llm.rows import with_global_index
from clickloom.llm.sharding import (
    Shard,
    assign_shards,
    regular_tree,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_colliding_columns,
)

NUM_KEYS = 60_000


def get_shard_assignments(spark, *trees):
    shard_columns = (
        shard_for_key(F.col("id"), tree).alias(f"tree_{index}")
        for index, tree in enumerate(trees)
    )
    return tuples(spark.range(NUM_KEYS).select(*shard_columns))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_matches_weights_in_unbalanced_tree(spark):
    tree = [
        Shard(7, "a", "x", 1),
        Shard(3, "a", "x", 3),
        Shard(5, "a", "y", 2),
        Shard(9, "b", "x", 4),
    ]
    tree.append(Shard(1, "drained", "x", 0))
    fractions = {
        shard: count / NUM_KEYS
        for (shard,), count in Counter(get_shard_assignments(spark, tree)).items()
    }
    assert fractions == pytest.approx({7: 0.1, 3: 0.3, 5: 0.2, 9: 0.4}, abs=0.01)


def test_increasing_shard_weight_moves_rows_only_into_its_branch(spark):
    tree = regular_tree(24)
    reweighted_tree = [
        replace(shard, weight=2) if shard.number == 9 else shard
        for shard in reversed(tree)
    ]
    moves = [
        (tree[old].path, tree[new].path)
        for old, new in get_shard_assignments(spark, tree, reweighted_tree)
        if old != new
    ]
    for old, new in moves:
        depth = next(level for level in (1, 2, 3) if old[:level] != new[:level])
        assert new[:depth] == tree[9].path[:depth]
    assert 0.03 < len(moves) / NUM_KEYS < 0.12


def test_shards_are_balanced_and_scale_out_moves_rows_only_to_new_shard(spark):
    shard_counts = range(6, 15)
    assignments = dict(
        zip(
            shard_counts,
            zip(*get_shard_assignments(spark, *map(regular_tree, shard_counts))),
        )
    )
    for count in shard_counts[:-1]:
        assert {
            new
            for old, new in zip(assignments[count], assignments[count + 1])
            if old != new
        } == {count}
        assert Counter(assignments[count]) == pytest.approx(
            dict.fromkeys(range(count), NUM_KEYS / count), rel=0.06
        )


def test_reassigns_only_rows_from_failed_shard(spark):
    tree = regular_tree(24)
    degraded_tree = [replace(shard, vacant=shard.number == 9) for shard in tree]
    moves = {
        (old, new)
        for old, new in get_shard_assignments(spark, tree, degraded_tree)
        if old != new
    }
    assert moves == {(9, other) for other in range(24) if other != 9}


def test_sample_covers_all_shards_and_scale_out_moves_rows_only_to_new_shard(
    spark, sample_dir
):
    rows = document_shards(spark, sample_dir).collect()
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    )
    assert_same_rows((row[:4] for row in rows), expected)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)


def test_edge_case_rows_preserve_columns_and_are_sharded_by_id_only(spark):
    docs_df = with_colliding_columns(make_documents(spark, make_edge_case_rows()))
    sharded_df = assign_shards(
        docs_df.withColumn("slot", F.lit("old")), regular_tree(3)
    )
    assert_same_rows(tuples(sharded_df.drop("shard", "slot")), tuples(docs_df))
    assert_contiguous_slots(sharded_df.collect())
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )
    assert assign_shards(docs_df.limit(0), regular_tree(3)).collect() == []


def test_global_index_splits_skewed_key_across_tasks(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = strained.range(NUM_KEYS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    indexed_df = with_global_index(skewed_df, ["key"], "place")
    keys = [key for _, key in sorted(tuples(indexed_df.select("place", "key")))]
    assert keys == [None] * (NUM_KEYS // 3) + [
        key for key in range(NUM_KEYS) if key % 3
    ]
    assert (
        indexed_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < NUM_KEYS / 5
    )


def test_written_files_are_in_slot_order(spark, tmp_path):
    docs_df = make_documents(spark, [f"text {number}" for number in range(100)])
    tree = regular_tree(3)
    write_shards(docs_df, tree, f"{tmp_path}/shards")
    tables = (
        pq.ParquetFile(path).read() for path in sorted(tmp_path.rglob("*.parquet"))
    )
    written_ids = [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()]
    assert written_ids == [
        row.doc_id
        for row in assign_shards(docs_df, tree).orderBy("shard", "slot").collect()
    ]


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x"), Shard(0, "b", "y")]]
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)
