"""Shard assignment using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the child's name, with
a rate equal to its weight, and the lowest score is selected. Children are scored independently, so when weights
change, rows move only into or out of the subtrees whose weight changed.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import deterministic_uniform
from clickloom.llm.rows import with_global_index

# Region, rack and shard.
DEPTHS = (1, 2, 3)
_RENDEZVOUS_SCHEMA = "array<array<struct<name: string, weight: double, node: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum of its shards' weights; weight 0 excludes a shard.

    A ``vacant`` (planned or failed) shard receives no rows but keeps its weight in the tree, so toggling ``vacant``
    moves only that shard's rows.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def regular_tree(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of ``count`` equally weighted shards, filling racks and regions in order.

    The last region is padded with vacant shards, so adding a shard only moves rows to the new shard.
    """
    per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // per_region}",
            f"rack-{number // shards_per_rack}",
            vacant=number >= count,
        )
        for number in range(count + -count % per_region)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the key's shard number, which depends only on its string value and the tree. Null is a valid key."""
    weights = Counter()
    children = defaultdict(set)
    occupied = set()
    with_vacancies = set()
    for shard, depth in product((shard for shard in tree if shard.weight > 0), DEPTHS):
        weights[shard.path[:depth]] += shard.weight
        children[shard.path[: depth - 1]].add(shard.path[:depth])
        (with_vacancies if shard.vacant else occupied).add(shard.path[:depth])
    if not occupied or len({shard.number for shard in tree}) < len(tree):
        raise ValueError("a tree needs a shard that can take rows, and no number twice")

    def hash_score(name: Column, weight: Column | float) -> Column:
        return -F.log(deterministic_uniform(key.cast("string"), name)) / weight

    def vacancy_penalty(path: tuple) -> Column:
        """Return the score gap between a subtree's best occupied shard and its best overall, to keep shares exact."""
        if path not in with_vacancies:
            return F.lit(0.0)
        scores = {
            child: hash_score(F.lit(json.dumps(child)), weights[child])
            for child in children[path]
        }
        adjusted_scores = (
            score + vacancy_penalty(child)
            for child, score in scores.items()
            if child in occupied
        )
        return F.array_min(F.array(*adjusted_scores)) - F.array_min(
            F.array(*scores.values())
        )

    def score_child(child: Column) -> Column:
        penalties = (
            F.when(child["name"] == json.dumps(path), vacancy_penalty(path))
            for path in occupied & with_vacancies
        )
        score = hash_score(child["name"], child["weight"]) + F.coalesce(
            *penalties, F.lit(0.0)
        )
        return F.struct(score, child["node"].alias("node"))

    parents, node = [()], F.lit(0)
    for depth in DEPTHS:
        paths = sorted(path for path in occupied if len(path) == depth)
        candidates = {
            path: {
                "name": json.dumps(path),
                "weight": weights[path],
                "node": index if children[path] else path[-1],
            }
            for index, path in enumerate(paths)
        }
        level_json = json.dumps(
            [
                [candidates[child] for child in children[parent] & occupied]
                for parent in parents
            ]
        )
        parents, node = (
            paths,
            F.array_min(
                F.transform(
                    F.from_json(F.lit(level_json), _RENDEZVOUS_SCHEMA)[node],
                    score_child,
                )
            )["node"],
        )
    return node


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of the key, which shuffles the corpus for training. Rows with the same key, including
    null, get the same shard and adjacent slots. Indexing uses range partitions rather than one task per shard.
    """
    sharded = docs.withColumn("shard", shard_for_key(F.col(key), tree))
    indexed = with_global_index(sharded, _slot_order(key), "slot")
    shard_offsets = dict(indexed.groupBy("shard").agg(F.min("slot")).collect())
    offset = F.from_json(F.lit(json.dumps(shard_offsets)), "map<string, long>")[
        F.col("shard").cast("string")
    ]
    return indexed.withColumn("slot", F.col("slot") - offset)


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Within a shard, file name order matches slot order."""
    sharded = docs.withColumn("shard", shard_for_key(F.col(key), tree))
    order_by = _slot_order(key)
    sharded.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    ).write.partitionBy("shard").parquet(path)


def _slot_order(key: str) -> list[Column]:
    return [F.col("shard"), F.xxhash64(key), F.col(key)]
