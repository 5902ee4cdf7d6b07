"""Graph traversals that run in few iterations, materializing each to shared storage before the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import among, lookup, union_all
from clickloom.scratch import materialize_checkpoint, materialize_parquet


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node's ``end``, distance in ``hops`` and ``cyclic`` flag, given one ``next`` per ``node``.

    A path ends at a node with no outgoing edge or, if it enters a cycle, at the cycle's smallest node. Hop counts
    for cyclic paths are computed in a second pass, after breaking each cycle at that node.
    """
    paths = _run_pointer_doubling(edges)
    acyclic_paths = paths.filter(~F.col("cyclic"))
    cyclic_paths = paths.filter(F.col("cyclic"))
    if cyclic_paths.isEmpty():
        return acyclic_paths
    is_end = F.col("node") == F.col("end")
    recomputed_paths = _run_pointer_doubling(
        edges.join(cyclic_paths.filter(~is_end), "node", "left_semi")
    )
    cycle_roots = cyclic_paths.filter(is_end).withColumn("hops", F.lit(0))
    return union_all(
        [acyclic_paths, cycle_roots, recomputed_paths.withColumn("cyclic", F.lit(True))]
    )


def _run_pointer_doubling(edges: DataFrame) -> DataFrame:
    """Resolve paths by pointer doubling: each iteration extends every unresolved path with its end node's path.

    Each path tracks its smallest visited node in ``least``. If the appended path has the same minimum, that node
    was visited twice and is the smallest in a cycle. ``hops`` is exact only for acyclic paths.
    """
    resolved = []
    paths = materialize_parquet(
        edges.select(
            "node",
            F.col("next").alias("end"),
            F.col("next").alias("least"),
            F.lit(1).cast("long").alias("hops"),
            F.lit(None).cast("boolean").alias("cyclic"),
        )
    )
    is_unresolved = F.col("cyclic").isNull()
    next_path = F.col("ahead")
    closes_cycle = next_path["least"] == F.col("least")
    while not paths.filter(is_unresolved).isEmpty():
        all_paths = union_all([*resolved, paths])
        successors = all_paths.select(
            F.col("node").alias("end"),
            F.struct("end", "least", "hops", "cyclic").alias("ahead"),
        )
        extended = lookup(paths.filter(is_unresolved), successors, ["end"]).select(
            "node",
            F.coalesce(
                F.when(closes_cycle, F.col("least")), next_path["end"], "end"
            ).alias("end"),
            F.least("least", next_path["least"]).alias("least"),
            (F.col("hops") + F.zeroifnull(next_path["hops"])).alias("hops"),
            F.when(next_path.isNull(), False)
            .when(closes_cycle, True)
            .otherwise(next_path["cyclic"])
            .alias("cyclic"),
        )
        resolved.append(paths.filter(~is_unresolved))
        paths = materialize_parquet(extended)
    return union_all([*resolved, paths]).drop("least")


def find_upstream_nodes(
    targets: DataFrame, edges: DataFrame, hops_per_pass: int = 4
) -> DataFrame:
    """Return every ``node`` that is a target or can reach one through the edges (``node``, ``next``).

    Nodes may have multiple outgoing edges, which rules out pointer doubling, so this runs a reverse
    breadth-first search a few hops at a time.
    """
    edges = materialize_parquet(edges.distinct())
    frontier = materialize_parquet(targets.distinct())
    visited = [frontier]
    while not frontier.isEmpty():
        levels = [frontier]
        for _ in range(hops_per_pass):
            levels.append(among(edges, levels[-1].toDF("next")).select("node"))
        frontier = materialize_parquet(
            union_all(levels[1:]).subtract(union_all(visited))
        )
        visited.append(frontier)
    return union_all(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by undirected edges (``a``, ``b``) with a ``component``, identified by one member.

    Each iteration contracts every node into the nearby node with the lowest hash, using a new seed. A constant
    fraction of nodes is expected to be eliminated per iteration on any graph, and a star collapses in one iteration.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        contractions.append(
            materialize_checkpoint(
                _assign_local_components(edges, seed=len(contractions))
            )
        )
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )

    components = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = _relabel_nodes(contraction, "component", components)
    return components


def _assign_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to its lowest-hash neighbour, or that neighbour's own choice if it hashes lower."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("pick")
    )
    two_hops = lookup(min_neighbours, min_neighbours.toDF("pick", "onward"), ["pick"])
    representative = F.when(
        hash_node("onward") < hash_node("pick"), F.col("onward")
    ).otherwise(F.col("pick"))
    return two_hops.select("node", representative.alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return materialize_parquet(
        non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    new_labels = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, new_labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
