"""Exact top-k inner-product search using dual cover trees.

The top level of the data tree is distributed: each vector is assigned to the cell of its nearest pivot. A query first
searches its most promising cell. The kth score from that cell is a lower bound, and the query is then routed only to
cells whose covering radius allows a score at least that high. Within a cell, `DualTreeSearch` compares query blocks
with data blocks. Blocks are assigned by row ID, so a skewed cell is spread across the cluster. Radius bounds cannot
prune ties, so ties between duplicate vectors are resolved up front, once for all queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.cover_tree import (
    NO_SCORE,
    BoundingBalls,
    VectorBlock,
    DualTreeSearch,
)
from clickloom.llm.rows import hash_sample, long_array
from clickloom.operators.joins import among, lookup
from clickloom.scratch import materialize_parquet

MAX_CELLS = 1024
ROUTING_BATCH_SIZE = 1024
TILE_KEYS = ("cell", "query_block", "data_block")
HITS_SCHEMA = "row long, query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    cell_rows: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring ``data`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Rows missing
    either are dropped, and shorter vectors are zero-padded. A query excludes rows with its own ID, and ties go to the
    smaller ID. Duplicate rows in either input count separately. Vectors whose scores could overflow raise an error.

    One pivot is sampled per ``cell_rows`` vectors, up to `MAX_CELLS`. Pivots affect only pruning, not the result.
    Each task holds about ``block_rows`` vectors from each input at a time.
    """
    if min(k, cell_rows, block_rows) < 1:
        raise ValueError("k, cell_rows and block_rows must be positive")
    queries = _with_row_ids(_filter_valid_vectors(queries))
    data = _filter_valid_vectors(data)
    count, dim = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return _select_top_k(
            data.sparkSession.createDataFrame([], HITS_SCHEMA), k
        ).drop("row")
    sample = (
        hash_sample(data, "vec_id", min(MAX_CELLS, -(-count // cell_rows)))
        .select("vector")
        .toArrow()
    )
    pivots = (
        np.unique(_to_padded_matrix(sample["vector"], dim), axis=0)
        if len(sample)
        else np.zeros((1, dim))
    )
    index = _Index(prune_duplicate_vectors(data, k), pivots.astype(float), block_rows)

    routed = queries.withColumns({"home": index.home_cell(), "floor": F.lit(NO_SCORE)})
    initial_hits = materialize_parquet(
        _select_top_k(index.search(routed.withColumn("cells", F.array("home")), k), k)
    )
    lower_bounds = initial_hits.filter(F.col("rank") == k).select("row", "score")
    bounded = routed.join(lower_bounds, "row", "left").withColumn(
        "floor", F.coalesce("score", "floor")
    )
    other_hits = index.search(
        bounded.withColumn(
            "cells", F.array_remove(index.reachable_cells(), F.col("home"))
        ),
        k,
    )
    return _select_top_k(initial_hits.drop("rank").unionByName(other_hits), k).drop(
        "row"
    )


def prune_duplicate_vectors(data: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot affect any query's top ``k``, returning (``vec_id``, ``vector``) rows.

    Identical vectors have equal scores and ties go to the smaller ID, so only their ``k`` smallest IDs are needed,
    plus one in case a query excludes its own ID. Each of those IDs is needed at most ``k`` times.
    """
    hashed = data.withColumn("digest", F.xxhash64("vector"))
    hot_hashes = materialize_parquet(
        hashed.groupBy("digest").count().filter(F.col("count") > k + 1).select("digest")
    )
    if hot_hashes.isEmpty():
        return data
    duplicates = among(hashed, hot_hashes).groupBy("vector", "vec_id").count()
    ranked = duplicates.withColumn(
        "place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    )
    repeated = F.explode(
        F.array_repeat("vector", F.least("count", F.lit(k)).cast("int"))
    ).alias("vector")
    top_duplicates = ranked.filter(F.col("place") <= k + 1).select("vec_id", repeated)
    return (
        lookup(hashed, hot_hashes, ["digest"], "left_anti")
        .drop("digest")
        .unionByName(top_duplicates)
    )


class _Index:
    """Materialized data vectors with their cell assignments, plus each cell's size and bounding ball."""

    def __init__(self, data: DataFrame, pivots: np.ndarray, block_rows: int) -> None:
        def assign_cells(vectors: np.ndarray) -> pa.Array:
            cell = np.argmax(2 * vectors @ pivots.T - (pivots**2).sum(axis=1), axis=1)
            norms = (
                np.linalg.norm(offsets, axis=1)
                for offsets in (vectors - pivots[cell], vectors)
            )
            return pa.StructArray.from_arrays(
                [cell.astype(np.int32), *norms], ["cell", "radius", "reach"]
            )

        self._width = pivots.shape[1]
        self._block_rows = block_rows
        assigned = data.withColumn(
            "at",
            _map_vector_batches(
                assign_cells, self._width, "cell int, radius double, reach double"
            ),
        )
        self._data = _with_row_ids(assigned.select("vec_id", "vector", "at.*"))
        summary = np.zeros((3, len(pivots)))
        for cell, *stats in (
            self._data.groupBy("cell")
            .agg(F.count("*"), F.max("radius"), F.max("reach"))
            .collect()
        ):
            summary[:, cell] = stats
        self._sizes = summary[0]
        self._balls = BoundingBalls(pivots, *summary[1:])

    def home_cell(self) -> Column:
        """Return the cell whose pivot has the highest inner product with ``vector``."""
        pivots = self._balls.center
        return _map_vector_batches(
            lambda batch: pa.array((batch @ pivots.T).argmax(axis=1), pa.int32()),
            self._width,
            "int",
        )

    def reachable_cells(self) -> Column:
        """Return the cells whose score upper bound for ``vector`` is at least ``floor``."""
        cell_balls = self._balls

        def find_candidate_cells(
            vectors: np.ndarray, min_scores: np.ndarray
        ) -> pa.Array:
            bounds = BoundingBalls(
                vectors, np.zeros(len(vectors)), np.linalg.norm(vectors, axis=1)
            ).best_scores(cell_balls)
            return pa.array(
                list(map(np.flatnonzero, bounds >= min_scores[:, None])),
                pa.list_(pa.int32()),
            )

        return _map_vector_batches(
            find_candidate_cells, self._width, "array<int>", "floor"
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` hits per query from each data block in its ``cells``."""
        dim, cell = self._width, F.col("cell")
        probes = materialize_parquet(queries).select(
            "row", "vec_id", "vector", "floor", F.explode("cells").alias("cell")
        )
        query_counts = np.zeros_like(self._sizes)
        for cell_id, count in probes.groupBy("cell").count().collect():
            query_counts[cell_id] = count
        query_blocks, data_blocks = (
            long_array(np.ceil(n / self._block_rows))[cell]
            for n in (query_counts, self._sizes)
        )

        def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            query, data = (
                VectorBlock(
                    table["vec_id"].to_numpy(), _to_padded_matrix(table["vector"], dim)
                )
                for table in (query_table, data_table)
            )
            query_idx, data_idx, scores = DualTreeSearch(
                query, data, k, query_table["floor"].to_numpy()
            ).hits()
            ids = {
                "row": query_table["row"].take(query_idx),
                "query_id": query.ids[query_idx],
                "vec_id": data.ids[data_idx],
            }
            return pa.table({**ids, "score": scores})

        query_tiles = _replicate_to_tiles(
            probes, "query_block", query_blocks, "data_block", data_blocks
        )
        data_tiles = _replicate_to_tiles(
            self._data.drop("radius", "reach"),
            "data_block",
            data_blocks,
            "query_block",
            query_blocks,
        )
        return (
            query_tiles.groupBy(*TILE_KEYS)
            .cogroup(data_tiles.groupBy(*TILE_KEYS))
            .applyInArrow(search_tile, HITS_SCHEMA)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs and materialize them immediately, since a recomputed task could assign different ones."""
    return materialize_parquet(df.withColumn("row", F.monotonically_increasing_id()))


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its own side and replicate it for every block on the other side."""
    bucketed = df.filter(num_other_blocks > 0).withColumn(
        block_col, F.pmod(F.xxhash64("row"), num_blocks)
    )
    return bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() OVER (PARTITION BY `row` ORDER BY score DESC, vec_id)")
    return hits.select("row", "query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _map_vector_batches(
    func: Callable[..., pa.Array], dim: int, result_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` in batches, passing the ``vector`` column as a matrix and ``extra_cols`` as arrays."""

    def iter_batch_results(vectors: pa.Array, *columns: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(vectors), ROUTING_BATCH_SIZE):
            batch = slice(start, start + ROUTING_BATCH_SIZE)
            matrix = _to_padded_matrix(vectors[batch], dim).astype(float)
            yield func(matrix, *(column[batch].to_numpy() for column in columns))

    def route_vectors(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iter_batch_results(*columns)))

    return F.arrow_udf(route_vectors, result_type)("vector", *extra_cols)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to the data dimension ``dim``. Extra query components would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    if (matrix.astype(float) ** 2).sum(axis=1).max(initial=0) >= 2**62:
        raise ValueError(
            "A vector is too long for its inner products to fit 64 bits; quantize more coarsely"
        )
    return matrix[:, :dim]
