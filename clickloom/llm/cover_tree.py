"""Cover trees and dual-tree maximum inner product search between two blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BASE = 1.3
# Scoring a leaf is one matrix product, so below roughly this size checking a node's bound costs more than scoring it.
LEAF_ROWS = 256
MAX_CHILDREN = 16
FIRST_SCORED_ROWS = 128
NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to bounds so that floating-point rounding cannot prune a valid result.
BOUND_TOLERANCE = 1e-6


class BoundingBalls(NamedTuple):
    """Bounds for groups of vectors: each member is within ``radius`` of ``center`` and has norm at most ``reach``."""

    center: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    def pick(self, indices: np.ndarray | list[int]) -> BoundingBalls:
        return BoundingBalls(
            self.center[indices], self.radius[indices], self.reach[indices]
        )

    def best_scores(self, other: BoundingBalls) -> np.ndarray:
        """For each pair of balls, return the tighter of two upper bounds on the inner product of their members."""
        norms = np.linalg.norm(self.center, axis=1)[:, None]
        other_norms = np.linalg.norm(other.center, axis=1)
        radius = self.radius[:, None]
        max_norm = self.reach[:, None]
        products = self.center @ other.center.T
        offset_bound = products + radius * other_norms + (norms + radius) * other.radius
        min_distance = np.maximum(
            np.sqrt(np.maximum(norms**2 + other_norms**2 - 2 * products, 0))
            - radius
            - other.radius,
            0,
        )
        squared_norm_sum = max_norm**2 + other.reach**2
        return (
            np.minimum(offset_bound, (squared_norm_sum - min_distance**2) / 2)
            + BOUND_TOLERANCE * squared_norm_sum
        )


class CoverTree:
    """A cover tree built top down. Node ``n`` holds the vectors ``order[start[n]:end[n]]``.

    Child centers are chosen by farthest-first traversal from the parent's center, at 1 / `BASE` of its radius,
    which ensures nesting and separation. In high dimensions this would select nearly every point, so fan-out is
    capped at `MAX_CHILDREN` and each covering radius is measured rather than derived from the level.
    """

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        points = vectors.astype(float)
        squared_norms = np.einsum("ij,ij->i", points, points)
        self.order = np.arange(len(points))
        nodes, node_metadata = [(0, 0, len(points))], []
        for center, start, end in nodes:
            members = self.order[start:end]
            max_children = min(MAX_CHILDREN, -(-len(members) // leaf_rows))
            centers, assignments, radius = _select_child_centers(
                points, squared_norms, members, center, max_children
            )
            self.order[start:end] = members[np.argsort(assignments, kind="stable")]
            sizes = np.bincount(assignments, minlength=len(centers))
            ends = start + np.cumsum(sizes)
            children = [
                child
                for child in zip(centers, ends - sizes, ends, strict=True)
                if child[1] < child[2]
            ]
            children = children if len(children) > 1 else []
            node_metadata.append(
                (
                    radius,
                    np.sqrt(squared_norms[members].max()),
                    len(nodes),
                    len(nodes) + len(children),
                )
            )
            nodes.extend(children)
        centers, self.start, self.end = np.array(nodes).T
        radius, max_norm, self.first_child, self.children_end = map(
            np.array, zip(*node_metadata, strict=True)
        )
        self.balls, self.is_leaf = (
            BoundingBalls(points[centers], radius, max_norm),
            self.first_child == self.children_end,
        )

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return _concat_ranges(self.first_child[nodes], self.children_end[nodes])

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return self.order[_concat_ranges(self.start[nodes], self.end[nodes])]


class VectorBlock(NamedTuple):
    """Integer vectors of equal dimension, with their IDs."""

    ids: np.ndarray
    vectors: np.ndarray


class DualTreeSearch:
    """Top-``k`` inner product search over a block, with an inclusive minimum score per query.

    Ties go to the smaller ID, and matches with the query's own ID are excluded. ``scored`` counts the inner
    products computed.
    """

    def __init__(
        self,
        queries: VectorBlock,
        data: VectorBlock,
        k: int,
        min_scores: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = min_scores.copy()
        self._query_tree = CoverTree(queries.vectors, leaf_rows)
        self._data_tree = CoverTree(data.vectors, leaf_rows)
        exact_as_float = (
            self._query_tree.balls.reach[0] * self._data_tree.balls.reach[0] < 2**52
        )
        self._data_vectors = data.vectors.astype(float if exact_as_float else np.int64)
        self.scored = 0

    def hits(self) -> np.ndarray:
        """Return a 3 x N array whose rows are query indices, data vector indices and scores."""
        return np.hstack([np.empty((3, 0), np.int64), *self._descend()])

    def _descend(self) -> Iterator[np.ndarray]:
        """Traverse both trees, expanding the node with the larger radius in each pair that cannot be pruned."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            query_rows = query_tree.members([query_node])
            radius_threshold = (
                -1
                if query_tree.is_leaf[query_node]
                else query_tree.balls.radius[query_node]
            )
            while len(
                data_nodes := data_nodes[
                    self._bounds(query_node, data_nodes)
                    >= self._floors[query_rows].min()
                ]
            ):
                should_expand = ~data_tree.is_leaf[data_nodes] & (
                    data_tree.balls.radius[data_nodes] > radius_threshold
                )
                if not should_expand.any():
                    break
                data_nodes = np.append(
                    data_nodes[~should_expand],
                    data_tree.children(data_nodes[should_expand]),
                )
            if len(data_nodes) and query_tree.is_leaf[query_node]:
                for start in range(0, len(query_rows), LEAF_ROWS):
                    yield self._scan(
                        query_rows[start : start + LEAF_ROWS],
                        data_nodes,
                        self._bounds(query_node, data_nodes),
                    )
            elif len(data_nodes):
                stack.extend(
                    (child, data_nodes) for child in query_tree.children([query_node])
                )

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        return self._query_tree.balls.pick([query_node]).best_scores(
            self._data_tree.balls.pick(data_nodes)
        )[0]

    def _scan(
        self, query_rows: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Score leaves by descending upper bound until none can reach the lowest kth-best score of the queries."""
        vectors = self._queries.vectors[query_rows].astype(self._data_vectors.dtype)
        top_scores = np.full((len(query_rows), self._k), NO_SCORE)
        hit_batches = [np.empty((3, 0), np.int64)]
        pending = np.argsort(-bounds)
        batch_size = FIRST_SCORED_ROWS
        sizes = self._data_tree.end[leaves] - self._data_tree.start[leaves]
        while len(
            pending := pending[bounds[pending] >= self._floors[query_rows].min()]
        ):
            count = np.searchsorted(np.cumsum(sizes[pending]), batch_size) + 1
            data_rows = self._data_tree.members(leaves[pending[:count]])
            pending = pending[count:]
            batch_size = batch_size * 8
            scores = (vectors @ self._data_vectors[data_rows].T).astype(np.int64)
            scores[self._queries.ids[query_rows, None] == self._data.ids[data_rows]] = (
                NO_SCORE
            )
            self.scored += scores.size
            top_scores = np.partition(
                np.hstack([top_scores, scores]), -self._k, axis=1
            )[:, -self._k :]
            self._floors[query_rows] = np.maximum(
                self._floors[query_rows], np.maximum(top_scores[:, 0], NO_SCORE + 1)
            )
            row, column = np.nonzero(scores >= self._floors[query_rows, None])
            hit_batches.append(
                np.array([query_rows[row], data_rows[column], scores[row, column]])
            )
        hits = np.hstack(hit_batches)
        hits = hits[:, hits[2] >= self._floors[hits[0]]]
        hits = hits[:, np.lexsort((self._data.ids[hits[1]], -hits[2], hits[0]))]
        return hits[
            :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < self._k
        ]


def _select_child_centers(
    points: np.ndarray,
    squared_norms: np.ndarray,
    members: np.ndarray,
    center: int,
    max_children: int,
) -> tuple[list, np.ndarray, float]:
    """Return a node's child centers, each member's nearest child and the node's covering radius."""
    member_points = points[members]
    member_squared_norms = squared_norms[members]

    def compute_distances(origin: int) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                member_squared_norms
                + squared_norms[origin]
                - 2 * (member_points @ points[origin]),
                0,
            )
        )

    centers = [center]
    assignments = np.zeros(len(members), int)
    min_distances = compute_distances(center)
    radius = min_distances.max()
    while len(centers) < max_children and min_distances.max() > radius / BASE:
        centers.append(members[min_distances.argmax()])
        new_distances = compute_distances(centers[-1])
        assignments[new_distances < min_distances] = len(centers) - 1
        min_distances = np.minimum(min_distances, new_distances)
    return centers, assignments, radius


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into a single array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
