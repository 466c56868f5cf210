"""A forest of random-projection trees over the vectors of one shard.

Each node splits its vectors in half along a direction derived from two random ones. All trees
share one priority queue per query. A branch's cost is the sum of squared margins by which the
query lies on the wrong side of its ancestors' hyperplanes, and the lowest-cost branches across all
trees are explored first (Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional
data", 2014). The search is vectorized across queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAVES_PER_PROBE = 32


class Forest(NamedTuple):
    """Arrays indexed by tree and node. Node 1 is the root; node n has children 2n and 2n + 1."""

    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, trees: int, least_leaf: int) -> "Forest":
        rng = np.random.default_rng(0)
        depth = max(1, len(points) // least_leaf).bit_length() - 1
        num_leaves = 1 << depth
        normals = np.zeros((trees, num_leaves, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, num_leaves), np.float32)
        # Pad with a few duplicate points so that all leaves have the same size.
        leaves = np.empty((trees, num_leaves, -(-len(points) // num_leaves)), np.int32)
        for tree in range(trees):
            order = np.resize(rng.permutation(len(points)), leaves[tree].size)
            for level in range(depth):
                nodes = slice(1 << level, 2 << level)
                order = rng.permuted(order.reshape(1 << level, -1), axis=1)
                normals[tree, nodes], thresholds[tree, nodes], order = _split_at_median(
                    points, order
                )
            leaves[tree] = order.reshape(num_leaves, -1)
        return cls(normals, thresholds, leaves)

    def probes(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices in each query's next batch of leaves until all are visited."""
        num_trees, num_leaves, _ = self.leaves.shape
        normals, thresholds, leaves = (
            array.reshape(-1, *array.shape[2:]) for array in self
        )
        costs = np.zeros((len(queries), num_trees), np.float32)
        branches = np.tile(
            2 * num_leaves * np.arange(num_trees, dtype=np.int32) + 1, (len(queries), 1)
        )
        while np.isfinite(costs).any():
            order = np.argpartition(
                costs, min(_LEAVES_PER_PROBE, costs.shape[1] - 1), axis=1
            )
            order = to_flat_indices(order, costs)
            (cost, costs), (branch, branches) = (
                np.hsplit(queue.take(order), [_LEAVES_PER_PROBE])
                for queue in (costs, branches)
            )
            tree, node = np.divmod(branch, 2 * num_leaves)
            pending_costs = [costs]
            pending_branches = [branches]
            while len(internal := np.flatnonzero(node < num_leaves)):
                parents = node.take(internal)
                plane_ids = num_leaves * tree.take(internal) + parents
                node_queries = queries.take(internal // node.shape[1], axis=0)
                signed_distances = np.einsum(
                    "nd,nd->n", normals.take(plane_ids, axis=0), node_queries
                ) - thresholds.take(plane_ids)
                margins = np.full(node.shape, np.inf, np.float32)
                margins.put(internal, signed_distances)
                node.put(internal, 2 * parents + (signed_distances > 0))
                pending_costs.append(cost + margins**2)
                pending_branches.append(2 * num_leaves * tree + (node ^ 1))
            yield leaves.take(num_leaves * tree + node - num_leaves, axis=0).reshape(
                len(queries), -1
            )
            costs, branches = _compact_queues(
                np.hstack(pending_costs), np.hstack(pending_branches)
            )

    def leaf_costs(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's priority queue cost for every leaf of the first tree."""
        margins = queries @ self.normals[0].T - self.thresholds[0]
        costs = np.zeros((len(queries), 1), np.float32)
        while (width := costs.shape[1]) < margins.shape[1]:
            violations = np.maximum(
                margins[:, width : 2 * width, None] * np.float32([1, -1]), 0
            )
            costs = (costs[..., None] + violations**2).reshape(len(queries), -1)
        return costs


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length and cast to float32. All vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def to_flat_indices(column_indices: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Convert per-row column indices to flat indices, which are much faster than 2-D indexing."""
    return column_indices + matrix.shape[1] * np.arange(len(matrix))[:, None]


def _split_at_median(
    points: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normal, median and projection-sorted indices for each row of shuffled indices."""
    members = points.take(order, axis=0)
    size = order.shape[1]
    initial_projections = (members @ (members[:, 0] - members[:, 1])[..., None])[..., 0]
    # The direction between the two halves' centroids fits the data better than a two-point one.
    signs = np.ones(order.shape, np.float32)
    signs.put(
        to_flat_indices(np.argsort(initial_projections, axis=1)[:, : size // 2], signs),
        -1,
    )
    normals = (signs[:, None] @ members)[:, 0]
    normals /= np.linalg.norm(normals, axis=1, keepdims=True) + 1e-30
    projections = (members @ normals[..., None])[..., 0]
    sorted_indices = to_flat_indices(np.argsort(projections, axis=1), projections)
    medians = projections.take(sorted_indices[:, (size - 1) // 2 : size // 2 + 1]).mean(
        axis=1
    )
    return normals, medians, order.take(sorted_indices)


def _compact_queues(
    costs: np.ndarray, branches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop empty (infinite-cost) slots, shrinking all queues to the length of the longest."""
    is_pending = np.isfinite(costs)
    order = np.argsort(~is_pending, axis=1, kind="stable")[
        :, : is_pending.sum(axis=1).max()
    ]
    order = to_flat_indices(order, costs)
    return costs.take(order), branches.take(order)
