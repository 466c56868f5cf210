"""Partition vectors into cells by direction so that queries can avoid a full scan."""

import math
from typing import NamedTuple

import numpy as np

from landfall.llm.forest import Forest, normalize_vectors

# Fraction of a query's nearest neighbours by cosine that the initially probed cells should contain.
_TARGET_RECALL = 0.985
_CALIBRATION_QUERIES = 512

# Exceeds the float32 rounding error in a cosine.
_ROUNDING_TOLERANCE = 1e-6


class Router(NamedTuple):
    """Routes vectors to cells, the leaves of a single tree. `visits` is the initial probe count."""

    tree: Forest
    visits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, rows: int, rows_per_cell: int, neighbours: int
    ) -> "Router":
        """Fit on a sample drawn from `rows` vectors, with up to about `rows_per_cell` per cell.

        The probe count is calibrated on direction only. Vectors with larger norms in other cells
        can have larger inner products; `Cone` bounds identify those cells.
        """
        points = np.unique(normalize_vectors(sample), axis=0)
        num_cells = 1 << math.ceil(math.log2(max(1, rows / rows_per_cell)))
        tree = Forest.grow(
            points, 1, least_leaf=max(len(points) // num_cells, 2 * neighbours + 2)
        )
        if tree.leaves.shape[1] == 1:
            return cls(tree, 1)

        query_idx = np.random.default_rng(0).permutation(len(points))[
            :_CALIBRATION_QUERIES
        ]
        similarities = points[query_idx] @ points.T
        similarities[np.arange(len(query_idx)), query_idx] = -np.inf
        k = math.ceil(neighbours * len(sample) / rows)
        nearest = np.array(
            [np.argpartition(row, -k)[-k:].copy() for row in similarities]
        )
        ranks = np.argsort(cls(tree, num_cells).cells(points[query_idx]), axis=1)
        neighbour_ranks = np.take_along_axis(
            ranks, cls(tree, 1).cells(points)[nearest, 0], axis=1
        )
        return cls(
            tree, 1 + int(np.quantile(neighbour_ranks, _TARGET_RECALL, method="higher"))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with the cell that contains it."""
        costs = self.tree.leaf_costs(normalize_vectors(vectors))
        return np.argsort(costs, axis=1, kind="stable")[:, : self.visits]


class Cone(NamedTuple):
    """A bounding cone for vectors within `angle` of `axis`, with norms in [shortest, longest]."""

    axis: list[float]
    angle: float
    shortest: float
    longest: float

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Cone":
        unit_vectors, norms = to_polar(vectors)
        total = unit_vectors.sum(axis=0, keepdims=True)
        axis = to_polar(total)[0][0] if total.any() else unit_vectors[0]
        angle = math.acos(max(-1, (unit_vectors @ axis).min() - _ROUNDING_TOLERANCE))
        return cls(axis.tolist(), angle, float(norms.min()), float(norms.max()))

    def ceilings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each unit vector's inner product with any vector in the cone."""
        angles = np.arccos(
            np.clip(unit_vectors @ self.axis + _ROUNDING_TOLERANCE, -1, 1)
        )
        cosines = np.cos(np.maximum(angles - self.angle, 0)) + _ROUNDING_TOLERANCE
        return cosines * np.where(cosines > 0, self.longest, self.shortest)


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose vectors into unit vectors and norms. All vectors must be non-zero."""
    unit_vectors = normalize_vectors(vectors).astype(np.float64)
    return unit_vectors, np.einsum("nd,nd->n", unit_vectors, vectors)
