"""Approximate maximum inner product search using random projection forests.

Every vector is indexed. A routing tree, fitted on a sample no larger than a shard, partitions the
vectors into cells, and each cell is hash-partitioned into shards of bounded size. Each shard builds
a forest and tunes its probe count to the target recall, using brute-force results for a sample of
its own vectors as ground truth. Queries are routed in blocks to the shards of their nearest cells,
leaf candidates are reranked by exact inner product, and Spark merges the per-shard top-k results.
A second pass searches every other cell whose norms and directions could still reach the query's
k-th best score, so a cell is pruned only if it cannot contain a neighbour. Queries may be
distributed differently from a shard's vectors, so the probe count is retuned on a sample per block.

Both inputs have the columns (vec_id, embedding); other columns are ignored. A row is skipped if its
id is null, or if its vector is null, empty or zero, or has a null or non-finite component. Rows are
deduplicated by id, keeping the greatest vector. Only vectors of the same dimension are compared.
"""

import io
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from landfall.llm.arrays import Ragged
from landfall.llm.corpus import hash_to_uniform
from landfall.llm.forest import Forest, normalize_vectors, to_flat_indices
from landfall.llm.routing import Cone, Router, to_polar
from landfall.operators.joins import join_lookup
from landfall.storage.workspace import Scratch, materialize

NUM_TREES = 32
TARGET_RECALL = 0.96

# Number of vectors per shard, or queries per block, sampled to measure recall.
RECALL_SAMPLE_SIZE = 256

# Maximum rows per shard and per query block, and maximum total vector elements in either.
SHARD_ROWS, BLOCK_ROWS = 1 << 14, 1 << 12
_MAX_GROUP_ELEMENTS = 1 << 22

_QUERIES_PER_SEARCH = 256
_QUERIES_PER_RERANKING = 64
_CELL_KEY = ("dimensions", "cell")
_SHARD_SCHEMA = (
    "dimensions int, cell long, shard long, recall double, content binary, "
    "cone struct<axis: array<double>, angle: double, shortest: double, longest: double>"
)


@dataclass(frozen=True)
class ForestIndex:
    """Top-k index stored in `shards` as (dimensions, cell, shard, recall, content, cone).

    `neighbours` is k. There is one router per dimensionality whose vectors do not fit in one shard.
    """

    shards: DataFrame
    routers: Mapping[int, Router]
    neighbours: int
    recall: float = TARGET_RECALL

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        neighbours: int,
        trees: int = NUM_TREES,
        recall: float = TARGET_RECALL,
        shard_rows: int = SHARD_ROWS,
    ) -> "ForestIndex":
        with Scratch(vectors.sparkSession, "vectors") as scratch:
            valid = scratch.keep(_filter_valid_vectors(vectors))
            routers = _fit_routers(valid, shard_rows, neighbours)
            top1_routers = {
                dims: router._replace(visits=1) for dims, router in routers.items()
            }
            shards = (
                _assign_groups(
                    scratch.keep(_assign_cells(valid, top1_routers)),
                    shard_rows,
                    "shard",
                )
                .groupBy(*_CELL_KEY, "shard")
                .applyInArrow(
                    lambda rows: _build_shard(neighbours, trees, recall, rows),
                    _SHARD_SCHEMA,
                )
            )
            return cls(materialize(shards, "forests"), routers, neighbours, recall)

    def search(self, queries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Return each query's approximate nearest neighbours as (query_id, rank, vec_id, score).

        The query's own id is excluded, and ties are broken by the smaller id. Returns no rows if
        the index or `queries` is empty.
        """
        routed = materialize(
            _assign_cells(_filter_valid_vectors(queries), self.routers), "queries"
        )
        candidates = self._visit(routed.withColumn("floor", lit(-math.inf)), block_rows)
        if not self.routers:
            return self._best(candidates)

        top_k = materialize(self._best(candidates), "nearest")
        min_scores = top_k.where(col("rank") == self.neighbours).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        with_min_scores = routed.join(min_scores, "vec_id", "left").fillna(
            -math.inf, ["floor"]
        )
        cones = self.shards.select(*_CELL_KEY, "cone").toArrow()
        rerouted = materialize(
            _assign_remaining_cells(with_min_scores, cones), "queries"
        )
        return self._best(
            top_k.drop("rank").unionByName(self._visit(rerouted, block_rows))
        )

    def _visit(self, routed: DataFrame, block_rows: int) -> DataFrame:
        """Return each query's top-k candidates from every shard in its `cells`."""
        blocks = _assign_groups(routed, block_rows, "block")
        neighbours, recall = self.neighbours, self.recall
        tile_key = *_CELL_KEY, "shard", "block"
        queries = join_lookup(
            blocks, self.shards.select(*_CELL_KEY, "shard"), _CELL_KEY
        )
        shards = join_lookup(
            self.shards, blocks.select(*_CELL_KEY, "block").distinct(), _CELL_KEY
        )
        return (
            shards.groupBy(*tile_key)
            .cogroup(queries.groupBy(*tile_key))
            .applyInArrow(
                lambda shard_table, block: _search_shard(
                    neighbours, recall, shard_table, block
                ),
                "query_id long, vec_id long, score double",
            )
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return ranked.where(col("rank") <= self.neighbours)


class Shard(NamedTuple):
    """Index shard sorted by id. Vectors are deduplicated: row i uses `vectors[vector_of[i]]`."""

    ids: np.ndarray
    vector_of: np.ndarray
    vectors: np.ndarray
    probes: int
    forest: Forest

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *self[:-1], *self.forest)
        return buffer.getvalue()

    @classmethod
    def of_bytes(cls, content: bytes) -> "Shard":
        ids, vector_indices, vectors, probes, *forest = np.load(
            io.BytesIO(content)
        ).values()
        return cls(ids, vector_indices, vectors, int(probes), Forest(*forest))

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative (queries, vectors) candidate mask after each probe."""
        mask = np.zeros((len(queries), len(self.vectors)), bool)
        for indices in self.forest.probes(
            np.pad(normalize_vectors(queries), [(0, 0), (0, 1)])
        ):
            mask.reshape(-1)[to_flat_indices(indices, mask)] = True
            yield mask

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact inner products of each query's top-k candidates."""
        for probes, mask in enumerate(self.candidates(queries), 1):
            if probes >= self.probes and mask.sum(axis=1).min() > k:
                break
        scored = zip(
            query_ids,
            queries,
            mask,
            self._products(queries, mask),
            self._noise(queries),
        )
        for query_id, query, is_candidate, products, tolerance in scored:
            rows = np.flatnonzero(
                is_candidate.take(self.vector_of) & (self.ids != query_id)
            )
            indices = self.vector_of.take(rows)
            top_k = _top_k_indices_with_slack(products.take(indices), k, tolerance)
            if len(top_k) > k:
                # Rescore near-ties so the result does not depend on other queries in the batch.
                top_k = _top_k_indices(self.vectors.take(indices, axis=0) @ query, k)
            # Sum row by row so identical vectors get exactly the same score in every shard.
            scores = np.einsum(
                "nd,d->n", self.vectors.take(indices[top_k], axis=0), query
            )
            yield self.ids[rows[top_k]], scores

    def _products(self, queries: np.ndarray, mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's inner products with its candidates, batching to share vector reads."""
        for start in range(0, len(queries), _QUERIES_PER_RERANKING):
            batch = slice(start, start + _QUERIES_PER_RERANKING)
            batch_candidates = np.flatnonzero(mask[batch].any(axis=0))
            for row in queries[batch] @ self.vectors.take(batch_candidates, axis=0).T:
                products = np.zeros(len(self.vectors))
                products[batch_candidates] = row
                yield products

    def _noise(self, queries: np.ndarray) -> np.ndarray:
        """Return a per-query bound on how much summation order can change a score difference."""
        bound = np.maximum(self.vectors.max(), -self.vectors.min()) * np.abs(
            queries
        ).sum(axis=1)
        return 8 * queries.shape[1] * np.spacing(bound)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # Spark orders NaN above all other values, so the infinity check also rejects it.
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    has_no_null = array_contains(embedding, math.inf).isNotNull()
    return (
        vectors.where(col("vec_id").isNotNull() & has_no_null)
        .where((max_abs > 0) & (max_abs < math.inf))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _cap_group_size(max_rows: int) -> Column:
    return least(lit(max_rows), ceil(_MAX_GROUP_ELEMENTS / col("dimensions")))


def _fit_routers(
    vectors: DataFrame, shard_rows: int, neighbours: int
) -> dict[int, Router]:
    sizes = (
        vectors.groupBy("dimensions")
        .count()
        .withColumn("most", _cap_group_size(shard_rows))
    )
    routers = {}
    for dims, num_rows, max_rows in sizes.where("count > most").collect():
        in_sample = (col("dimensions") == dims) & (
            hash_to_uniform("vec_id") * num_rows < max_rows
        )
        if len(sample := vectors.where(in_sample).toArrow()):
            routers[dims] = Router.fit(
                _to_embedding_matrix(sample), num_rows, max_rows, neighbours
            )
    return routers


def _assign_cells(vectors: DataFrame, routers: Mapping[int, Router]) -> DataFrame:
    """Add a `cells` column with the cells each vector is routed to, or [0] if it has no router."""

    @arrow_udf("array<long>")
    def route_to_cells(embeddings: pa.Array) -> pa.Array:
        rows = Ragged.of_lists(embeddings)
        cells = [[0]] * len(embeddings)
        for dims, router in routers.items():
            if len(indices := np.flatnonzero(rows.lengths == dims)):
                routes = router.cells(
                    rows.take(indices).values.reshape(len(indices), dims)
                )
                for row, row_cells in zip(indices, routes.tolist()):
                    cells[row] = row_cells
        return pa.array(cells, pa.list_(pa.int64()))

    return vectors.withColumn("cells", route_to_cells("embedding"))


def _assign_remaining_cells(queries: DataFrame, cones: pa.Table) -> DataFrame:
    """Replace each query's `cells` with the unsearched cells that could reach its `floor` score."""

    @arrow_udf("array<long>")
    def find_cells(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        rows = Ragged.of_lists(embeddings)
        cells = [[] for _ in range(len(embeddings))]
        for dims in np.unique(rows.lengths):
            indices = np.flatnonzero(rows.lengths == dims)
            directions, norms = to_polar(
                rows.take(indices).values.reshape(len(indices), dims)
            )
            cutoffs = min_scores.to_numpy()[indices]
            for shard in cones.filter(
                cones["dimensions"].to_numpy() == dims
            ).to_pylist():
                for row in indices[
                    ~(Cone(**shard["cone"]).ceilings(directions) * norms < cutoffs)
                ]:
                    cells[row].append(shard["cell"])
        return pa.array(cells, pa.list_(pa.int64()))

    return queries.withColumn(
        "cells", array_except(find_cells("embedding", "floor"), "cells")
    )


def _assign_groups(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> DataFrame:
    """Explode `cells` and hash-partition each cell's vectors into groups of bounded size."""
    exploded = vectors.withColumn("cell", explode("cells")).drop("cells")
    num_groups = ceil(count("*") / _cap_group_size(rows_per_group)).alias("groups")
    return (
        join_lookup(exploded, exploded.groupBy(*_CELL_KEY).agg(num_groups), _CELL_KEY)
        .withColumn(group_col, pmod(xxhash64("vec_id"), "groups"))
        .drop("groups")
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Add a dimension that equalises norms, so the largest inner product is the nearest neighbour.

    See Bachrach et al., "Speeding up the Xbox recommender system using a Euclidean transformation
    for inner-product spaces", 2014.
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = (scaled**2).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)


def _build_shard(
    neighbours: int, trees: int, recall: float, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors, vector_indices = np.unique(
        _to_embedding_matrix(rows), axis=0, return_inverse=True
    )
    forest = Forest.grow(
        _augment_to_equal_norm(vectors), trees, least_leaf=neighbours + 1
    )
    shard = Shard(rows["vec_id"].to_numpy(), vector_indices, vectors, 0, forest)
    probes, measured_recall = _tune_probe_count(
        shard, *_sample_shard_ground_truth(shard, neighbours), recall
    )
    content = shard._replace(probes=probes).to_bytes()
    cone = pa.StructArray.from_arrays(
        [[value] for value in Cone.around(vectors)], Cone._fields
    )
    return (
        rows.select([*_CELL_KEY, "shard"])[:1]
        .append_column("recall", [[measured_recall]])
        .append_column("content", [[content]])
        .append_column("cone", [cone])
    )


def _sample_shard_ground_truth(
    shard: Shard, neighbours: int
) -> tuple[np.ndarray, Ragged]:
    """Return a sample of the shard's vectors and the indices of their exact neighbours in it."""
    sample = np.random.default_rng(0).permutation(len(shard.vectors))[
        :RECALL_SAMPLE_SIZE
    ]
    products = shard.vectors[sample] @ shard.vectors.T
    products[np.arange(len(sample)), sample] = -np.inf
    ground_truth = Ragged.of_rows(
        (_top_k_indices(row, neighbours) for row in products), np.intp
    )
    return shard.vectors[sample], ground_truth


def _sample_query_ground_truth(
    shard: Shard, neighbours: int, block: pa.Table
) -> tuple[np.ndarray, Ragged]:
    """Return sampled queries and the indices of their exact neighbours scoring at least `floor`."""
    sample = block.take(
        np.random.default_rng(0).permutation(len(block))[:RECALL_SAMPLE_SIZE]
    )
    queries = _to_embedding_matrix(sample)
    ground_truth = []
    ids = sample["vec_id"].to_numpy()
    min_scores = sample["floor"].to_numpy()
    for query_id, min_score, scores in zip(ids, min_scores, queries @ shard.vectors.T):
        indices = shard.vector_of[
            (shard.ids != query_id) & (scores >= min_score)[shard.vector_of]
        ]
        ground_truth.append(
            np.unique(indices[_top_k_indices(scores[indices], neighbours)])
        )
    nonempty = np.flatnonzero([*map(len, ground_truth)])
    return queries[nonempty], Ragged.of_rows(ground_truth, np.intp).take(nonempty)


def _tune_probe_count(
    shard: Shard, queries: np.ndarray, ground_truth: Ragged, recall: float
) -> tuple[int, float]:
    """Return the smallest probe count that reaches the target `recall`, and the measured recall."""
    probes, measured_recall = 0, 1.0
    for probes, mask in enumerate(shard.candidates(queries), 1):
        measured_recall = float(mask[ground_truth.owners(), ground_truth.values].mean())
        if measured_recall >= recall:
            break
    return probes, measured_recall


def _search_shard(
    neighbours: int, recall: float, shard_table: pa.Table, block: pa.Table
) -> pa.Table:
    shard = Shard.of_bytes(shard_table["content"][0].as_py())
    block = block.sort_by("vec_id")
    probes, _ = _tune_probe_count(
        shard, *_sample_query_ground_truth(shard, neighbours, block), recall
    )
    shard = shard._replace(probes=max(shard.probes, probes))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_embedding_matrix(block)
    results = []
    for start in range(0, len(queries), _QUERIES_PER_SEARCH):
        batch = slice(start, start + _QUERIES_PER_SEARCH)
        results += shard.nearest(query_ids[batch], queries[batch], neighbours)
    ids, scores = zip(*results)
    columns = (
        np.repeat(query_ids, [*map(len, ids)]),
        np.concatenate(ids),
        np.concatenate(scores),
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _top_k_indices_with_slack(
    scores: np.ndarray, k: int, slack: float = 0.0
) -> np.ndarray:
    """Return the indices of the top-k scores, plus any within `slack` of the k-th largest."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(~(scores < np.partition(scores, -k)[-k] - slack))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top-k scores, highest first, breaking ties by lowest index."""
    candidates = _top_k_indices_with_slack(scores, k)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
