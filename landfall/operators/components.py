"""Connected components by iterative graph contraction.

Each iteration merges every node into its neighbour with the lowest random rank and relabels the
edges. Regardless of topology, the graph is expected to shrink by a constant factor each time, so
even a long chain needs only O(log n) iterations (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each task first merges the components within its own
partition, which reduces the number of small iterations at the end.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from landfall.operators.joins import Lookup, join_lookup, measure
from landfall.storage.workspace import Scratch

_EDGES_PER_MERGE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the edges (`a`, `b`), ignoring self-loops.

    Nodes must be non-null longs. Each component is identified by an arbitrary member node.
    """
    mappings: list[Lookup] = []
    with Scratch(edges_df.sparkSession, "components") as scratch:
        # Unlike a checkpoint, writing a table also resets Spark's size estimates, which would
        # otherwise compound across iterations.
        edges_df, edge_count = scratch.keep_counted(_normalize_edges(edges_df))
        while edge_count or not mappings:
            # Larger partitions let each task merge more nodes locally.
            coalesced_df = edges_df.coalesce(edge_count // _EDGES_PER_MERGE + 1)
            representatives = measure(
                _choose_representatives(coalesced_df, seed=len(mappings))
            )
            mappings.append(representatives)
            relabelled_df = _relabel_nodes(
                _relabel_nodes(edges_df, "a", representatives), "b", representatives
            )
            edges_df, edge_count = scratch.keep_counted(_normalize_edges(relabelled_df))

    final_mapping = mappings.pop()
    for representatives in reversed(mappings):
        final_mapping = measure(
            _relabel_nodes(representatives.rows, "leader", final_mapping)
        )
    return final_mapping.rows.select("node", col("leader").alias("component"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges_df.where(col("a") != col("b")).select(*endpoints).distinct()


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node in any of its partition-local components."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    ranked_df = edges_df.select(
        "a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b")
    )
    merged_df = ranked_df.mapInArrow(_merge_partition_edges, "node long, leader long")
    return merged_df.groupBy("node").agg(
        min_by("leader", rank("leader")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, node_col: str, representatives: Lookup) -> DataFrame:
    labels = representatives.derived(
        representatives.rows.select("node", "leader").toDF(node_col, "_new")
    )
    joined_df = join_lookup(df, labels, [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_new", node_col)).drop("_new")


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_MERGE:
            yield _find_local_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    nodes = nodes[rank_order]
    a, b = np.argsort(rank_order)[inverse_indices].reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "leader": nodes[find_component_roots(len(nodes), a, b)]}
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest zero-based index in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a][roots_differ]
        b = parent[b][roots_differ]
    return parent
