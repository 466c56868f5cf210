"""Weighted PageRank for graphs where few nodes have outgoing edges, such as flows between states.

Dangling nodes (those without outgoing edges) distribute their score uniformly, just as
teleportation does. The scores are therefore proportional to the unnormalized rank `pull`:

    pull(node) = 1 + damping * sum over incoming edges of share(edge) * pull(source)

Only the non-dangling nodes depend on each other in this system (Ipsen and Selee, "PageRank
computation, with special attention to dangling nodes", 2007). Their transition matrix is repeatedly
squared with a self-join, doubling the number of steps it represents each time. It can grow to one
row per pair of non-dangling nodes. A final join computes the scores of all other nodes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.operators.joins import join_lookup, measure
from landfall.storage.workspace import checkpoint, checkpoint_with_metrics


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute (node, inbound_weight, score) from distinct (source, target, weight) edges.

    Scores sum to 1. Nodes must not be null.
    """
    edges_df = checkpoint(edges_df)
    sources = measure(edges_df.groupBy("source").agg(F.sum("weight").alias("outgoing")))
    transitions_df = join_lookup(edges_df, sources, ["source"]).withColumn(
        "share", damping * col("weight") / col("outgoing")
    )
    sources_as_targets = sources.derived(
        sources.rows.select(col("source").alias("target"))
    )
    non_dangling_edges_df = join_lookup(
        transitions_df, sources_as_targets, ["target"], "semi"
    )
    ranks_df = _propagate_rank(
        sources_as_targets.rows,
        non_dangling_edges_df,
        count_required_squarings(damping, tolerance),
    )

    contributions_df = join_lookup(
        transitions_df, sources.derived(ranks_df), ["source"]
    ).select(
        col("target").alias("node"),
        "weight",
        (col("share") * col("pull")).alias("passed"),
    )
    nodes_df, metrics = checkpoint_with_metrics(
        contributions_df.union(sources.rows.select("source", lit(0), lit(0.0)))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("inbound_weight"), (1 + F.sum("passed")).alias("pull")
        ),
        pull=F.sum("pull"),
    )
    return nodes_df.select(
        "node", "inbound_weight", (col("pull") / metrics["pull"]).alias("score")
    )


def count_required_squarings(damping: float, tolerance: float) -> int:
    """Return the number of squarings needed to bring the truncation error below `tolerance`."""
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1")
    return math.ceil(math.log2(max(1, math.log(tolerance * (1 - damping), damping))))


def _propagate_rank(
    nodes_df: DataFrame, transitions_df: DataFrame, num_squarings: int
) -> DataFrame:
    """Return (source, pull). Matrix rows with a null source hold each node's accumulated rank."""
    is_rank_row = col("source").isNull()
    matrix_df = transitions_df.select("source", "target", "share").unionByName(
        nodes_df.withColumn("share", lit(1.0)), allowMissingColumns=True
    )
    for _ in range(num_squarings):
        matrix_df = checkpoint(matrix_df)
        left_df = matrix_df.toDF("source", "via", "a")
        right_df = matrix_df.toDF("via", "target", "b")
        products_df = left_df.join(right_df, "via").select(
            "source", "target", col("a") * col("b")
        )
        combined_df = matrix_df.where(is_rank_row).union(products_df)
        matrix_df = combined_df.groupBy("source", "target").agg(
            F.sum("share").alias("share")
        )
    return matrix_df.where(is_rank_row).drop("source").toDF("source", "pull")
