"""Connected components of similar sets within groups, without enumerating all pairs.

A set is represented by a sketch (node, values, bound): its sorted hash values up to `bound`. Two
sketches contain the full union of their sets up to the smaller bound, and the fraction of that
union sketch present in both estimates the Jaccard similarity. When the bound is `UNBOUNDED`, the
sketches are the full sets and the estimate is exact.

Each member is first compared with its group's leader, the member with the highest typicality.
Members similar to the leader are connected through it and never compared with each other, so a
large group of near-duplicates costs one comparison per member. The same holds for a large group of
texts generated from one template: counting the values unique to each member rules out those that
cannot be similar. The remaining members are compared in tiles of bounded size, and each tile emits
at most one edge per member. These optimisations preserve connectivity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from landfall.llm.arrays import Ragged
from landfall.operators.components import connected_components, find_component_roots
from landfall.operators.joins import salted_join
from landfall.storage.workspace import Scratch

UNBOUNDED = 2**63 - 1

# Approximate limits on the number of values and members per block. A tile is a pair of blocks.
BLOCK_VALUES = 1 << 19
BLOCK_MEMBERS = 1 << 10

_COLUMNS_PER_PRODUCT = 2048
_PAIR_COLUMNS = ["node", "leader", "crowded"]

# _OPEN members are compared with all others. Pairs of _ALOOF members are skipped because they
# cannot be similar, and pairs of _SETTLED members because the leader already connects them.
_MEMBER_STATUSES = _OPEN, _ALOOF, _SETTLED = range(3)


def find_candidate_clusters(
    members: DataFrame,
    sketches: DataFrame,
    percent: int,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return (node, component), linking group members whose estimated similarity meets `percent`.

    Groups larger than a block are merged without comparison. At that size, false positives would
    connect most members anyway, and it is cheaper to separate them using their full sets. The
    inputs are as for `find_similar_components`, except that sketches may have any bound.
    """
    with Scratch(members.sparkSession, "clusters") as scratch:
        followers = scratch.keep(_with_leaders(members, block_members))
        uncrowded = followers.where("NOT crowded")
        crowded_edges = followers.where("crowded").select("node", "leader")
        compared = scratch.keep(_compare_to_leaders(uncrowded, sketches, percent))
        tiles = _tiles(
            scratch.keep(_classify_members(uncrowded, compared)),
            sketches,
            block_members,
        )
        return connected_components(
            _build_edges(compared, tiles, percent).union(crowded_edges)
        )


def find_similar_components(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return (node, component) for nodes at least `percent` similar to another in the same group.

    `sets` holds unbounded sketches. `members` is (group, node, size, typicality), where `size` is
    the number of values in the sketch. Both inputs are read several times, so materialize them.
    """
    with Scratch(members.sparkSession, "links") as scratch:
        followers = scratch.keep(_with_leaders(members, block_members))
        compared = scratch.keep(_compare_to_leaders(followers, sets, percent))
        classified = scratch.keep(
            _prune_by_similarity_bound(
                _classify_members(followers, compared), compared, percent
            )
        )
        return connected_components(
            _build_edges(compared, _tiles(classified, sets, block_members), percent)
        )


def _with_leaders(members: DataFrame, block_members: int) -> DataFrame:
    leader = max_by("node", struct("typicality", "node")).alias("leader")
    leaders = members.groupBy("group").agg(leader, (count("*") - 1).alias("followers"))
    followers = salted_join(members, leaders, ["group"]).where("node != leader")
    return followers.withColumn("crowded", col("followers") > block_members)


def _compare_to_leaders(
    followers: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Flag members `similar` to their leader; in large groups, `besides` is the set difference."""
    pairs = followers.select(*_PAIR_COLUMNS).distinct()
    leaders = sketches.select("node", "values", "bound").toDF(
        "leader", "others", "other_bound"
    )
    overlap = F.size(array_intersect("values", "others")).cast("long")
    total_size = _count_up_to("values", "other_bound") + _count_up_to("others", "bound")
    is_similar = _meets_jaccard_threshold(percent, overlap, total_size).alias("similar")
    difference = when(col("crowded"), array_except("values", "others")).alias("besides")
    joined = salted_join(pairs, leaders, ["leader"]).join(sketches, "node")
    return joined.select(*_PAIR_COLUMNS, is_similar, difference)


def _classify_members(followers: DataFrame, compared: DataFrame) -> DataFrame:
    status = when(col("similar"), _SETTLED).otherwise(_OPEN).alias("camp")
    joined = followers.where("followers > 1").join(
        compared.where("similar"), _PAIR_COLUMNS, "left"
    )
    return joined.select("group", *_PAIR_COLUMNS, "size", status)


def _prune_by_similarity_bound(
    classified: DataFrame, compared: DataFrame, percent: int
) -> DataFrame:
    """Prune members of large groups using an upper bound on their Jaccard similarity.

    Values unique to a member count towards all of its unions and none of its intersections. A
    member is dropped if it would miss the threshold even against one with no unique values, and
    marked `_ALOOF` if it would miss it against one with the same size and unique count.
    """
    unique_counts = (
        compared.select(*_PAIR_COLUMNS, explode("besides").alias("value"))
        .groupBy("leader", "crowded", "value")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("private"))
    )
    size, status = col("size"), col("camp")
    max_overlap = size - coalesce("private", lit(0))
    low_overlap = (status == _OPEN) & ~_meets_jaccard_threshold(
        percent, max_overlap, 2 * size
    )
    return (
        classified.join(unique_counts, _PAIR_COLUMNS, "left")
        .where(_meets_jaccard_threshold(percent, max_overlap, size + max_overlap))
        .select(
            "group",
            "node",
            "size",
            when(low_overlap, _ALOOF).otherwise(status).alias("camp"),
        )
    )


def _build_edges(compared: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    tile_edges = tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _link_tile(percent, tile), "a long, b long"
    )
    return tile_edges.union(compared.where("similar").select("node", "leader"))


def _count_up_to(values: str, bound: str) -> Column:
    bounded = F.filter(values, lambda value: value <= col(bound))
    return F.size(when(col(bound) == UNBOUNDED, col(values)).otherwise(bounded)).cast(
        "long"
    )


def _meets_jaccard_threshold(percent: int, overlap, total_size):
    """Check whether `overlap` is at least `percent` of the union size, `total_size - overlap`."""
    return (100 + percent) * overlap >= percent * total_size


def _tiles(classified: DataFrame, sketches: DataFrame, block_members: int) -> DataFrame:
    """Replicate each member to every pair of blocks (low, high) in which it must be compared.

    A group's blocks are numbered in status order. Blocks with the same status are only paired if
    that status is `_OPEN`.
    """
    status = col("camp")
    blocks = col("blocks")
    partner_idx = col("turn")
    weight = greatest("size", lit(BLOCK_VALUES // block_members))
    weights = [F.sum(when(status == s, weight).otherwise(0)) for s in _MEMBER_STATUSES]
    layout = (
        classified.groupBy("group")
        .agg(array(*[ceil(total / BLOCK_VALUES) for total in weights]).alias("blocks"))
        .where((blocks[_OPEN] > 0) | (least(blocks[_ALOOF], blocks[_SETTLED]) > 0))
    )
    num_status_blocks = get(blocks, status)
    offset = sum(when(status > s, blocks[s]).otherwise(0) for s in _MEMBER_STATUSES)
    num_skipped = when(status == _OPEN, 0).otherwise(num_status_blocks)
    num_partners = sum(blocks[s] for s in _MEMBER_STATUSES) - num_skipped
    return (
        salted_join(classified, layout, ["group"])
        .join(sketches, "node")
        .withColumn("block", offset + pmod(xxhash64("node"), num_status_blocks))
        .withColumn("turn", explode(sequence(lit(0), num_partners - 1)))
        .withColumn(
            "partner",
            when(partner_idx < offset, partner_idx).otherwise(
                partner_idx + num_skipped
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "node", "values", "bound")
    )


def _link_tile(percent: int, tile: pa.Table) -> pa.Table:
    nodes, bounds, blocks = (
        tile[name].to_numpy() for name in ("node", "bound", "block")
    )
    sketches = Ragged.of_lists(tile["values"].combine_chunks())
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )

    def count_within_bounds(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        other_bounds = bounds[other_rows]
        counts = [
            np.searchsorted(values, other_bounds, "right")
            for values in sketches.take(rows)
        ]
        return np.array(counts, np.int64).reshape(len(rows), len(other_rows))

    total_sizes = count_within_bounds(left, right) + count_within_bounds(right, left).T
    overlaps = _count_intersections(sketches, left, right)
    a, b = np.nonzero(_meets_jaccard_threshold(percent, overlaps, total_sizes))
    roots = nodes[find_component_roots(len(nodes), left[a], right[b])]
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)


def _count_intersections(
    sketches: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each (left, right) pair using incidence matrix products."""
    order = np.argsort(sketches.values)
    row_indices = sketches.owners()[order]
    _, value_counts = np.unique(sketches.values[order], return_counts=True)
    postings = Ragged.of_lengths(row_indices, value_counts).take(
        np.flatnonzero(value_counts > 1)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(postings), _COLUMNS_PER_PRODUCT):
        columns = postings.take(
            np.arange(start, min(start + _COLUMNS_PER_PRODUCT, len(postings)))
        )
        incidence = np.zeros((len(sketches), len(columns)), np.float32)
        incidence[columns.values, columns.owners()] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
