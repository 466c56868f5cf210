"""Near-duplicate detection with bottom-k sketches.

A document's shingles are hashed with a single hash function, and its sketch keeps the k smallest.

1. Merge documents with identical shingle sets into one node.
2. Build an inverted index on sketch values to group nodes with overlapping sketches. Similar nodes
   share most of their sketch values, so each is indexed only by its rarest (prefix filtering).
3. Within each posting list, cluster candidate nodes by their union-sketch similarity estimate.
   All nodes in an oversized posting list proceed to the next step.
4. Within each cluster, verify candidates using the exact Jaccard similarity of their full sets.

A document's set consists of its distinct word shingles, after ASCII lowercasing. A text with too
few words becomes a single shingle. A null, empty or blank text has an empty set and matches
nothing. Every row is treated as a document, even if its id is null or duplicated. Each component
keeps the row with the smallest id (nulls last), and exactly one copy if that row is duplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from landfall.llm.arrays import (
    Ragged,
    iter_bounded_batches,
    hash_words,
    ragged_arange,
    mix64,
    split_words,
)
from landfall.llm.corpus import row_key, exclude_documents, wrap_documents
from landfall.llm.linking import (
    BLOCK_MEMBERS,
    UNBOUNDED,
    find_candidate_clusters,
    find_similar_components,
)
from landfall.operators.joins import join_lookup, salted_join
from landfall.storage.workspace import Scratch, materialize

_SKETCH_SCHEMA = "n_shingles long, digest binary, values array<long>, bound long"
_SET_SCHEMA = "node long, values array<long>, bound long"


@dataclass(frozen=True)
class NearDedup:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent`.

    `miss_chance` bounds the probability that sketching causes a false negative for a given pair.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-6
    block_members: int = BLOCK_MEMBERS

    def find(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, kept) for every (doc_id, text) row.

        `component_id` is the smallest id in the row's connected component. Other columns are
        ignored, and an empty input returns no rows.
        """
        return self._settle(docs).select(
            col("claim.key.doc_id").alias("doc_id"),
            "n_shingles",
            col("winner.key.doc_id").alias("component_id"),
            (col("claim.row") == col("winner.row")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per connected component with all its columns."""
        duplicates = self._settle(docs).where(col("claim.row") != col("winner.row"))
        has_same_key = (col("claim.key") == col("winner.key")).alias("repeat")
        return exclude_documents(
            wrap_documents(docs), duplicates.select("claim.key", has_same_key)
        )

    @property
    def sketch_percent(self) -> int:
        """The sketch similarity threshold whose false negative rate is at most `miss_chance`.

        Uses the Chernoff-Hoeffding bound, which also holds for sampling without replacement.
        """
        similarity = self.percent / 100

        def tail_bound(estimate: float) -> float:
            divergence = estimate * math.log(estimate / similarity)
            divergence += (1 - estimate) * math.log(
                (1 - estimate) / max(1 - similarity, 1e-12)
            )
            return math.exp(-self.sketch_size * divergence)

        thresholds = [
            p for p in range(1, self.percent) if tail_bound(p / 100) <= self.miss_chance
        ]
        if not thresholds:
            raise ValueError(
                f"Sketches of {self.sketch_size} are too small for {self.percent} %"
            )
        return thresholds[-1]

    def _settle(self, docs: DataFrame) -> DataFrame:
        """Return each row's sort key (`claim`) and the smallest one in its component (`winner`)."""
        texts = docs.select(row_key().alias("key"), "text")
        with Scratch(docs.sparkSession, "near-copies") as scratch:
            sketches = scratch.keep(self._sketches(texts))
            nodes = scratch.keep(_deduplicate_shingle_sets(sketches))
            postings = scratch.keep(self._inverted_lists(nodes))
            candidates = scratch.keep(_select_candidates(nodes, postings))
            clusters = find_candidate_clusters(
                postings,
                candidates.select("node", "values", "bound"),
                self.sketch_percent,
                self.block_members,
            )
            clustered = scratch.keep(
                candidates.drop("values", "bound").join(clusters, "node")
            )
            members = clustered.select("component", "node", "n_shingles", "typicality")
            components = find_similar_components(
                members.toDF("group", "node", "size", "typicality"),
                scratch.keep(self._full_sets(texts, clustered)),
                self.percent,
                self.block_members,
            )
            return materialize(
                _with_representatives(sketches, nodes, components), "near-copy-groups"
            )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        schema = StructType([texts.schema["key"], *StructType.fromDDL(_SKETCH_SCHEMA)])
        sort_key = struct(
            col("key.doc_id").isNull().alias("nameless"),
            "key",
            monotonically_increasing_id().alias("row"),
        )
        sketch_fn = partial(_sketch_batches, self.shingle_words, self.sketch_size)
        return (
            texts.mapInArrow(sketch_fn, schema)
            .withColumn("claim", sort_key)
            .drop("key")
        )

    def _inverted_lists(self, nodes: DataFrame) -> DataFrame:
        """Build the inverted index (group, node, size, typicality), with sketch values as groups.

        Applies prefix filtering: a node that must share t values with any match skips its t - 1
        most frequent values. Both nodes of a match are still indexed by their rarest shared value.
        """
        exploded = nodes.select("node", "n_shingles", explode("values").alias("group"))
        shared = (
            exploded.groupBy("group")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        min_overlap = least(
            ceil(col("n_shingles") * self.percent / 100),
            lit(math.ceil(self.sketch_size * self.sketch_percent / 100)),
        )
        by_node = Window.partitionBy("node")
        return (
            salted_join(exploded, shared, ["group"])
            .withColumn("size", least("n_shingles", lit(self.sketch_size)))
            .withColumn("typicality", F.sum("holders").over(by_node) / col("size"))
            .withColumn(
                "rank", row_number().over(by_node.orderBy(desc("holders"), "group"))
            )
            .where(col("rank") >= min_overlap)
            .select("group", "node", "size", "typicality")
        )

    def _full_sets(self, texts: DataFrame, clustered: DataFrame) -> DataFrame:
        candidate_texts = join_lookup(
            texts, clustered.select("claim.key", "node"), ["key"]
        )
        node_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
        return node_texts.mapInArrow(
            partial(_shingle_batches, self.shingle_words), _SET_SCHEMA
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words, vocab = split_words(pc.ascii_lower(texts))
    hashes = hash_words(vocab)[words.values]
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = ragged_arange(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingles = np.zeros(len(ends), np.uint64)
    for offset in range(shingle_words):
        positions = starts.values + offset
        extended = mix64(shingles ^ hashes.take(positions, mode="clip"))
        shingles = np.where(positions < ends, extended, shingles)
    ordered = Ragged.of_rows(
        map(np.sort, starts.holding(shingles.view(np.int64))), np.int64
    )
    is_first_occurrence = ordered.values != np.roll(ordered.values, 1)
    is_first_occurrence[ordered.firsts] = True
    return ordered.where(is_first_occurrence)


def _sketch_batches(
    shingle_words: int, sketch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        sets = compute_shingle_sets(batch["text"], shingle_words)
        sketches = sets.where(ragged_arange(0, sets.lengths).values < sketch_size)
        is_truncated = sets.lengths > sketch_size
        bounds = np.full(len(sets), UNBOUNDED)
        bounds[is_truncated] = sketches.values[sketches.offsets[1:][is_truncated] - 1]
        digests = [
            xxhash.xxh3_128_digest(values) if len(values) else None for values in sets
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sets.lengths,
                "digest": pa.array(digests, pa.binary()),
                "values": sketches.to_lists(),
                "bound": bounds,
            }
        )


def _shingle_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        sets = compute_shingle_sets(batch["text"], shingle_words).to_lists()
        bounds = np.full(len(sets), UNBOUNDED)
        yield pa.record_batch({"node": batch["node"], "values": sets, "bound": bounds})


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "values", "bound")
    ]
    return (
        sketches.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("claim").alias("claim"), *sketch_aggs)
        .withColumn("node", col("claim.row"))
    )


def _select_candidates(nodes: DataFrame, postings: DataFrame) -> DataFrame:
    typicalities = postings.select("node", "typicality").distinct()
    return join_lookup(nodes.drop("digest"), typicalities, ["node"])


def _with_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    linked = nodes.select("node", "claim").join(components, "node")
    min_keys = linked.groupBy("component").agg(F.min("claim").alias("winner"))
    winners = nodes.join(
        salted_join(components, min_keys, ["component"]), "node", "left"
    ).select("digest", coalesce("winner", "claim").alias("winner"))
    joined = salted_join(
        sketches.select("digest", "claim", "n_shingles"), winners, ["digest"], "left"
    )
    return joined.select(
        "claim", "n_shingles", coalesce("winner", "claim").alias("winner")
    )
