"""Exact deduplication with separate handling of heavy hitters, using only built-in functions.

Misra-Gries summaries identify candidate heavy-hitter digests. A second pass counts only those
exactly and picks a canonical row for each. These rows are few enough to broadcast, so duplicates
of a frequent text are resolved map-side. All other digests are shuffled.

Texts are duplicates if they match after removing the characters U+0009 to U+000D and U+0020. The
row with the most code points is kept, with ties broken by the smallest `doc_id`, nulls last.
Null, empty and blank texts are all equal. Exactly one copy of a repeated row is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    replace,
    sha2,
    struct,
    unhex,
)

from landfall.llm.corpus import (
    row_key,
    text_or_empty,
    exclude_documents,
    wrap_documents,
)
from landfall.operators.joins import salted_join
from landfall.storage.workspace import checkpoint, materialize

WHITE_SPACE = " \t\n\v\f\r"

# Counters per summary. This also caps the broadcast of canonical rows, at about 2 MB.
HEAVY_HITTER_COUNTERS = 10_000

# Rows covered by each partial summary before the summaries are merged.
_BLOCK_ROWS = 1 << 20


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every (doc_id, text) row.

    Other columns are ignored, and an empty input produces no rows.
    """
    fingerprints = _compute_fingerprints(docs)
    heavy_hitters = _find_heavy_hitter_groups(fingerprints, counters)
    heavy_hitter_rows = fingerprints.join(broadcast(heavy_hitters), "digest")
    return heavy_hitter_rows.unionByName(
        _resolve_by_shuffle(fingerprints, heavy_hitters)
    ).select(
        col("claim.key.doc_id").alias("doc_id"),
        col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row") == col("winner.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names."""
    fingerprints = _compute_fingerprints(docs)
    heavy_hitters = _find_heavy_hitter_groups(fingerprints, counters)
    prefiltered = (
        wrap_documents(docs, digest=_hash_normalized_text())
        .join(broadcast(heavy_hitters), "digest", "left")
        .where(col("winner").isNull() | (col("winner.key") == col("key")))
    )
    has_canonical_key = col("claim.key") == col("winner.key")
    dropped = (
        _resolve_by_shuffle(fingerprints, heavy_hitters)
        .unionByName(
            fingerprints.join(broadcast(heavy_hitters), "digest").where(
                has_canonical_key
            )
        )
        .where(col("claim.row") != col("winner.row"))
    )
    return exclude_documents(
        prefiltered, dropped.select("claim.key", has_canonical_key.alias("repeat"))
    )


def misra_gries(df: DataFrame, item_col: str, counters: int) -> DataFrame:
    """Compute a Misra-Gries summary (`item_col`, weight) of at most `counters` rows.

    A weight underestimates the item's count by at most rows / (counters + 1), so every item more
    frequent than that is included. Items are counted per block of rows, and each count is reduced
    by the largest one that does not fit. The block summaries are then summed and pruned in the
    same way (Agarwal et al., "Mergeable summaries", 2012).
    """

    def prune_counters(weights: DataFrame) -> DataFrame:
        block_window = (
            Window.partitionBy("block")
            .orderBy(desc("weight"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        decrement = coalesce(
            nth_value("weight", counters + 1).over(block_window), lit(0)
        )
        return weights.withColumn("weight", col("weight") - decrement).where(
            "weight > 0"
        )

    block_id = floor(monotonically_increasing_id() / _BLOCK_ROWS).alias("block")
    counts = (
        df.select(block_id, item_col)
        .groupBy("block", item_col)
        .agg(count("*").alias("weight"))
    )
    merged = (
        prune_counters(counts).groupBy(item_col).agg(F.sum("weight").alias("weight"))
    )
    top_items = merged.orderBy(desc("weight")).limit(counters + 1)
    return prune_counters(top_items.withColumn("block", lit(0))).select(
        item_col, "weight"
    )


def _hash_normalized_text() -> Column:
    normalized = reduce(
        lambda text, space: replace(text, lit(space)), WHITE_SPACE, text_or_empty()
    )
    return unhex(sha2(normalized, 256))


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and sort key (lowest is kept), materialized for stable row ids."""
    sort_key = struct(
        (-length(text_or_empty())).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        row_key().alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    return materialize(
        docs.select(_hash_normalized_text().alias("digest"), sort_key.alias("claim")),
        "digests",
    )


def _find_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """Return the canonical row and size of each group of two or more rows."""
    canonical = F.min("claim").alias("winner")
    group_size = count("*").alias("group_size")
    return (
        fingerprints.groupBy("digest")
        .agg(canonical, group_size)
        .where("group_size > 1")
    )


def _find_heavy_hitter_groups(fingerprints: DataFrame, counters: int) -> DataFrame:
    candidates = misra_gries(fingerprints, "digest", counters)
    groups = _find_duplicate_groups(
        fingerprints.join(broadcast(candidates), "digest", "semi")
    )
    return checkpoint(
        groups.where(col("group_size") > fingerprints.count() / (counters + 1))
    )


def _resolve_by_shuffle(fingerprints: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    infrequent = fingerprints.join(broadcast(heavy_hitters), "digest", "anti")
    return salted_join(
        infrequent, _find_duplicate_groups(infrequent), ["digest"], "left"
    ).withColumns(
        {
            "winner": coalesce("winner", "claim"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
