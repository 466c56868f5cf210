"""Find all string pairs within an edit distance of two, using an equi-join on blocking keys.

Each candidate is split into six blocks. Two edits affect at most two blocks, so the substrings
before, between and after them also occur in the query string: as a prefix, at a small offset, and
as a suffix. These three substrings form the join key. It covers two thirds of the string, giving
few false positives, no false negatives, and a small number of keys regardless of string length.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    right,
    xxhash64,
)

from landfall.operators.joins import join_lookup

MAX_EDITS = 2

_NUM_BLOCKS = 6
_EDITED_BLOCK_PAIRS = list(combinations(range(_NUM_BLOCKS), 2))
# Possible length changes, in characters, of the first and second edited blocks.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]


def find_similar_pairs(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return (wanted, candidate, edit_distance) for all pairs at most MAX_EDITS edits apart.

    The inputs must hold distinct strings in columns `wanted` and `candidate`, respectively. A query
    generates up to 195 keys and a candidate 15, so `candidates_df` should be the larger side.
    """
    query_keys_df = _build_blocking_keys(queries_df, "wanted", _LENGTH_DELTAS)
    pairs_df = join_lookup(
        _build_blocking_keys(candidates_df, "candidate", [(0, 0)]),
        query_keys_df,
        ["key"],
    )
    distance = levenshtein("wanted", "candidate", MAX_EDITS).alias("edit_distance")
    return (
        pairs_df.select("wanted", "candidate", distance)
        .where(col("edit_distance") >= 0)
        .distinct()
    )


def _build_blocking_keys(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    text, length = col(text_col), F.length(text_col)
    first = col("blocks")[0]
    second = col("blocks")[1]
    offset = col("growth")[0]
    length_delta = col("growth")[0] + col("growth")[1]
    original_length = length - length_delta

    def block_start(block: Column) -> Column:
        return floor(block.cast("long") * original_length / _NUM_BLOCKS).cast("int")

    prefix = left(text, block_start(first))
    middle = text.substr(
        block_start(first + 1) + offset + 1,
        block_start(second) - block_start(first + 1),
    )
    suffix = right(text, original_length - block_start(second + 1))
    return (
        df.withColumn(
            "blocks", explode(lit([list(pair) for pair in _EDITED_BLOCK_PAIRS]))
        )
        .withColumn("growth", explode(lit([list(pair) for pair in length_deltas])))
        .where(original_length >= 0)
        .select(
            text_col,
            xxhash64(original_length, "blocks", prefix, middle, suffix).alias("key"),
        )
    )
