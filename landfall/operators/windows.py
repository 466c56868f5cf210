"""Skew-aware window operations.

A window shuffles all rows of a key to a single task. That is the cheapest plan for regular keys,
so these operators use it for those and process hot keys separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    first,
    lead,
    spark_partition_id,
    struct,
    xxhash64,
)

from landfall.operators.hot_keys import HotKeys
from landfall.operators.joins import join_lookup
from landfall.storage.workspace import materialize


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Null is treated like any other key value."""
    # Spark sorts by a prefix of the first key, so a leading hash resolves nearly every comparison.
    key_window = Window.partitionBy(xxhash64(*keys), *keys)
    window_aggs = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    hot_keys = HotKeys.of(df, keys)
    if not hot_keys.tasks:
        return df.withColumns(window_aggs)

    regular_df, hot_df = hot_keys.split(df)
    hot_df = hot_df.withColumn("_key", struct(*keys))
    aggregated_df = hot_df.groupBy("_key").agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    joined_df = join_lookup(hot_df, aggregated_df, ["_key"]).drop("_key")
    return regular_df.withColumns(window_aggs).unionByName(joined_df)


def number_distinct_rows(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, then add a 1-based `position` within each key and a `next` column.

    `next` is the value of `order_cols[0]` in the key's following row. The key must be non-null and,
    together with `order_cols`, uniquely identify each distinct row. A key may have one row in which
    `order_cols` are null; that row sorts first and has position 0.

    Hot keys are range-partitioned. Each partition is numbered separately and then offset by the
    key's row count in the preceding partitions.
    """
    hot_keys = HotKeys.of(df, [key])
    if not hot_keys.tasks:
        return _deduplicate_and_number(df, [key], order_cols)

    regular_df, hot_df = hot_keys.split(df)
    partitioned_df = hot_df.distinct().repartitionByRange(
        hot_keys.tasks, key, *order_cols
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    offset_window = Window.partitionBy(key).orderBy("_slice")
    boundaries_df = (
        materialized_df.groupBy(key, "_slice")
        .agg(count(order_cols[0]).alias("size"), F.min(order_cols[0]).alias("first"))
        .select(
            key,
            "_slice",
            (F.sum("size").over(offset_window) - col("size")).alias("_before"),
            lead("first").over(offset_window).alias("_next_slice"),
        )
    )
    numbered_hot_df = join_lookup(
        _deduplicate_and_number(materialized_df, [key, "_slice"], order_cols),
        boundaries_df,
        [key, "_slice"],
    ).select(
        *df.columns,
        (col("position") + col("_before")).alias("position"),
        coalesce("next", "_next_slice").alias("next"),
    )
    return _deduplicate_and_number(regular_df, [key], order_cols).unionByName(
        numbered_hot_df
    )


def _deduplicate_and_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Number rows per key and deduplicate: duplicates sort together, so only the last is kept."""
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    null_row_offset = first(order_cols[0]).over(running_window).isNull().cast("int")
    sort_key = struct(*order_cols)
    ranked_df = df.withColumns(
        {
            "position": dense_rank().over(window) - null_row_offset,
            "next": lead(sort_key).over(window),
        }
    )
    deduplicated_df = ranked_df.where(~col("next").eqNullSafe(sort_key))
    return deduplicated_df.withColumn("next", col("next")[order_cols[0]])
