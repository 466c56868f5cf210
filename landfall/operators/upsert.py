"""Upsert rows into a versioned table by key, rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, sort_array

from landfall.operators.joins import join_lookup, measure_with_aggregates
from landfall.storage.versioned import (
    VersionedTable,
    rebalance_by_partition,
    create_empty_df,
)


def collect_partition_names(partition_expr: Column) -> Column:
    """Return an aggregate expression that collects the distinct partition names in sorted order."""
    return sort_array(collect_set(partition_expr.cast("string")))


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> None:
    """Upsert `updates_df`, replacing all rows with matching keys and creating the table if needed.

    `partition_expr` must depend only on the keys. `updates_df` is evaluated only once, and the
    operation is idempotent, so a streaming micro-batch can be replayed safely.
    """
    changes, metrics = measure_with_aggregates(
        updates_df, parts=collect_partition_names(partition_expr)
    )
    # The union moves a micro-batch to the table's session; its own session ignores rebalance hints.
    merged_df = rebalance_by_partition(
        create_empty_df(table.spark, updates_df.schema).union(changes.rows),
        partition_expr,
    )
    if table.version:
        if not metrics["parts"]:
            return
        changed_keys = changes.only(*keys)
        unchanged_df = join_lookup(
            table.read(metrics["parts"]), changed_keys, keys, "anti"
        )
        merged_df = merged_df.unionByName(
            unchanged_df
            if changed_keys.fits_broadcast
            else rebalance_by_partition(unchanged_df, partition_expr)
        )
    table.publish(table.write(merged_df, partition_expr))
