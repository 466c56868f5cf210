"""Join a large fact table to a lookup whose size is not known in advance.

Spark cannot estimate the size of a lookup that is itself a join or aggregate of a large table, and
would shuffle the fact table before discovering that the lookup is small. The lookup is therefore
materialized and measured first. If it is small enough, it is broadcast to avoid that shuffle.
Otherwise both sides are shuffled, with the fact table's hot keys salted across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from landfall.functions.values import all_not_null, named
from landfall.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from landfall.storage.workspace import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.landfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16

# Overhead per row, struct or string in Spark's in-memory format.
_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized DataFrame with an upper bound on its in-memory size in bytes."""

    rows: DataFrame
    size: int
    column_sizes: Mapping[str, int] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        return self.size <= int(threshold or DEFAULT_BROADCAST_BYTES)

    def only(self, *columns: str) -> "Lookup":
        """Select a subset of columns, which may be broadcastable even if the full lookup is not."""
        dropped_bytes = sum(
            size for name, size in self.column_sizes.items() if name not in columns
        )
        return Lookup(self.rows.select(*columns), self.size - dropped_bytes)

    def derived(self, rows: DataFrame) -> "Lookup":
        """Wrap a filtered, renamed or aggregated form of this lookup, reusing its size bound."""
        return Lookup(rows, self.size)


def measure(rows: DataFrame) -> Lookup:
    """Materialize `rows` and estimate their size in one pass, for reuse across joins."""
    return measure_with_aggregates(rows)[0]


def measure_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[Lookup, dict[str, Any]]:
    """Like `measure`, but also return the row `count` and the requested aggregates."""
    value_sizes = {
        c.name: _estimate_value_bytes(named(c.name), c.dataType) for c in rows.schema
    }
    size_aggs = {
        f"_{name}": F.sum(size)
        for name, size in value_sizes.items()
        if isinstance(size, Column)
    }
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, count=count("*"), **size_aggs, **aggregates
    )
    column_sizes = {
        name: (
            (metrics[f"_{name}"] or 0)
            if isinstance(size, Column)
            else size * metrics["count"]
        )
        for name, size in value_sizes.items()
    }
    return (
        Lookup(
            checkpointed_df,
            sum(column_sizes.values()) + _OVERHEAD_BYTES * metrics["count"],
            column_sizes,
        ),
        metrics,
    )


def join_lookup(
    fact_df: DataFrame,
    lookup: Lookup | DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    many_nulls: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting `lookup` if it fits and salting if not.

    With `many_nulls`, rows with a null join key bypass the shuffle at the cost of a second scan.
    `like` is a DataFrame with the same keys as `fact_df` that is cheaper to sample for hot keys.
    """
    if isinstance(lookup, DataFrame):
        lookup = measure(lookup)
    if lookup.fits_broadcast:
        return fact_df.join(broadcast(lookup.rows), list(join_keys), how)
    if many_nulls and how in ("left", "anti"):
        has_key = all_not_null(join_keys)
        joined_df = salted_join(
            fact_df.where(has_key),
            lookup.rows,
            join_keys,
            how,
            like and like.where(has_key),
        )
        return joined_df.unionByName(fact_df.where(~has_key), allowMissingColumns=True)
    return salted_join(fact_df, lookup.rows, join_keys, how, like)


def salted_join(
    fact_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its fact rows.

    Only rows of `other_df` with hot keys are replicated. The salt comes from the fact row's input
    partition ID, so it also spreads identical rows and is deterministic across task retries.
    """
    if fact_df.isStreaming:
        fact_df, other_df = (
            df.withColumn(SALT_BUCKETS_COLUMN, lit(_STREAM_SALT_BUCKETS))
            for df in (fact_df, other_df)
        )
    else:
        hot_keys = HotKeys.of(like or fact_df, join_keys)
        if not hot_keys.tasks:
            return fact_df.join(other_df, list(join_keys), how)
        fact_df, other_df = hot_keys.with_ways(fact_df), hot_keys.with_ways(other_df)
    fact_df = fact_df.withColumn(
        "_salt", spark_partition_id() % col(SALT_BUCKETS_COLUMN)
    )
    other_df = other_df.withColumn(
        "_salt", explode(sequence(lit(0), col(SALT_BUCKETS_COLUMN) - 1))
    )
    return (
        fact_df.drop(SALT_BUCKETS_COLUMN)
        .join(other_df.drop(SALT_BUCKETS_COLUMN), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(
            f"A lookup cannot have a column of type {data_type.simpleString()}"
        )
    if isinstance(data_type, StructType):
        return _OVERHEAD_BYTES + sum(
            _estimate_value_bytes(value[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + _OVERHEAD_BYTES
    return 8
