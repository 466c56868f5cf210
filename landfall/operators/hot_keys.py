"""Detect hot (skewed) keys, which have more rows than a single task should process.

Row counts are estimated from a sample to avoid shuffling every key just to count it. The
estimates affect only partitioning, never which rows are processed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    least,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.storage.workspace import checkpoint_with_metrics

HOT_KEY_ROWS_SETTING = "spark.landfall.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

SALT_BUCKETS_COLUMN = "_ways"

# Number of rows to sample for each task's worth of input rows.
_SAMPLES_PER_TASK = 100

# Only the most frequent keys are tracked, each as a hash and a bucket count, so the list can
# always be broadcast. Any key beyond this limit holds less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

# In a join, each salt bucket requires a copy of the key's rows on the other side.
_MAX_SALT_BUCKETS = 10_000

# A deduplication task holds its rows in memory; size it at this multiple of the hot-key threshold.
_DISTINCT_SALT_BUCKETS = 5


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the `keys` columns and the total `tasks` they need (0 if there are none)."""

    keys: StructType
    hashes: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        rows_per_task = _get_hot_key_threshold(df.sparkSession)
        samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
        sample_df = df.select(*keys).sample(
            fraction=samples_per_task / rows_per_task, seed=0
        )
        salt_buckets = least(
            ceil(count("*") / samples_per_task), lit(_MAX_SALT_BUCKETS)
        ).cast("int")
        hashes_df, metrics = checkpoint_with_metrics(
            sample_df.groupBy(_hash_keys(sample_df.schema).alias("_hash"))
            .agg(salt_buckets.alias(SALT_BUCKETS_COLUMN))
            .where(col(SALT_BUCKETS_COLUMN) > 1)
            .orderBy(desc(SALT_BUCKETS_COLUMN))
            .limit(_MAX_HOT_KEYS),
            tasks=F.sum(SALT_BUCKETS_COLUMN),
        )
        return cls(sample_df.schema, hashes_df, metrics["tasks"] or 0)

    def with_ways(self, df: DataFrame) -> DataFrame:
        """Add SALT_BUCKETS_COLUMN with the number of salt buckets each row's key needs."""
        return self._join(df, "left").drop("_hash").fillna({SALT_BUCKETS_COLUMN: 1})

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (rows with regular keys, rows with hot keys)."""
        return self._join(df, "anti"), self._join(df, "semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.hashes), _hash_keys(self.keys) == col("_hash"), how
        )


def repartition_distinct(
    df: DataFrame, key: str, /, **partition_exprs: Column
) -> DataFrame:
    """Deduplicate and repartition by expressions of `key`, in one shuffle instead of two.

    That shuffle has no map-side aggregation, so rows with hot keys are deduplicated beforehand.
    The partition count is based on the row count. Spark would use the compressed size, which is
    only a small fraction of the in-memory size.
    """
    spark = df.sparkSession
    estimated_tasks = 1 + df.count() // _get_hot_key_threshold(spark)
    num_partitions = max(
        -(-estimated_tasks // _DISTINCT_SALT_BUCKETS),
        min(estimated_tasks, spark.sparkContext.defaultParallelism),
    )
    hot_keys = HotKeys.of(df, [key])
    if hot_keys.tasks:
        regular_df, hot_df = hot_keys.split(df)
        df = regular_df.union(hot_df.distinct())
    return (
        df.withColumns(partition_exprs)
        .repartition(num_partitions, *partition_exprs)
        .distinct()
        .drop(*partition_exprs)
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def _hash_keys(key_schema: StructType) -> Column:
    """Cast and hash the keys, so equal values match across a join even if their types differ."""
    return xxhash64(*[col(field.name).try_cast(field.dataType) for field in key_schema])
