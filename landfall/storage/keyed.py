"""Merge-on-read tables with one row per key, where write cost scales with the size of the change.

Each upsert writes the changed rows to a new partition, called a layer, and reads resolve each key
from the newest layer that contains it. A new layer is compacted with any preceding layers that are
not much larger than it. Both the layer count and write amplification therefore grow
logarithmically with table size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from landfall.operators.joins import join_lookup, measure_with_aggregates
from landfall.storage import files
from landfall.storage.versioned import VersionedTable, create_empty_df
from landfall.storage.workspace import checkpoint_with_metrics

# Compaction skips a layer whose row count exceeds this multiple of all newer layers combined.
_SIZE_RATIO = 4


@dataclass(frozen=True)
class KeyedTable:
    """A versioned `table` with a non-null primary key column, `key`."""

    table: VersionedTable
    key: str

    def start(self, df: DataFrame) -> None:
        """Write the initial load. Keys must be unique."""
        self.table.require_new()
        self._add_layer(df, [])

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in `df` must be unique.

        `df` is evaluated only once, and the operation is idempotent, so a streaming micro-batch
        can safely be replayed.
        """
        updates_df, metrics = checkpoint_with_metrics(df, count=count("*"))
        if self.table.version and not metrics["count"]:
            return
        retained_layers = self._layers()
        layers_to_compact = []
        row_count = metrics["count"]
        while (
            retained_layers and retained_layers[-1]["rows"] <= _SIZE_RATIO * row_count
        ):
            layers_to_compact.insert(0, retained_layers.pop())
            row_count += layers_to_compact[0]["rows"]
        # Union to rebind a micro-batch to the table's session, as its own ignores rebalance hints.
        updates_df = create_empty_df(self.table.spark, df.schema).union(updates_df)
        merged_df = self._newest([*self._scans(layers_to_compact), updates_df])
        self._add_layer(merged_df.hint("rebalance"), retained_layers)

    def read(self) -> DataFrame:
        """Read the current snapshot. The large base layer is only anti-joined, not aggregated."""
        if len(layer_dfs := self._scans(self._layers())) < 2:
            return self.table.read()
        updates_df = self._newest(layer_dfs[1:])
        unchanged_df = join_lookup(
            layer_dfs[0], updates_df.select(self.key), [self.key], "anti"
        )
        return updates_df.unionByName(unchanged_df)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, skipping row groups outside their range."""
        key = col(self.key)
        lookup, bounds = measure_with_aggregates(
            keys_df.select(key), low=F.min(key), high=F.max(key)
        )
        in_range = key.between(bounds["low"], bounds["high"])
        layer_dfs = self._scans(self._layers()) or [self.table.read()]
        matched_dfs = [
            join_lookup(df.where(in_range), lookup, [self.key], "semi")
            for df in layer_dfs
        ]
        return self._newest(matched_dfs)

    def _layers(self) -> list[dict]:
        """Return layer metadata, oldest first. A table written without layers counts as one."""
        if "layers" in self.table.notes or not self.table.version:
            return list(self.table.notes.get("layers", []))
        return [{"parts": list(self.table.folders), "rows": self.table.read().count()}]

    def _scans(self, layers: list[dict]) -> list[DataFrame]:
        return [self.table.read(layer["parts"]) for layer in layers]

    def _newest(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        columns = layer_dfs[0].columns
        tagged_dfs = [
            df.withColumn("_age", lit(-index)) for index, df in enumerate(layer_dfs)
        ]
        latest_row = min_by(
            struct(*(name for name in columns if name != self.key)), "_age"
        )
        latest_df = (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy(self.key)
            .agg(latest_row.alias("_row"))
        )
        return latest_df.select(self.key, "_row.*").select(*columns)

    def _add_layer(self, df: DataFrame, retained_layers: list[dict]) -> None:
        partition = f"layer-{self.table.version + 1}"
        staged = self.table.write(df.sortWithinPartitions(self.key), partition)
        replaced = self.table.folders.keys() - {
            name for layer in retained_layers for name in layer["parts"]
        }
        layers = [*retained_layers, {"parts": [partition], "rows": staged.rows.count()}]
        self.table.publish(staged, replaced, {"key": self.key, "layers": layers})


def read_current_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot of a plain Parquet folder, versioned table or keyed table."""
    table = VersionedTable(spark, location)
    if not table.version:
        return spark.read.parquet(files.escape_glob(location))
    return (
        KeyedTable(table, table.notes["key"]).read()
        if "key" in table.notes
        else table.read()
    )
