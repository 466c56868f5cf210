"""Shared streaming utilities: file sources, deduplication and exactly-once sinks.

No job uses a watermark. Records can arrive months late and must still be counted, so state is
retained indefinitely, on disk in RocksDB.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.storage import files

FILES_PER_BATCH = 1000

# Defaults; values set on the session take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID, however late duplicates arrive. IDs must be non-null integers.

    Streaming deduplication has no map-side step and shuffles all rows for an ID to one task, so
    each Arrow batch is deduplicated before the shuffle to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger configuration for a streaming job.

    A job restarted with the same `location` resumes from its checkpoint. An `interval` such as
    "1 minute" sets a processing-time trigger; without one, the job processes the available data
    and stops. `state_partitions` is fixed on the first run and defaults to the session's shuffle
    partition count.
    """

    location: str
    interval: str | None = None
    state_partitions: int | None = None

    def within(self, query_name: str) -> "Progress":
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, location=files.join_path(self.location, query_name))

    def append(self, stream_df: DataFrame, output_path: str) -> StreamingQuery:
        """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files."""
        return self._start(
            stream_df,
            stream_df.writeStream.format("parquet").option("path", output_path),
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent to handle replays."""
        writer = stream_df.writeStream.outputMode(output_mode)
        return self._start(
            stream_df, writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )

    def _start(self, stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.location).trigger(**trigger)
        conf = stream_df.sparkSession.conf
        settings = {
            name: conf.get(name, value) for name, value in _STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)

        # A query copies the session config on start, so the originals can be restored right away.
        original_settings = {name: conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
