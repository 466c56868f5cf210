"""Pass large tables through Spark as small serialised chunks that tasks read one at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split
from pyspark.sql.types import StructType

from landfall.llm.arrays import release_memory
from landfall.llm.corpus import ARROW_BATCH_BYTES
from landfall.storage.workspace import persist_bucketed

CHUNK_SCHEMA = "block long, bucket long, start long, content binary"
WHOLE, PARCEL_ROWS = -1, 6144

_COLUMNS = ["block", "bucket", "start", "content"]
_KEYS_TRIED_PER_TASK = 32


class TableChunk(NamedTuple):
    """A slice of one bucket's words or, if `bucket` is WHOLE, of data not tied to any word.

    If `block` is WHOLE, the words come from all blocks. `start` is the index of the first row.
    """

    block: int
    bucket: int
    start: int
    rows: pa.Table


ChunkProcessor = Callable[[Iterator[TableChunk]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Tasks:
    """Assigns groups of chunks to Spark tasks round-robin by integer group id.

    `stored` and `sent` are co-partitioned, so persisted chunks are co-located with the rest of
    their group without a shuffle. Spark hash-partitions both by key. `keys` holds one partition
    key per task, because hashing the group ids directly would skew the load across tasks.
    """

    keys: list[int]

    @classmethod
    def of(cls, spark: SparkSession, num_tasks: int) -> "Tasks":
        # Spark skips hashing when shuffling to one partition, which would not match the bucketed chunks.
        num_tasks = max(num_tasks, 2)
        candidates_df = spark.range(
            0, _KEYS_TRIED_PER_TASK * num_tasks, numPartitions=1
        )
        min_keys_df = candidates_df.groupBy(pmod(F.hash("id"), lit(num_tasks))).agg(
            F.min("id")
        )
        return cls([key for _, key in sorted(min_keys_df.collect())])

    def __len__(self) -> int:
        return len(self.keys)

    def stored(self, chunks_df: DataFrame, group: Column, location: str) -> DataFrame:
        return persist_bucketed(
            self._addressed(chunks_df, group), location, "key", len(self)
        )

    def sent(self, chunks_df: DataFrame, group: Column) -> DataFrame:
        return self._addressed(chunks_df, group).repartition(len(self), "key")

    def by_group(
        self,
        chunk_dfs: list[DataFrame],
        processor: ChunkProcessor,
        schema: StructType | str = CHUNK_SCHEMA,
    ) -> DataFrame:
        """Apply `processor` to each group of chunks in DataFrames returned by `stored` or `sent`.

        Chunks within a group are ordered by bucket, block and start, with the WHOLE bucket last.
        """

        def process_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _process_chunks(processor, batches)

        # Spark 4.1 workaround: rename each key. A union loses the bucketing of a table-qualified
        # column, and a union of bare scans reports that it preserves partitioning but does not.
        renamed_dfs = (df.withColumnRenamed("key", "task") for df in chunk_dfs)
        # Spark skips this shuffle when it detects that all inputs are co-partitioned.
        union_df = reduce(DataFrame.unionByName, renamed_dfs).repartition(
            len(self), "task"
        )
        sort_cols = "task", "group", col("bucket") == WHOLE, "bucket", "block", "start"
        return (
            union_df.sortWithinPartitions(*sort_cols)
            .groupBy("task")
            .applyInArrow(process_task, schema)
        )

    def _addressed(self, chunks_df: DataFrame, group: Column) -> DataFrame:
        # Pass the keys as one string; a list literal would need a JVM call per key.
        keys = split(lit(",".join(map(str, self.keys))), ",").cast("array<long>")
        partition_key = keys[pmod(group, lit(len(self)))]
        return chunks_df.select(
            *_COLUMNS, group.alias("group"), partition_key.alias("key")
        )


def _process_chunks(
    processor: ChunkProcessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keyed_chunks = (
        pair
        for batch in batches
        for pair in zip(batch["group"].to_pylist(), deserialize_chunks([batch]))
    )
    for _, group_pairs in groupby(keyed_chunks, itemgetter(0)):
        yield from processor(map(itemgetter(1), group_pairs))
    release_memory()


def deserialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[TableChunk]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        keys = (batch[name].to_pylist() for name in ("block", "bucket", "start"))
        for *key, content in zip(*keys, batch["content"]):
            yield TableChunk(
                *key,
                pa.ipc.open_stream(content.as_buffer(), options=options).read_all(),
            )


def serialize_chunks(chunks: Iterable[TableChunk]) -> Iterator[pa.RecordBatch]:
    """Serialise chunks into small record batches matching CHUNK_SCHEMA."""
    buffer, buffered_bytes = [], 0
    for block, bucket, start, table in chunks:
        content = _serialize_rows(table, "zstd" if bucket == WHOLE else None)
        buffer.append((block, bucket, start, content))
        buffered_bytes += len(content)
        if buffered_bytes >= ARROW_BATCH_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _serialize_rows(table: pa.Table, compression: str | None) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), table.schema, options=options
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _to_record_batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    *keys, contents = zip(*rows)
    columns = [
        *(pa.array(key, pa.int64()) for key in keys),
        pa.array(contents, pa.binary()),
    ]
    return pa.record_batch(columns, _COLUMNS)


def split_into_chunks(block: int, bucket: int, table: pa.Table) -> Iterator[TableChunk]:
    for start in range(0, len(table), PARCEL_ROWS):
        yield TableChunk(block, bucket, start, table.slice(start, PARCEL_ROWS))


def joined(chunks: Iterable[TableChunk]) -> pa.Table:
    return pa.concat_tables(chunk.rows for chunk in chunks)


def replace_chunk_rows(
    chunks: Iterable[TableChunk], table: pa.Table
) -> Iterator[TableChunk]:
    """Yield each chunk with its rows replaced by the next slice of `table` of the same length."""
    start = 0
    for chunk in chunks:
        yield chunk._replace(rows=table.slice(start, len(chunk.rows)))
        start += len(chunk.rows)
