"""Shared operator helpers for reading text, row keys, holdout splits and document filtering."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from landfall.llm.arrays import MAX_BATCH_BYTES, iter_bounded_batches
from landfall.operators.joins import join_lookup, measure_with_aggregates

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

# Spark ends a batch after the row that exceeds the limit, so leave headroom below 1 MiB for it.
ARROW_BATCH_BYTES = 960 << 10

# Each vectored read thread retains an off-heap buffer the size of the largest column chunk it has
# read, which holds all the texts of a row group.
SMALL_BUFFER_SETTINGS = {
    ARROW_BYTES_SETTING: str(ARROW_BATCH_BYTES),
    VECTORED_READS_SETTING: "false",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a document key from its id and text hash, usable even with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo `num_folds` is `fold`. Null ids hash as empty."""
    id_text = coalesce(col("doc_id").cast("string"), lit(""))
    return crc32(id_text.cast("binary")) % num_folds == fold


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(1 << 50)) / (1 << 50)


def prefilter_sample(
    df: DataFrame, sample_key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Keep roughly the `4 * sample_size` rows with the lowest `sample_key`.

    This lets the final top-k avoid a full list from every task, which grows with the task count.
    """
    return df.where(sample_key * total_rows <= 4 * sample_size)


def configure_small_batches(spark: SparkSession) -> None:
    """Configure the session to read text incrementally and send Python batches of about 1 MiB.

    A batch is buffered off-heap several times on its way to Python and back, and splitting it into
    words or tokens takes about 25 times its size. Batch size does not affect results, and existing
    session settings are not overridden.
    """
    for name, value in SMALL_BUFFER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = MAX_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls `batch_fn` on size-bounded batches to get a value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = iter_bounded_batches([pa.record_batch({"text": texts})], limit=limit)
        return pa.concat_arrays([batch_fn(batch["text"]) for batch in batches])

    return arrow_udf(apply_in_batches, return_type)


def wrap_documents(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each row in a `document` struct and add `key` and `columns` without name collisions."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return docs.select(
        struct("*").alias("document"), row_key().alias("key"), *extra_columns
    )


def exclude_documents(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Remove the keys in `dropped` from the output of `wrap_documents` and unwrap the rest.

    Where `dropped.repeat` is true, several rows share the key and one of them is kept.
    """
    dropped_keys, totals = measure_with_aggregates(
        dropped.groupBy("key").agg(F.max("repeat").alias("repeat")),
        repeats=count_if("repeat"),
    )
    joined = join_lookup(
        documents.select("key", "document"), dropped_keys, ["key"], "left"
    )
    retained = joined.where(col("repeat").isNull())
    if totals["repeats"]:
        retained = retained.unionByName(joined.where("repeat").dropDuplicates(["key"]))
    return retained.select("document.*")
