"""Persist intermediate results to the cluster's shared folder so they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from landfall.session import MAX_FILE_WRITERS_SETTING, SESSION_SETTINGS, default_setting
from landfall.storage import files

log = logging.getLogger(__name__)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which every executor can reach.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="landfall-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def new_temp_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under this Spark application's subfolder of the shared folder."""
    app_folder = f"landfall-{spark.sparkContext.applicationId}"
    return files.join_path(
        get_shared_folder(spark), app_folder, f"{label}-{uuid.uuid4().hex}"
    )


def validate_outputs_absent(spark: SparkSession, *locations: str) -> None:
    """Raise FileExistsError if any output already exists, so that a job can fail fast."""
    for location in locations:
        if files.exists(spark, location):
            raise FileExistsError(f"The output {location} exists already")


def persist_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back. Fails if the location exists."""
    validate_outputs_absent(rows.sparkSession, location)
    rows.write.mode("errorifexists").parquet(location)
    log.info("Wrote %s", location)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.escape_glob(location)
    )


def write_partitioned(
    rows: DataFrame, location: str, partition_column: str, mode: str = "error"
) -> None:
    """Write rows as Parquet, partitioned by `partition_column`.

    Concurrent writers let a task with few partition values keep a file open for each. Spark would
    otherwise sort all of the task's rows first, using memory that grows with the row count.
    """
    max_writers = SESSION_SETTINGS[MAX_FILE_WRITERS_SETTING]
    with default_setting(rows.sparkSession, MAX_FILE_WRITERS_SETTING, max_writers):
        rows.write.parquet(location, mode, partition_column)


def persist_bucketed(
    rows: DataFrame, location: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Persist rows as bucketed Parquet, so that grouping by `bucket_column` avoids a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered temporarily
    and dropped once the DataFrame is resolved.
    """
    spark = rows.sparkSession
    table_name = f"landfall_{uuid.uuid4().hex}"
    validate_outputs_absent(spark, location)
    path = files.qualify_path(spark, location)
    # Disable globbing: the writer and reader share this path, so it cannot be escaped.
    writer = rows.write.bucketBy(num_buckets, bucket_column).options(
        path=path, __globPaths__=False
    )
    with default_setting(
        spark, MAX_FILE_WRITERS_SETTING, SESSION_SETTINGS[MAX_FILE_WRITERS_SETTING]
    ):
        writer.saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Persist a large intermediate result as Parquet in the shared folder to avoid recomputation."""
    return persist_parquet(rows, new_temp_location(rows.sparkSession, label))


class Scratch:
    """A temporary folder for intermediate tables needed only until the final result is persisted.

    The folder is deleted when the `with` block exits, so returned DataFrames must not depend on it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_location(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete all tables in the scratch folder."""
        files.remove_owned_folder(self._spark, self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        return persist_parquet(rows, files.join_path(self._folder, uuid.uuid4().hex))

    def keep_partitioned(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Persist a scratch table partitioned by `partition_column` to enable partition pruning."""
        location = files.join_path(self._folder, uuid.uuid4().hex)
        write_partitioned(rows, location, partition_column)
        return self._spark.read.schema(rows.schema).parquet(files.escape_glob(location))

    def location(self) -> str:
        """Return a unique path for a new scratch table."""
        return files.join_path(self._folder, uuid.uuid4().hex)

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        persisted_df = self.keep(rows)
        return persisted_df, persisted_df.count()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result; faster than `materialize` if column pruning would not help."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and return them with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get
