"""Versioned Parquet tables that follow the write-audit-publish pattern.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, each
write is staged in a new folder and becomes visible only once a version manifest references it:

    <table>/_data/<write>/part=2016-04/*.parquet
    <table>/_versions/1.json, 2.json, ...      maps each partition to its folder

A failed job therefore leaves the last version readable, and unchanged partitions keep their
files. Files from earlier runs are never deleted; `unused_folders` lists cleanup candidates for a
retention job. `expose` registers a SQL view over the current folders.
Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from landfall.storage import files
from landfall.storage.workspace import write_partitioned

_PARTITION_COLUMN = "part"
_ASIDE = "set-aside"


class VersionLog:
    """A manifest log that tracks the latest version's `number` (0 if none) and `content`."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._folder = files.join_path(location, "_versions")
        self.number = self._latest()
        self.content: dict[str, Any] = {}
        if self.number:
            self.content = json.loads(files.read_text(spark, self._file(self.number)))

    def new_data_folder(self) -> str:
        """Return a unique folder path for one write, relative to the table location.

        The leading underscore hides it from plain Parquet reads, which would mix versions. Raises
        if the location holds unversioned files, since a first version would hide them from readers.
        """
        if not self.number and files.has_data(self._spark, self._location):
            raise FileExistsError(
                f"{self._location} holds plain files, which cannot be changed"
            )
        return f"_data/{uuid.uuid4().hex}"

    def publish(self, content: dict[str, Any]) -> None:
        """Commit the next version. Fails if another writer has already committed it."""
        files.create_text_atomically(
            self._spark, self._file(self.number + 1), json.dumps(content)
        )
        self.number, self.content = self.number + 1, content

    def _latest(self) -> int:
        """Find the latest version by exponential search; contiguous numbers need no listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _file(self, version: int) -> str:
        return files.join_path(self._folder, f"{version}.json")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def rebalance_by_partition(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows by output partition before a write, splitting large partitions across tasks.

    When every task spans many partitions, this shuffle avoids a small file per task and partition.
    """
    return (
        df.withColumn(_PARTITION_COLUMN, partition)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet published; `folders` maps partition names to folders."""

    rows: DataFrame
    folders: Mapping[str, str]


class VersionedTable:
    """The latest published version, if any, of the table at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._versions = VersionLog(spark, location)
        self._own_folders: set[str] = set()

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table has never been published."""
        return self._versions.number

    @property
    def folders(self) -> Mapping[str, str]:
        """The folder of each partition, relative to the table location."""
        return self._versions.content.get("folders", {})

    @property
    def notes(self) -> Mapping[str, Any]:
        """Lightweight metadata committed with the data, which loads use to record their state."""
        return self._versions.content.get("notes", {})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given published partitions, or all of them by default."""
        if not self.version:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        names = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & set(partitions)
        )
        schema = StructType.fromJson(self._versions.content["schema"])
        return self._scan([self.folders[name] for name in sorted(names)], schema)

    def write(
        self, df: DataFrame, partition: Column | str, rebalance_flag: str | None = None
    ) -> StagedWrite:
        """Stage `df` without publishing it. `partition` is a partition name or column expression.

        `rebalance_flag` names a boolean column marking the few rows that would make every task
        write tiny files to many partitions. These rows go to a temporary partition and are then
        rebalanced into their target partitions. The flag column is not stored.
        """
        folder = self._versions.new_data_folder()
        target = files.join_path(self.location, folder)
        schema = (df.drop(rebalance_flag) if rebalance_flag else df).schema
        if isinstance(partition, str):
            df.write.parquet(
                files.join_path(
                    target, f"{_PARTITION_COLUMN}={quote(partition, safe='')}"
                )
            )
        elif not rebalance_flag:
            _append_partitions(df, partition, target)
        else:
            initial_partition = when(col(rebalance_flag), _ASIDE).otherwise(
                partition.cast("string")
            )
            _append_partitions(
                df.withColumn(_PARTITION_COLUMN, initial_partition).drop(
                    rebalance_flag
                ),
                col(_PARTITION_COLUMN),
                target,
            )
            temp_folder = files.join_path(folder, f"{_PARTITION_COLUMN}={_ASIDE}")
            if files.exists(self.spark, files.join_path(self.location, temp_folder)):
                _append_partitions(
                    rebalance_by_partition(
                        self._scan([temp_folder], schema), partition
                    ),
                    partition,
                    target,
                )
                files.remove_owned_folder(
                    self.spark, files.join_path(self.location, temp_folder)
                )
        folders = {
            unquote(entry.name.partition("=")[2]): files.join_path(folder, entry.name)
            for entry in files.list_prefix(
                self.spark, files.join_path(target, f"{_PARTITION_COLUMN}=")
            )
        }
        self._own_folders.update(folders.values())
        return StagedWrite(self._scan(list(folders.values()), schema), folders)

    def publish(
        self,
        staged: StagedWrite,
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit the staged partitions and merge `notes` into the table metadata.

        Partitions listed in `replacing` are dropped if the staged write has no rows for them.
        """
        replaced = set(replacing)
        retained_folders = {
            name: folder
            for name, folder in self.folders.items()
            if name not in replaced
        }
        self._versions.publish(
            {
                "schema": staged.rows.schema.jsonValue(),
                "folders": {**retained_folders, **staged.folders},
                "notes": {**self.notes, **(notes or {})},
            }
        )
        for name in self.notes.get("views", ()):
            self._replace_view(name)

    def expose(self, name: str) -> None:
        """Register the current snapshot as a catalog view that is refreshed on every publish."""
        if "layers" in self.notes:
            raise ValueError(
                f"The folders of {self.location} also hold rows that are replaced"
            )
        self._replace_view(name)
        if name not in (views := self.notes.get("views", [])):
            self.publish(
                StagedWrite(self.read([]), {}), notes={"views": [*views, name]}
            )

    def remove_own_superseded(self) -> None:
        """Delete folders written by this instance that the current version does not reference."""
        for folder in self._own_folders - set(self.folders.values()):
            files.remove_owned_folder(
                self.spark, files.join_path(self.location, folder)
            )
            self._own_folders.remove(folder)

    def require_new(self) -> None:
        """Raise FileExistsError if the table has already been published."""
        if self.version:
            raise FileExistsError(f"There is a table at {self.location} already")

    def unused_folders(self) -> list[str]:
        """List the folders of superseded partitions and unpublished writes.

        Call this only between jobs, since the result includes a running job's staged writes.
        """
        referenced_folders = set(self.folders.values())
        return [
            partition.path
            for write_folder in files.list_folder(
                self.spark, files.join_path(self.location, "_data")
            )
            for partition in files.list_folder(self.spark, write_folder.path)
            if partition.is_folder
            and f"_data/{write_folder.name}/{partition.name}" not in referenced_folders
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [
            files.escape_glob(files.join_path(self.location, folder))
            for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _replace_view(self, name: str) -> None:
        columns = {
            _quote_identifier(c.name): c.dataType.simpleString()
            for c in self.read([]).schema
        }
        if self.folders:
            base_path = files.escape_glob(files.qualify_path(self.spark, self.location))
            folder_patterns = ",".join(
                files.escape_glob(folder) for folder in self.folders.values()
            )
            source = "parquet." + _quote_identifier(
                f"{base_path}/{{{folder_patterns}}}"
            )
        else:
            null_columns = [
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in columns.items()
            ]
            source = f"(SELECT {', '.join(null_columns)} LIMIT 0)"
        view = ".".join(map(_quote_identifier, name.split(".")))
        select_list = ", ".join(columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {source}"
        )


def _append_partitions(df: DataFrame, partition: Column, target: str) -> None:
    write_partitioned(
        df.withColumn(_PARTITION_COLUMN, partition.cast("string")),
        target,
        _PARTITION_COLUMN,
        "append",
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
