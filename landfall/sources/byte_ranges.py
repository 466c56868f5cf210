"""Process files that have no Spark reader, using one task per byte range.

Tasks open the files with Arrow's file systems: local or mounted folders, S3, GCS, Azure and,
where libhdfs is installed, HDFS. They use the session's S3 settings and ViewFS mounts.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.storage import files
from landfall.storage.files import FileStatus

RANGE_BYTES = 128 * 1024 * 1024

_S3, _MOUNTS = "fs.s3a.", "fs.viewfs.mounttable."
_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class ByteRange(NamedTuple):
    """The byte range [start, end) of a file; `number` is the range's index across all files."""

    path: str
    number: int
    start: int
    end: int


def map_byte_ranges(
    spark: SparkSession,
    sources: Sequence[FileStatus],
    func: Callable[[ByteRange], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Apply `func` to each byte range and return the output rows. An empty file has one range."""
    file_sizes = [(source.path, source.size) for source in sources]
    first_range_ids = [
        0,
        *accumulate(max(1, -(-size // range_bytes)) for _, size in file_sizes),
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id in batch["id"].to_pylist():
                file_index = bisect_right(first_range_ids, range_id) - 1
                path, size = file_sizes[file_index]
                start = (range_id - first_range_ids[file_index]) * range_bytes
                yield from func(
                    ByteRange(path, range_id, start, min(size, start + range_bytes))
                )

    return spark.range(
        first_range_ids[-1], numPartitions=max(1, first_range_ids[-1])
    ).mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class FileAccess:
    """Opens files on executors using the session's Hadoop configuration (`settings`)."""

    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "FileAccess":
        return cls(files.get_hadoop_config(spark, _S3, _MOUNTS))

    def open(self, location: str) -> pa.NativeFile:
        filesystem, path = self.file_system(location)
        return filesystem.open_input_file(path)

    def file_system(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified location to an Arrow file system and a path within it."""
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", location
        ).groups("")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme == "viewfs":
            return self.file_system(self._mounted(authority or "default", path))
        if scheme in _S3_SCHEMES:
            options = self.s3_options(authority)
            if not options.keys() & {"region", "endpoint_override"}:
                options["region"] = fs.resolve_s3_region(authority)
            return fs.S3FileSystem(**options), authority + path
        return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return Arrow S3 options for a bucket. Per-bucket settings override global ones."""
        config = self._under(_S3) | self._under(f"{_S3}bucket.{bucket}.")
        options = {
            option: config[key]
            for key, option in _S3_OPTIONS.items()
            if config.get(key)
        }
        if config.get("connection.ssl.enabled") == "false":
            options["scheme"] = "http"
        return options

    def _mounted(self, mount_table: str, path: str) -> str:
        for mount, target in self._under(f"{_MOUNTS}{mount_table}.link.").items():
            if f"{path}/".startswith(f"{mount.rstrip('/')}/"):
                return target.rstrip("/") + path.removeprefix(mount.rstrip("/"))
        raise FileNotFoundError(
            f"No link of the mount table {mount_table} leads to {path}"
        )

    def _under(self, prefix: str) -> dict[str, str]:
        items = self.settings.items()
        return {
            key.removeprefix(prefix): value
            for key, value in items
            if key.startswith(prefix)
        }
