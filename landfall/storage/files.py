"""File listing and small metadata file I/O through Spark's Hadoop FileSystem API."""

import os
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    """Metadata for a file or folder; `path` is fully qualified and `size` is in bytes."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry, e.g. a _SUCCESS marker."""
        return self.name.startswith(("_", "."))


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([folder.rstrip("/"), *segments])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including the filesystem scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def get_file_status(spark: SparkSession, location: str) -> FileStatus:
    """Return the status of a file or folder, raising FileNotFoundError if it is missing."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"{location} does not exist")
    return _to_file_status(fs.getFileStatus(path))


def list_prefix(spark: SparkSession, prefix: str) -> list[FileStatus]:
    """List entries whose path starts with `prefix`, non-recursively and sorted by name."""
    fs, pattern = _get_filesystem_and_path(spark, escape_glob(prefix) + "*")
    return sorted(
        map(_to_file_status, fs.globStatus(pattern) or ()), key=lambda entry: entry.path
    )


def list_folder(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List a folder's direct children, sorted by name. Return an empty list if it is missing."""
    return list_prefix(spark, join_path(folder, ""))


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file, or a folder with at least one non-hidden entry."""
    if not exists(spark, location):
        return False
    is_file = not get_file_status(spark, location).is_folder
    return is_file or any(not entry.is_hidden for entry in list_folder(spark, location))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, join_path(path.getParent().toString(), f".{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} exists already")


def upload(spark: SparkSession, local_path: str, location: str) -> None:
    """Copy a driver-local file or folder, which executors cannot access, to a new location."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, source = _get_filesystem_and_path(spark, f"file://{os.path.abspath(local_path)}")
    delete_source = overwrite = False
    fs.copyFromLocalFile(delete_source, overwrite, source, path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created during this run."""
    fs, path = _get_filesystem_and_path(spark, folder)
    recursive = True
    fs.delete(path, recursive)


def get_hadoop_config(spark: SparkSession, *prefixes: str) -> dict[str, str]:
    """Return the Hadoop configuration entries whose keys start with any of the prefixes."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return {
        prefix + name: value
        for prefix in prefixes
        for name, value in hadoop_conf.getPropsWithPrefix(prefix).items()
    }


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _to_file_status(status) -> FileStatus:
    return FileStatus(
        status.getPath().toString(), status.isDirectory(), status.getLen()
    )
