"""The landing zone: byte-for-byte copies of source files in storage that the cluster can read.

Each landing path stores one file as ordered chunks. Text files are split at line boundaries and
copied in parallel. Other files, including compressed ones, are not splittable and are copied whole.

A new copy replaces the old one only once it is complete. Landing is idempotent: an unchanged file
is not written again.
"""

import hashlib
import logging
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path, PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from landfall.session import run_concurrently
from landfall.sources.byte_ranges import (
    RANGE_BYTES,
    ByteRange,
    FileAccess,
    map_byte_ranges,
)
from landfall.storage import files
from landfall.storage.versioned import VersionLog
from landfall.storage.workspace import new_temp_location

log = logging.getLogger(__name__)

_TEXT_SUFFIXES = (".csv", ".tsv", ".txt", ".jsonl")
_BLOCK_BYTES = 8 * 1024 * 1024
_LINE_SEARCH_BYTES = 64 * 1024


def land_file(
    spark: SparkSession,
    source: str,
    target: str,
    replace: bool = True,
    piece_bytes: int = RANGE_BYTES,
) -> None:
    """Copy a file, or a folder of its ordered part files, to the landing path `target`.

    If `replace` is False and a copy exists, leave it unchanged and raise FileExistsError.
    """
    source_status = files.get_file_status(spark, source)
    parts = (
        _files_in(spark, source_status.path)
        if source_status.is_folder
        else [source_status]
    )
    if not parts:
        raise FileNotFoundError(f"{source} holds no file")
    versions = VersionLog(spark, target)
    if versions.number and not replace:
        raise FileExistsError(f"{target} has landed already and replacing is off")
    size = sum(part.size for part in parts)
    if not all(part.name.lower().endswith(_TEXT_SUFFIXES) for part in parts):
        piece_bytes = max(size, 1)

    def compute_checksum(copy_to: str | None = None) -> int:
        process_chunk = partial(_process_chunk, FileAccess.of(spark), copy_to)
        checksums_df = map_byte_ranges(
            spark, parts, process_chunk, "checksum long", piece_bytes
        )
        return checksums_df.agg(bit_xor("checksum")).first()[0]

    if (
        versions.content.get("size") == size
        and versions.content["checksum"] == compute_checksum()
    ):
        log.info("%s is up to date", target)
        return
    folder = versions.new_data_folder()
    checksum = compute_checksum(
        copy_to=files.qualify_path(spark, files.join_path(target, folder))
    )
    versions.publish({"copy": folder, "size": size, "checksum": checksum})
    log.info("Landed %s as %s", source, target)


def land_folder(
    spark: SparkSession, folder: str, prefix: str, replace: bool = True
) -> list[str]:
    """Land each file in a folder at `prefix/<file name>` and return the landing paths.

    Subfolders and hidden marker files are skipped. If `replace` is False and any target already
    exists, nothing is copied.
    """
    entries = _files_in(spark, files.get_file_status(spark, folder).path)
    targets = {entry.path: files.join_path(prefix, entry.name) for entry in entries}
    existing = (
        []
        if replace
        else [path for path in targets.values() if VersionLog(spark, path).number]
    )
    if existing:
        raise FileExistsError(f"{existing[0]} has landed already and replacing is off")
    run_concurrently(
        spark, [partial(land_file, spark, *pair, replace) for pair in targets.items()]
    )
    return list(targets.values())


def stage_local(spark: SparkSession, local_path: str) -> str:
    """Upload a local delivery to shared storage for landing, and return the staged path."""
    source_path = Path(local_path).resolve(strict=True)
    staged_path = files.join_path(new_temp_location(spark, "upload"), source_path.name)
    files.upload(spark, str(source_path), staged_path)
    return staged_path


def resolve_current_copy(spark: SparkSession, location: str) -> str:
    """Resolve a landing path to its current data folder. Return other locations unchanged."""
    folder = VersionLog(spark, location).content.get("copy")
    return files.join_path(location, folder) if folder else location


def list_landed(spark: SparkSession, prefix: str) -> DataFrame:
    """Scan each landed file under `prefix` and return its file_name, line_count and byte_count."""
    names_by_folder = {}
    chunks = []
    access = FileAccess.of(spark)
    for entry in files.list_folder(spark, prefix):
        folder = resolve_current_copy(spark, entry.path)
        if folder != entry.path:
            names_by_folder[folder] = entry.name
            chunks += _files_in(spark, folder)

    def count_lines_and_bytes(byte_range: ByteRange) -> Iterator[pa.RecordBatch]:
        with access.open(byte_range.path) as stream:
            line_count = sum(
                block.count(b"\n")
                for block in _read_blocks(stream, byte_range.start, byte_range.end)
            )
        name = names_by_folder[byte_range.path.rpartition("/")[0]]
        yield pa.record_batch(
            {
                "file_name": [name],
                "lines": [line_count],
                "bytes": [byte_range.end - byte_range.start],
            }
        )

    counts_df = map_byte_ranges(
        spark, chunks, count_lines_and_bytes, "file_name string, lines long, bytes long"
    )
    return counts_df.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"), F.sum("bytes").alias("byte_count")
    )


def _files_in(spark: SparkSession, folder: str) -> list[files.FileStatus]:
    entries = files.list_folder(spark, folder)
    return [entry for entry in entries if not entry.is_folder and not entry.is_hidden]


def _process_chunk(
    access: FileAccess, copy_to: str | None, byte_range: ByteRange
) -> Iterator[pa.RecordBatch]:
    """Checksum the lines that start in a byte range, and copy them to `copy_to` if it is set."""
    hasher = hashlib.sha256(str(byte_range.number).encode())

    def read_and_hash() -> Iterator[bytes]:
        with access.open(byte_range.path) as stream:
            start = _find_line_start(stream, byte_range.start)
            end = _find_line_start(stream, byte_range.end)
            for block in _read_blocks(stream, start, end):
                hasher.update(block)
                yield block

    if copy_to:
        suffix = "".join(PurePosixPath(byte_range.path).suffixes)
        _write_chunk(
            read_and_hash(),
            *access.file_system(copy_to),
            f"part-{byte_range.number:08d}{suffix}",
        )
    else:
        for _ in read_and_hash():
            pass
    yield pa.record_batch(
        {"checksum": [int.from_bytes(hasher.digest()[:8], "big", signed=True)]}
    )


def _write_chunk(
    blocks: Iterator[bytes], filesystem: FileSystem, folder: str, name: str
) -> None:
    """Write a chunk to a temporary file, then rename it, so failed or retried tasks are safe."""
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    filesystem.move(temp_path, f"{folder}/{name}")


def _find_line_start(stream: pa.NativeFile, position: int) -> int:
    """Return the first line start offset at or after `position`, or the file size if none."""
    if position == 0:
        return 0
    for offset in range(position - 1, stream.size(), _LINE_SEARCH_BYTES):
        newline_index = stream.read_at(_LINE_SEARCH_BYTES, offset).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return stream.size()


def _read_blocks(stream: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _BLOCK_BYTES):
        yield stream.read_at(min(_BLOCK_BYTES, end - offset), offset)
