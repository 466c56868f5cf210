"""Inspect the schema of every source file, using Spark tasks to scale to any number of files.

Spark infers a table's schema from one file and reads columns missing from other files as null.
Loads must detect those missing columns, so every file is checked rather than a sample.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    every,
    expr,
    input_file_name,
    min_by,
    monotonically_increasing_id,
    sha1,
    trim,
)
from pyspark.sql.types import StructField, StructType

from landfall.functions.values import named
from landfall.sources import sas
from landfall.sources.landing import resolve_current_copy
from landfall.storage import files
from landfall.storage.files import FileStatus

# Formats that store the schema and min/max column statistics in each file.
_COLUMNAR_FORMATS = ("parquet", "orc")

# A SQL literal for each type, chosen to fall outside the range of normal data.
_SENTINEL_LITERALS = {
    "double": "-1.0E300D",
    "float": "-1.0E38F",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "string": "'\U0010fffd'",
}


class FileGroup(NamedTuple):
    """Files and folders that can be read in one scan; `layout` is their merged schema."""

    places: list[FileStatus]
    layout: StructType


@dataclass(frozen=True)
class SchemaInspector:
    """Inspects the schemas of `file_format` files using the given reader `options`."""

    spark: SparkSession
    file_format: str
    options: Mapping[str, str]

    def load(self, places: Sequence[FileStatus], **load_options) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        return reader.load(
            _escape_paths(places), recursiveFileLookup=True, **load_options
        )

    def groups(self, sources: Sequence[FileStatus]) -> list[FileGroup]:
        """Group all non-empty source files by schema."""
        resolved_paths = {
            e: resolve_current_copy(self.spark, e.path) for e in sources if e.is_folder
        }
        landed = [
            files.get_file_status(self.spark, path)
            for e, path in resolved_paths.items()
            if path != e.path
        ]
        unversioned = [
            entry
            for entry in sources
            if resolved_paths.get(entry, entry.path) == entry.path
        ]
        if self.file_format == sas.FORMAT:
            file_groups = self._sas_groups(self._files_in(unversioned + landed))
        elif self.file_format == "csv":
            unsplit_files = [[file] for file in self._files_in(unversioned)]
            file_groups = self._csv_groups(
                unsplit_files + [self._files_in([folder]) for folder in landed]
            )
        else:
            file_groups = self._merged_groups(unversioned + landed)
        sources_by_schema = defaultdict(list)
        for group_sources, schema in file_groups:
            sources_by_schema[schema] += group_sources
        return [
            FileGroup(group_sources, schema)
            for schema, group_sources in sources_by_schema.items()
        ]

    def gaps(
        self, group: FileGroup, required_columns: Sequence[str]
    ) -> Iterator[tuple[str, list[str]]]:
        """Yield (path, missing columns) for files in the group that lack required columns."""

        def find_missing_columns(schema: StructType) -> list[str]:
            return [
                name
                for name in required_columns
                if name not in map(str.lower, schema.names)
            ]

        if missing_columns := find_missing_columns(group.layout):
            yield self._files_in(group.places)[0].path, missing_columns
        elif required_columns and self.file_format not in (sas.FORMAT, "csv"):
            required_fields = [
                field
                for field in group.layout
                if field.name.lower() in required_columns
            ]
            for (uri,) in self._suspects(
                group.places, required_fields
            ).toLocalIterator():
                candidate = files.get_file_status(self.spark, unquote(uri))
                if missing_columns := find_missing_columns(
                    self.load([candidate]).schema
                ):
                    yield candidate.path, missing_columns

    def _suspects(
        self, places: list[FileStatus], columns: list[StructField]
    ) -> DataFrame:
        """Find files that may lack a column because it reads as the default value in every row.

        For columnar formats, missing columns default to a sentinel instead of null. Files that have
        the column can then be skipped using their statistics, so little more than footers is read.
        """
        sentinels = [
            _SENTINEL_LITERALS.get(column.dataType.simpleString()) for column in columns
        ]
        if self.file_format in _COLUMNAR_FORMATS and all(sentinels):
            fields_with_defaults = [
                StructField(
                    column.name, column.dataType, metadata={"EXISTS_DEFAULT": sentinel}
                )
                for column, sentinel in zip(columns, sentinels)
            ]
            missing_conditions = [
                named(c.name) == expr(sentinel)
                for c, sentinel in zip(columns, sentinels)
            ]
            df = self.load(places, schema=StructType(fields_with_defaults)).where(
                reduce(or_, missing_conditions)
            )
        else:
            missing_conditions = [named(column.name).isNull() for column in columns]
            df = self.load(places, schema=StructType(columns))
        is_candidate = reduce(or_, map(every, missing_conditions)).alias("suspect")
        per_file_df = (
            df.withColumn("_file", input_file_name()).groupBy("_file").agg(is_candidate)
        )
        return per_file_df.where("suspect").select("_file")

    def _merged_groups(self, places: list[FileStatus]) -> Iterator[FileGroup]:
        """Merge the schemas of all files, recursively bisecting the list on type conflicts."""
        places = [entry for entry in places if entry.is_folder or entry.size]
        if not places:
            return
        try:
            yield FileGroup(places, self.load(places, mergeSchema=True).schema)
        except (Py4JJavaError, PySparkException):
            if len(places) > 1:
                yield from self._merged_groups(places[: len(places) // 2])
                yield from self._merged_groups(places[len(places) // 2 :])
            elif places[0].is_folder:
                yield from self._merged_groups(self._files_in(places))
            else:
                raise

    def _csv_groups(
        self, chunks_per_file: list[list[FileStatus]]
    ) -> Iterator[FileGroup]:
        """Group CSV files by their header line, read from each file's first chunk."""
        chunks_by_path = {
            chunks[0].path: chunks for chunks in chunks_per_file if chunks
        }
        if not chunks_by_path:
            return
        first_chunks = [chunks[0] for chunks in chunks_by_path.values()]
        lines_df = self.spark.read.text(
            _escape_paths(first_chunks), lineSep=self.options.get("lineSep")
        )
        is_comment = col("value").startswith(self.options.get("comment") or "\0")
        headers_df = (
            lines_df.where((trim("value") != "") & ~is_comment)
            .where(col("_metadata.file_block_start") == 0)
            .select(
                "value",
                "_metadata.file_path",
                monotonically_increasing_id().alias("row"),
            )
            .groupBy("file_path")
            .agg(sha1(min_by("value", "row")))
        )
        chunks_by_header = defaultdict(list)
        for uri, header_hash in sorted(headers_df.collect()):
            chunks_by_header[header_hash] += chunks_by_path[unquote(uri)]
        for chunks in chunks_by_header.values():
            yield FileGroup(
                chunks, self.load(chunks[:1], header=True, inferSchema=False).schema
            )

    def _sas_groups(self, sources: list[FileStatus]) -> Iterator[FileGroup]:
        metadata_by_path = sas.read_sas_metadata(self.spark, sources)
        return (
            FileGroup([source], metadata_by_path[source.path].schema)
            for source in sources
        )

    def _files_in(self, places: Sequence[FileStatus]) -> list[FileStatus]:
        """List non-empty files recursively, sorted by path."""
        if not places:
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_df = (
            reader.load(_escape_paths(places))
            .where("length > 0")
            .select("path", "length")
        )
        return [
            FileStatus(path, False, size) for path, size in sorted(listing_df.collect())
        ]


def _escape_paths(places: Sequence[FileStatus]) -> list[str]:
    return [files.escape_glob(entry.path) for entry in places]
