"""Read the monthly arrival deliveries as a single DataFrame.

A delivery is a file or a directory of files. Deliveries are discovered by a common path prefix,
and their schemas may differ: fields are matched by name. Files with the same schema share a
scan, so the query plan does not grow with the file count.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    input_file_name,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from landfall.functions.values import named
from landfall.schemas import ARRIVALS, CORE_FIELDS
from landfall.sources import sas
from landfall.sources.layouts import FileGroup, SchemaInspector
from landfall.storage import files
from landfall.storage.files import FileStatus

SOURCE_FILE_COLUMN = "source_file"


class MissingFieldError(ValueError):
    """Raised when an arrival file is missing a required field."""


@dataclass(frozen=True)
class ArrivalFiles:
    """Reader for deliveries whose path starts with `prefix`, or equals it if `exact` is set.

    `file_format` is "sas7bdat" or any format that Spark can load, with its reader `options`.
    CSV files must have a header.
    """

    spark: SparkSession
    prefix: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    exact: bool = False

    def deliveries(self) -> list[FileStatus]:
        """List the deliveries matching the prefix, sorted by name. Raise if there are none."""
        if self.exact:
            return [files.get_file_status(self.spark, self.prefix)]
        entries = [
            e for e in files.list_prefix(self.spark, self.prefix) if not e.is_hidden
        ]
        if not entries:
            raise FileNotFoundError(f"No arrival file starts with {self.prefix}")
        return entries

    def read(self, fields: Sequence[str] = CORE_FIELDS) -> DataFrame:
        """Read the given fields from all deliveries, cast to their declared types.

        Include SOURCE_FILE_COLUMN in `fields` to get each row's source file path.
        """
        return self._table(self.deliveries(), fields, self.prefix)

    def read_each(
        self, deliveries: Sequence[FileStatus], fields: Sequence[str] = CORE_FIELDS
    ) -> Iterator[DataFrame]:
        """Lazily read one DataFrame per delivery. An invalid delivery raises only when reached."""
        return (self._table([entry], fields, entry.path) for entry in deliveries)

    def delivery_name(self, source_file: Column | str) -> Column:
        """Extract the delivery name from a SOURCE_FILE_COLUMN path."""
        scheme_pattern = r"^[^:/]+:(//[^/]*)?"
        depth = re.sub(scheme_pattern, "", self.deliveries()[0].path).count("/")
        name = get(split(regexp_replace(source_file, scheme_pattern, ""), "/"), depth)
        if self.file_format == sas.FORMAT:
            return name
        return url_decode(replace(name, lit("+"), lit("%2B")))

    def _table(
        self, deliveries: Sequence[FileStatus], fields: Sequence[str], location: str
    ) -> DataFrame:
        inspector = SchemaInspector(self.spark, self.file_format, self.options)
        groups = inspector.groups(deliveries)
        if not groups:
            raise FileNotFoundError(
                f"No arrival file starts with {location}, only empty ones"
            )
        required_fields = [name for name in fields if name != SOURCE_FILE_COLUMN]
        for group in groups:
            for path, missing in inspector.gaps(group, required_fields):
                raise MissingFieldError(
                    f"Arrival file {path} lacks {', '.join(missing)}"
                )
        scans = [
            self._scan(inspector, group, required_fields).select(*fields)
            for group in groups
        ]
        return reduce(DataFrame.unionByName, scans)

    def _scan(
        self, inspector: SchemaInspector, group: FileGroup, required_fields: list[str]
    ) -> DataFrame:
        paths, file_schema = group
        read_schema = StructType(
            [column for column in file_schema if column.name.lower() in required_fields]
        )
        if self.file_format == sas.FORMAT:
            df = sas.read_sas(self.spark, paths, read_schema)
            source_file = col(sas.PATH_COLUMN)
        else:
            df = inspector.load(paths, schema=file_schema, header=False)
            source_file = input_file_name()
        if self.file_format == "csv":
            # Filter out header rows by value, since only the first chunk of a landed file has one.
            header_names = read_schema.names or file_schema.names
            df = df.where(
                ~reduce(and_, (named(name).eqNullSafe(name) for name in header_names))
            )
        target_fields = {name: ARRIVALS[name.lower()] for name in read_schema.names}
        typed_columns = [
            col(name).cast(target.dataType).alias(target.name)
            for name, target in target_fields.items()
        ]
        return df.select(*typed_columns, source_file.alias(SOURCE_FILE_COLUMN))
