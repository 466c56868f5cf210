"""Read SAS7BDAT files, splitting large ones across tasks.

A SAS7BDAT file is a header followed by fixed-size pages. The leading pages hold column metadata,
and no row spans two pages. Each task can therefore prepend the header and leading pages to its
assigned pages and decode the result with pandas as a standalone file.

SAS supports only doubles and space-padded strings. Missing numbers and blank strings become null,
and dates remain numeric day offsets.
"""

import io
import json
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from landfall.sources.byte_ranges import (
    RANGE_BYTES,
    ByteRange,
    FileAccess,
    map_byte_ranges,
)
from landfall.storage.files import FileStatus
from landfall.storage.workspace import materialize

FORMAT = "sas7bdat"
PATH_COLUMN = "_file_path"
BATCH_ROWS = 100_000

_MIN_RANGE_BYTES = 8 * 1024 * 1024

# Byte offsets in the header. The page count follows the page size, and both are shifted by 4 bytes
# if the alignment flag is "3".
_ALIGNMENT_FLAG_OFFSET = 35
_PAGE_SIZE_OFFSET = 200

_FILES_PER_TASK = 100
_METADATA_SCHEMA = (
    StructType()
    .add("path", StringType())
    .add("schema", StringType())
    .add("rows", LongType())
    .add("fault", StringType())
)


class SasFileMetadata(NamedTuple):
    schema: StructType
    rows: int


class _PartialSasReader(SAS7BDATReader):
    """A pandas SAS reader that accepts fewer rows than the header declares.

    If `column_names` is given, only those columns are decoded.
    """

    def __init__(self, stream, column_names: Sequence[str] = ()):
        super().__init__(
            stream, convert_dates=False, convert_text=False, compression=None
        )
        if indices := [self.column_names.index(name) for name in column_names]:
            self.column_count = len(indices)
            self.column_names = list(column_names)
            for metadata in (
                self._column_types,
                self._column_data_offsets,
                self._column_data_lengths,
            ):
                metadata[:] = [metadata[i] for i in indices]

    def frames(self) -> Iterator[pd.DataFrame]:
        while self._cached_page and len(pdf := self.read(BATCH_ROWS)):
            yield pdf

    def _chunk_to_dataframe(self) -> pd.DataFrame:
        row_count = self._current_row_in_chunk_index
        self._byte_chunk = self._byte_chunk[:, : 8 * row_count]
        self._string_chunk = self._string_chunk[:, :row_count]
        return super()._chunk_to_dataframe()


def read_sas_metadata(
    spark: SparkSession, sources: Sequence[FileStatus]
) -> dict[str, SasFileMetadata]:
    """Read each file's schema and row count from its leading pages, on the executors."""
    access = FileAccess.of(spark)
    paths = [source.path for source in sources]

    def read_file_metadata(path: str) -> dict:
        try:
            with access.open(path) as stream:
                schema, row_count = _read_metadata(stream, path)
        except ValueError as error:
            return {"path": path, "fault": str(error)}
        return {"path": path, "schema": schema.json(), "rows": row_count}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_rows = [
                read_file_metadata(path) for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                metadata_rows, to_arrow_schema(_METADATA_SCHEMA)
            )

    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    partitioned_df = paths_df.repartition(1 + len(paths) // _FILES_PER_TASK, "path")
    metadata_by_path = {}
    for path, schema, row_count, error in sorted(
        partitioned_df.mapInArrow(process_partition, _METADATA_SCHEMA).collect()
    ):
        if error:
            raise ValueError(error)
        metadata_by_path[path] = SasFileMetadata(
            StructType.fromJson(json.loads(schema)), row_count
        )
    return metadata_by_path


def read_sas(
    spark: SparkSession,
    sources: Sequence[FileStatus],
    schema: StructType,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read the columns in `schema` from SAS files, adding each row's source path as PATH_COLUMN.

    Rows are decoded once and materialized. Raises ValueError if a file's row count differs from its
    metadata. By default, byte ranges are sized to use every core, up to 128 MiB each.
    """
    if range_bytes is None:
        bytes_per_core = (
            sum(source.size for source in sources)
            // spark.sparkContext.defaultParallelism
        )
        range_bytes = min(RANGE_BYTES, max(_MIN_RANGE_BYTES, bytes_per_core))
    access = FileAccess.of(spark)
    column_names = schema.names

    def decode_range(byte_range: ByteRange) -> Iterator[pa.RecordBatch]:
        with access.open(byte_range.path) as stream:
            yield from _read_range(stream, byte_range, column_names)

    output_schema = StructType([*schema, StructField(PATH_COLUMN, StringType())])
    df = materialize(
        map_byte_ranges(spark, sources, decode_range, output_schema, range_bytes),
        "sas-rows",
    )
    row_counts = dict(df.groupBy(PATH_COLUMN).count().collect())
    for path, metadata in read_sas_metadata(spark, sources).items():
        _validate_row_count(path, row_counts.get(path, 0), metadata.rows)
    return df


def decode_sas(content: bytes, name: str) -> pa.Table:
    """Decode a complete in-memory SAS file. Raises ValueError if it is corrupt."""
    schema, expected_rows = _read_metadata(pa.BufferReader(content), name)
    full_range = ByteRange(name, 0, 0, len(content))
    batches = list(_read_range(pa.BufferReader(content), full_range, schema.names))
    _validate_row_count(name, sum(map(len, batches)), expected_rows)
    data_batches = [batch.drop_columns(PATH_COLUMN) for batch in batches]
    return pa.Table.from_batches(data_batches, to_arrow_schema(schema))


def _validate_row_count(path: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise ValueError(f"{path} announces {expected} rows but holds {actual}")


def _read_metadata(stream: pa.NativeFile, path: str) -> SasFileMetadata:
    reader = _open_header_reader(stream, path)
    spark_types = {b"d": DoubleType(), b"s": StringType()}
    fields = [
        StructField(column.name, spark_types[column.ctype]) for column in reader.columns
    ]
    return SasFileMetadata(StructType(fields), reader.row_count)


def _read_range(
    stream: pa.NativeFile, byte_range: ByteRange, column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Decode the pages that start in a byte range. The first range includes the leading pages."""
    reader = _open_header_reader(stream, byte_range.path)
    header = stream.read_at(stream.tell(), 0)
    page_offsets = _get_page_offsets(header, reader)
    if page_offsets.stop > stream.size():
        raise ValueError(
            f"{byte_range.path} is cut short: it should have {page_offsets.stop} bytes"
        )
    start_page, end_page = (
        max(0, -((page_offsets.start - offset) // page_offsets.step))
        for offset in (byte_range.start, byte_range.end)
    )
    task_pages = page_offsets[start_page:end_page]
    body = (
        stream.read_at(len(task_pages) * task_pages.step, task_pages.start)
        if task_pages
        else b""
    )

    skip_rows = (
        sum(map(len, _PartialSasReader(io.BytesIO(header)).frames()))
        if byte_range.start
        else 0
    )
    is_known_encoding = not reader.inferred_encoding.startswith("unknown")
    encoding = (
        reader.inferred_encoding if is_known_encoding else reader.default_encoding
    )
    for pdf in _PartialSasReader(io.BytesIO(header + body), column_names).frames():
        pdf = pdf.loc[skip_rows:]
        columns = {name: _to_arrow(pdf[name], encoding) for name in column_names}
        yield pa.record_batch(
            {**columns, PATH_COLUMN: pa.repeat(byte_range.path, len(pdf))}
        )


def _open_header_reader(stream: pa.NativeFile, path: str) -> _PartialSasReader:
    """Open a reader, leaving the stream at the end of the first page that contains rows."""
    try:
        return _PartialSasReader(stream)
    except ValueError as error:
        raise ValueError(f"{path} is not a readable SAS7BDAT file: {error}") from error


def _get_page_offsets(header: bytes, reader: SAS7BDATReader) -> range:
    """Return the byte offsets of the pages after `header`, which includes the leading pages."""
    offset = _PAGE_SIZE_OFFSET + (
        4 if header[_ALIGNMENT_FLAG_OFFSET] == ord("3") else 0
    )
    page_size, page_count = struct.unpack_from(
        reader.byte_order + ("IQ" if reader.U64 else "II"), header, offset
    )
    return range(len(header), reader.header_length + page_size * page_count, page_size)


def _to_arrow(values: pd.Series, encoding: str) -> pa.Array:
    if values.dtype != object:
        return pa.array(values, pa.float64(), from_pandas=True)
    dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
    decoded_values = [
        value.decode(encoding) for value in dict_array.dictionary.to_pylist()
    ]
    return pa.array(decoded_values, pa.string()).take(dict_array.indices)
