"""Ingest a batch of small SAS7BDAT files from many senders, tolerating invalid files.

Unlike the monthly load, this does not fail on a bad file. It writes the records from valid files
and reports the status of every file. Each input row holds one file's bytes, from a table or Spark's
binaryFile reader, and is decoded by the task that reads it.
"""

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.operators.joins import join_lookup
from landfall.schemas import ARRIVALS, CORE_FIELDS
from landfall.sources.sas import decode_sas
from landfall.storage.workspace import (
    Scratch,
    checkpoint,
    validate_outputs_absent,
    persist_parquet,
)

_RECORD_FIELDS = [column for column in ARRIVALS if column.name != "file_month"]

# A decoded row is either a data record (null status) or a per-file status row.
_DECODED_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("file_id", "records")]
    + [
        StructField(name, StringType())
        for name in ("file_name", "digest", "status", "fault")
    ]
    + _RECORD_FIELDS
)


class IngestionResult(NamedTuple):
    """The ingested `records`, each with its file_id, and a `report` with one row per file."""

    records: DataFrame
    report: DataFrame


def ingest_sas_files(files_df: DataFrame, output_path: str) -> IngestionResult:
    """Decode (file_id, file_name, content) rows and write their records to a new Parquet folder.

    Each file is either "loaded" or skipped entirely as "damaged" (corrupt), "incomplete" (missing a
    core field) or "repeated" (a byte-for-byte duplicate of a file with a lower ID).
    """
    validate_outputs_absent(files_df.sparkSession, output_path)
    with Scratch(files_df.sparkSession, "sas-inbox") as scratch:
        contents_df = files_df.select("file_id", "file_name", "content")
        decoded_df = scratch.keep(
            contents_df.mapInArrow(_decode_files, _DECODED_SCHEMA)
        )
        status_df = decoded_df.where(col("status").isNotNull())
        first_ids_df = (
            status_df.where("status = 'loaded'").groupBy("digest").min("file_id")
        )
        status = when(col("first") < col("file_id"), "repeated").otherwise(
            col("status")
        )
        report_df = checkpoint(
            join_lookup(
                status_df, first_ids_df.toDF("digest", "first"), ["digest"], "left"
            ).select("file_id", "file_name", status.alias("status"), "records", "fault")
        )
        records_df = decoded_df.where(col("status").isNull())
        loaded_ids_df = report_df.where("status = 'loaded'").select("file_id")
        valid_df = join_lookup(records_df, loaded_ids_df, ["file_id"], "semi")
        return IngestionResult(
            persist_parquet(
                valid_df.select("file_id", *StructType(_RECORD_FIELDS).names),
                output_path,
            ),
            report_df,
        )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_DECODED_SCHEMA)
    for batch in batches:
        for file_id, file_name, content in zip(*batch.columns):
            content = content.as_py() or b""
            records, status, error = _decode(content, file_name.as_py(), schema)
            status_row = {
                "file_id": file_id.as_py(),
                "file_name": file_name.as_py(),
                "digest": hashlib.sha256(content).hexdigest(),
                "records": len(records),
                "status": status,
                "fault": error,
            }
            yield pa.RecordBatch.from_pylist([status_row], schema)
            records_with_id = records.set_column(
                0, "file_id", pa.repeat(file_id, len(records))
            )
            yield from records_with_id.to_batches()


def _decode(
    content: bytes, file_name: str, schema: pa.Schema
) -> tuple[pa.Table, str, str | None]:
    """Decode a file and return its records cast to `schema`, its status and any error message."""
    try:
        table = decode_sas(content, file_name)
        source_columns = dict(zip(map(str.lower, table.column_names), table.columns))
        if missing := [field for field in CORE_FIELDS if field not in source_columns]:
            return (
                schema.empty_table(),
                "incomplete",
                f"{file_name} lacks {', '.join(missing)}",
            )
        record_columns = {
            field.name: source_columns[field.name]
            for field in _RECORD_FIELDS
            if field.name in source_columns
        }
        columns = [
            record_columns.get(field.name, pa.nulls(len(table))).cast(field.type)
            for field in schema
        ]
    except (ValueError, LookupError, AssertionError, struct.error) as error:
        return schema.empty_table(), "damaged", str(error)
    return pa.table(columns, schema=schema), "loaded", None
