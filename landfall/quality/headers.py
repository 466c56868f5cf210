"""Validate the headers of the lookup files.

Fields are read by position, so swapped columns would silently produce incorrect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    min_by,
    sequence,
    size,
    transform,
    when,
)

from landfall.functions.delimited import field_text, split_fields
from landfall.quality.gates import QualityError
from landfall.sources.lookup_files import LAYOUTS, CsvLayout, LookupFiles, read_lines


def get_first_header(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one row with the first header's `headings`, empty if the file has no header."""
    first_line = min_by("line_text", "line_no").alias("header")
    headings = transform(split_fields(col("header"), layout.separator), field_text)
    header = lines.where(layout.is_header(col("line_text"))).agg(first_line)
    return header.select(coalesce(headings, array()).alias("headings"))


def header_report(headers: DataFrame, layout: CsvLayout) -> DataFrame:
    """Compare each row's `headings` with the expected column names by position.

    Each position's status is ok, surplus, moved (the expected name appears elsewhere) or missing.
    `passed` is true if all of a header's positions are ok. Other columns of `headers` come first.
    """
    expected = lit(layout.headings)
    actual = col("headings")
    expected_name = get(expected, "at")
    actual_name = get(actual, "at")
    status = (
        when(expected_name.isNull(), "surplus")
        .when(expected_name == actual_name, "ok")
        .when(array_contains(actual, expected_name), "moved")
        .otherwise("missing")
    )
    positions = sequence(lit(0), greatest(size(expected), size(actual)) - 1)
    return headers.withColumn("at", explode(positions)).select(
        *headers.drop("headings").columns,
        (col("at") + 1).alias("field_no"),
        expected_name.alias("expected_heading"),
        actual_name.alias("found_heading"),
        status.alias("status"),
        actual.eqNullSafe(expected).alias("passed"),
    )


def require_headers(
    spark: SparkSession, lookup_files: LookupFiles, crlf: bool = False
) -> None:
    """Raise QualityError for the first file with reordered, missing or extra header columns."""
    for lookup_name, location in lookup_files._asdict().items():
        header = get_first_header(
            read_lines(spark, location, crlf), LAYOUTS[lookup_name]
        )
        mismatches = [
            f"{row.expected_heading or row.found_heading!r} is {row.status}"
            for row in header_report(header, LAYOUTS[lookup_name])
            .where("status <> 'ok'")
            .collect()
        ]
        if mismatches:
            message = f"In the header of {location}, {', '.join(mismatches)}"
            raise QualityError(message, location, len(mismatches))
