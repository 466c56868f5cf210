"""Infer the column types of a CSV file from a full scan of its values.

Loads use declared schemas. This module reports what schema inference would produce instead, which
helps find non-numeric values in numeric columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    posexplode,
    when,
)

from landfall.functions.dates import parse_iso_date
from landfall.functions.delimited import field_text, split_fields
from landfall.functions.values import is_decimal
from landfall.sources.lookup_files import CsvLayout, split_records


def infer_column_types(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type for each column in the first header of (line_no, line_text) rows."""
    line, text = col("line_text"), col("text")
    header_df = (
        lines_df.where(layout.is_header(line))
        .orderBy("line_no")
        .limit(1)
        .select(
            posexplode(split_fields(line, layout.separator)).alias("position", "field")
        )
    )
    integer_value = when(col("numeric") & ~text.contains("."), text.try_cast("bigint"))
    match_counts = {
        "int": F.count(integer_value.try_cast("int")),
        "bigint": F.count(integer_value),
        "double": count_if("numeric"),
        "date": F.count(
            when(octet_length(text) == len("yyyy-MM-dd"), parse_iso_date(text))
        ),
    }
    candidate_types = [
        when(count == F.count(text), name) for name, count in match_counts.items()
    ]
    profile_df = (
        split_records(lines_df, layout)
        .select(posexplode("fields").alias("position", "field"))
        .select("position", field_text(col("field")).alias("text"))
        .withColumn("numeric", is_decimal(text))
        .groupBy("position")
        .agg(
            when(F.count(text) > 0, coalesce(*candidate_types)).alias("inferred_type"),
            F.count(text).alias("filled_values"),
            count_if("numeric").alias("numeric_values"),
        )
    )
    return header_df.join(profile_df, "position", "left").select(
        (col("position") + 1).alias("field_no"),
        field_text(col("field")).alias("field_name"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        coalesce("filled_values", lit(0)).alias("filled_values"),
        coalesce("numeric_values", lit(0)).alias("numeric_values"),
    )
