"""Column-level data profiling. All columns are profiled in a single pass."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnan,
    lit,
    ltrim,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from landfall.functions.values import named


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and blank strings (empty or only spaces) in each column."""
    total, zero = count("*"), lit(0).cast("long")

    def profile_column(field: StructField) -> Column:
        column = named(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        is_string = isinstance(field.dataType, StringType)
        nan_count = count_if(isnan(column)) if is_float else zero
        blank_count = count_if(ltrim(column) == "") if is_string else zero
        return struct(
            lit(field.name), total, total - count(column), nan_count, blank_count
        )

    output_columns = "column_name", "total_rows", "null_rows", "nan_rows", "blank_rows"
    return _aggregate_to_rows(df, map(profile_column, df.schema)).toDF(*output_columns)


def build_data_dictionary(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Return each column's position, type, description, null count, and min and max as strings."""

    def describe_column(position: int, field: StructField) -> Column:
        column = named(field.name)
        return struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(descriptions[field.name]).alias("meaning"),
            count_if(column.isNull()).alias("null_rows"),
            F.min(column).cast("string").alias("lowest"),
            F.max(column).cast("string").alias("highest"),
        )

    return _aggregate_to_rows(
        df, [describe_column(*entry) for entry in enumerate(df.schema, start=1)]
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    return df.agg(array(*agg_structs).alias("lines")).select(inline("lines"))
