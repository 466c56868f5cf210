"""Lineage statistics for each monthly delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    month,
    pmod,
    regexp_replace,
    shiftright,
)

from landfall.functions.arrivals import arrival_date
from landfall.schemas import TRAVEL_YEAR
from landfall.sources.arrival_files import SOURCE_FILE_COLUMN, ArrivalFiles

_EXTENSIONS_PATTERN = r"(\.[A-Za-z][A-Za-z0-9]*)+\z"


def summarize_deliveries(
    arrival_files: ArrivalFiles, year: int = TRAVEL_YEAR
) -> DataFrame:
    """Return each delivery's arrival date range and total, distinct and out-of-month counts.

    Distinct arrival IDs are counted exactly, using one bitmap per block of 64 IDs. A delivery's IDs
    are nearly consecutive, so this shuffles far fewer rows than a distinct count.
    """
    arrivals_df = arrival_files.read(
        ["arrival_id", "file_month", "arrdate", SOURCE_FILE_COLUMN]
    )
    date_col = col("arrival_date")
    id_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("arrival_id", 64).cast("int")
    )
    is_other_month = (F.year(date_col) != year) | (month(date_col) != col("file_month"))

    def build_aggregations() -> list[Column]:
        return [
            F.sum("row_count").alias("row_count"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("other_month_rows").alias("other_month_rows"),
        ]

    block_stats_df = (
        arrivals_df.withColumn("arrival_date", arrival_date())
        .groupBy(SOURCE_FILE_COLUMN, shiftright("arrival_id", 6).alias("block"))
        .agg(
            bit_or(id_mask).alias("ids"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_arrival"),
            F.max(date_col).alias("last_arrival"),
            count_if(is_other_month).alias("other_month_rows"),
        )
    )
    source_name = regexp_replace(
        arrival_files.delivery_name(SOURCE_FILE_COLUMN), _EXTENSIONS_PATTERN, ""
    )
    return (
        block_stats_df.groupBy(source_name.alias("source_name"), "block")
        .agg(bit_or("ids").alias("ids"), *build_aggregations())
        .groupBy("source_name")
        .agg(F.sum(bit_count("ids")).alias("record_count"), *build_aggregations())
        .select(
            "source_name",
            "row_count",
            "record_count",
            "first_arrival",
            "last_arrival",
            "other_month_rows",
        )
    )
