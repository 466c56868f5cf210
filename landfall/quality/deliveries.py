"""Analyze deliveries for duplicates, late filings and month-over-month distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    grouping,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from landfall.functions.arrivals import admission_number, arrival_date, filing_date
from landfall.functions.dates import month_start
from landfall.functions.values import all_not_null, sum_where
from landfall.operators.histograms import day_histogram, percent_quantile
from landfall.operators.joins import join_lookup
from landfall.schemas import CORE_FIELDS
from landfall.storage.workspace import checkpoint

DRIFT_FIELDS = ("i94port", "i94addr", "i94res", "visatype")


def get_latest_record_per_trip(arrivals: DataFrame) -> DataFrame:
    """Deduplicate to the latest filed record per trip, with a count of the rows merged.

    The trip key is admission number, arrival date and port. A record with an incomplete key
    cannot be matched and is treated as a separate trip.
    """
    trip_key = [admission_number(), arrival_date(), col("i94port")]
    fallback_key = when(~all_not_null(trip_key), col("arrival_id"))
    output_columns = ("arrival_id", "admnum", *CORE_FIELDS)
    return (
        arrivals.groupBy(*trip_key, fallback_key)
        .agg(
            F.max(struct(filing_date(), *output_columns)).alias("last"),
            count("*").alias("merged_rows"),
        )
        .select(*[f"last.{name}" for name in output_columns], "merged_rows")
    )


def compute_filing_delays(arrivals: DataFrame) -> DataFrame:
    """Summarize the delay in days between arrival and filing, per port and arrival month."""
    group_keys = ["i94port", "month_start"]
    arrivals_with_month = arrivals.withColumn(
        "month_start", month_start(arrival_date())
    )
    row_count, delay = col("rows"), col("days")
    return (
        day_histogram(
            arrivals_with_month, group_keys, datediff(filing_date(), arrival_date())
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("filed_rows"),
            sum_where(delay > 0, row_count).alias("late_rows"),
            (F.sum(delay.cast("double") * row_count) / F.sum(row_count)).alias(
                "mean_delay"
            ),
            F.max(delay).alias("max_delay"),
            percent_quantile(99).alias("days_to_99"),
        )
    )


def compute_distribution_drift(
    arrivals: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Measure the drift in each field's value distribution between consecutive monthly files.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    field_name = coalesce(*[when(grouping(name) == 0, name) for name in fields])
    value_counts = checkpoint(
        arrivals.groupingSets(
            [["file_month", name] for name in fields], "file_month", *fields
        ).agg(field_name.alias("field_name"), count("*").alias("rows"))
    )
    month_window = Window.partitionBy("field_name").orderBy("file_month")
    monthly_totals = (
        value_counts.groupBy("field_name", "file_month")
        .agg(F.sum("rows").alias("file_rows"))
        .withColumn("before", lag("file_month").over(month_window))
        .withColumn("after", lead("file_month").over(month_window))
    )
    # Each count is used in two comparisons: as the current file (+1) and as the previous (-1).
    as_current = ("file_month", "before", lit(1))
    as_previous = ("after", "file_month", lit(-1))
    comparisons = stack(lit(2), *as_current, *as_previous)
    comparison_keys = ["field_name", "file_month", "previous_file"]
    return (
        join_lookup(value_counts, monthly_totals, ["field_name", "file_month"])
        .select(
            "field_name",
            *fields,
            (col("rows") / col("file_rows")).alias("share"),
            comparisons.alias("file_month", "previous_file", "side"),
        )
        .where(all_not_null(comparison_keys))
        .groupBy(*comparison_keys, *fields)
        .agg(
            F.sum(col("side") * col("share")).alias("change"),
            F.sum("side").alias("side"),
        )
        .groupBy(*comparison_keys)
        .agg(
            (F.sum(F.abs("change")) / 2).alias("distance"),
            count_if(col("side") > 0).alias("new_values"),
            count_if(col("side") < 0).alias("gone_values"),
        )
    )
