"""Traffic reports for each port of entry, by day and by airline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    sqrt,
    struct,
    unix_date,
)

from landfall.functions.arrivals import arrival_date
from landfall.functions.dates import day_number_between, get_year_bounds
from landfall.functions.values import all_not_null, null_if_empty
from landfall.operators.calendars import fill_missing_days
from landfall.schemas import TRAVEL_YEAR


def daily_counts(arrivals: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count arrivals per i94port and arrival_date in a date range, omitting days with none."""
    return (
        arrivals.where(
            col("i94port").isNotNull()
            & day_number_between("arrdate", start_date, end_date)
        )
        .groupBy("i94port", arrival_date().alias("arrival_date"))
        .agg(count("*").alias("arrival_rows"))
    )


def daily_trend(arrivals: DataFrame, year: int = TRAVEL_YEAR) -> DataFrame:
    """Return a year of gap-filled daily arrival counts per port.

    Includes the 7-day moving average, week-over-week change and year-to-date total.
    """
    period = get_year_bounds(year)
    port_window = Window.partitionBy("i94port").orderBy("arrival_date")
    arrival_count = col("arrival_rows")
    return fill_missing_days(
        daily_counts(arrivals, *period), ["i94port"], "arrival_date", *period
    ).select(
        "*",
        avg(arrival_count).over(port_window.rowsBetween(-6, 0)).alias("mean_7_days"),
        (arrival_count - lag(arrival_count, 7).over(port_window)).alias("week_change"),
        F.sum(arrival_count).over(port_window).alias("year_to_date"),
    )


def detect_daily_spikes(
    arrivals: DataFrame,
    year: int = TRAVEL_YEAR,
    baseline_days: int = 28,
    z_threshold: int = 4,
) -> DataFrame:
    """Find days whose z-score against the port's preceding `baseline_days` exceeds `z_threshold`.

    The standard deviation is floored at 1 to avoid false positives at low-traffic ports. The
    inequality is squared and scaled to integer arithmetic, so it is exact at the threshold.
    """
    start_date, end_date = get_year_bounds(year)
    baseline_window = Window.partitionBy("i94port").orderBy(unix_date("arrival_date"))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    arrival_count = col("arrival_rows").cast("decimal(15,0)")
    total = col("total")
    sum_of_squares = col("squares")
    scaled_excess = baseline_days * arrival_count - total
    scaled_variance = baseline_days * sum_of_squares - total * total
    squared_threshold = z_threshold**2 * greatest(
        scaled_variance, lit(baseline_days**2)
    )
    return (
        daily_counts(arrivals, start_date, end_date)
        .withColumns(
            {
                "total": coalesce(F.sum(arrival_count).over(baseline_window), lit(0)),
                "squares": coalesce(
                    F.sum(arrival_count * arrival_count).over(baseline_window), lit(0)
                ),
            }
        )
        .where(col("arrival_date") >= start_date + timedelta(baseline_days))
        .where(
            (scaled_excess > 0) & (scaled_excess * scaled_excess > squared_threshold)
        )
        .select(
            "i94port",
            "arrival_date",
            "arrival_rows",
            (total.cast("double") / baseline_days).alias("base_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("base_deviation"),
        )
    )


def airline_concentration(arrivals: DataFrame) -> DataFrame:
    """Return each port's leading airline and airline market concentration.

    `concentration` is the Herfindahl index, the sum of the squared shares: 1 for a single airline
    and 1/n for n equal shares. Ties for the leading airline go to the lowest airline code.
    """
    arrival_count = col("rows")
    total = F.sum("rows")
    return (
        arrivals.where(all_not_null(["i94port", null_if_empty("airline")]))
        .groupBy("i94port", "airline")
        .agg(count("*").alias("rows"))
        .groupBy("i94port")
        .agg(
            total.alias("arrival_rows"),
            count("*").alias("airlines"),
            F.min(struct(-arrival_count, "airline"))["airline"].alias(
                "leading_airline"
            ),
            (F.max(arrival_count) / total).alias("leading_share"),
            (F.sum(arrival_count**2) / total**2).alias("concentration"),
        )
    )
