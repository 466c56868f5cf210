"""Anomalies, gap filling and trends for each station's monthly temperature series.

Readings are first aggregated map-side into one row per station and year, holding twelve monthly
values. Only these rows are shuffled and sorted, so window functions process one row per year
regardless of how many readings a station has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    lit,
    make_date,
    month,
    posexplode,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from landfall.climate.positions import STATION_KEY
from landfall.functions.dates import month_start
from landfall.functions.values import all_not_null, finite_or_null


def aggregate_station_years(temperatures: DataFrame) -> DataFrame:
    """Return the first and last month present and a `months` array per STATION_KEY and `year`.

    Each of the twelve elements is the mean of that month's finite readings, or null if it has none.
    """
    readings = temperatures.where(all_not_null([*STATION_KEY, "dt"])).withColumns(
        {"at": month("dt") - 1, "degrees": finite_or_null("average_temperature")}
    )
    monthly_means = build_monthly_array(
        lambda month_idx: avg(when(col("at") == month_idx, col("degrees")))
    )
    return readings.groupBy(*STATION_KEY, F.year("dt").alias("year")).agg(
        month_start(F.min("dt")).alias("first_month"),
        month_start(F.max("dt")).alias("last_month"),
        monthly_means.alias("months"),
    )


def build_monthly_array(value_fn: Callable[[int], Column]) -> Column:
    """Build an array from `value_fn(0)` for January through `value_fn(11)` for December."""
    return array(*map(value_fn, range(12)))


def mean_of_months(months_col: str) -> Column:
    """Return the mean of an array of twelve monthly values, or null if any is null."""
    return aggregate(months_col, lit(0.0), lambda total, value: total + value) / 12


def compute_anomalies(temperatures: DataFrame) -> DataFrame:
    """Compute each month's deviation from `normal`, the station's mean for that calendar month."""
    station_window = Window.partitionBy(*STATION_KEY)

    def build_month_stats(month_idx: int) -> Column:
        value = col("months")[month_idx]
        return struct(
            value.alias("temperature"),
            avg(value).over(station_window).alias("normal"),
            count(value).over(station_window).cast("int").alias("year_count"),
        )

    return (
        _explode_months(
            aggregate_station_years(temperatures).withColumn(
                "months", build_monthly_array(build_month_stats)
            )
        )
        .select(*STATION_KEY, "month_start", "month.*")
        .where(col("temperature").isNotNull())
        .withColumn("anomaly", col("temperature") - col("normal"))
    )


def fill_gaps(temperatures: DataFrame) -> DataFrame:
    """Return every month in each station's date range, with a temperature and its `basis`.

    Missing values are linearly interpolated from the same calendar month in the nearest
    measured years, or forward- or backward-filled if only one side has a measurement.
    """
    asc_window = Window.partitionBy(*STATION_KEY).orderBy("year")
    desc_window = Window.partitionBy(*STATION_KEY).orderBy(desc("year"))
    year = col("year")
    all_years_df = (
        aggregate_station_years(temperatures)
        .withColumn(
            "absent_years", coalesce(lead(year).over(asc_window) - year - 1, lit(0))
        )
        .withColumn("step", explode(sequence(lit(0), "absent_years")))
        .withColumns(
            {
                "year": year + col("step"),
                "months": when(col("step") == 0, col("months")),
            }
        )
    )
    with_neighbours_df = all_years_df.withColumns(
        {
            "first_month": F.min("first_month").over(asc_window),
            "last_month": F.max("last_month").over(desc_window),
            "months": build_monthly_array(
                lambda month_idx: _find_nearest_measurements(
                    month_idx, asc_window, desc_window
                )
            ),
        }
    )

    earlier = col("month.earlier")
    later = col("month.later")
    should_interpolate = earlier["year"] < later["year"]
    weight = try_divide(year - earlier["year"], later["year"] - earlier["year"])
    interpolated_value = earlier["value"] + (later["value"] - earlier["value"]) * weight
    fallback_value = coalesce(earlier["value"], later["value"])
    basis = (
        when(earlier["year"] == year, "measured")
        .when(should_interpolate, "interpolated")
        .when(fallback_value.isNotNull(), "copied")
        .otherwise("missing")
    )
    return (
        _explode_months(with_neighbours_df)
        .where(col("month_start").between(col("first_month"), col("last_month")))
        .select(
            *STATION_KEY,
            "month_start",
            when(should_interpolate, interpolated_value)
            .otherwise(fallback_value)
            .alias("temperature"),
            basis.alias("basis"),
        )
    )


def compute_warming_trends(temperatures: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each station's annual means, using years with all 12 months."""
    return (
        aggregate_station_years(temperatures)
        .withColumn("temperature", mean_of_months("months"))
        .where(col("temperature").isNotNull())
        .groupBy(*STATION_KEY)
        .agg(
            count("*").cast("int").alias("complete_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("temperature").alias("mean_temperature"),
            (10 * regr_slope("temperature", "year")).alias("degrees_per_decade"),
        )
    )


def _find_nearest_measurements(
    month_idx: int, asc_window: WindowSpec, desc_window: WindowSpec
) -> Column:
    """Return a calendar month's nearest `earlier` and `later` values, including the current row."""
    value = col("months")[month_idx]
    measurement = when(value.isNotNull(), struct("year", value.alias("value")))
    nearest = last(measurement, ignorenulls=True)
    return struct(
        nearest.over(asc_window).alias("earlier"),
        nearest.over(desc_window).alias("later"),
    )


def _explode_months(yearly_df: DataFrame) -> DataFrame:
    """Explode the `months` array into one row per `month` and add its `month_start`."""
    monthly_df = yearly_df.select("*", posexplode("months").alias("at", "month"))
    return monthly_df.withColumn(
        "month_start", make_date("year", col("at") + 1, lit(1))
    )
