"""Reports on stay lengths, daily visitor counts and overstays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    lead,
    least,
    lit,
    stack,
    try_divide,
)

from landfall.functions.arrivals import (
    arrival_date,
    departure_date,
    admitted_until_date,
    stay_days,
)
from landfall.functions.dates import get_year_bounds
from landfall.functions.values import all_not_null, sum_where
from landfall.operators.calendars import fill_missing_days
from landfall.operators.histograms import day_histogram, percent_quantile
from landfall.operators.joins import join_lookup
from landfall.reports.travellers import link_travellers
from landfall.schemas import TRAVEL_YEAR
from landfall.storage.workspace import materialize


def stay_summary(arrivals: DataFrame) -> DataFrame:
    """Compute counts and exact mean, median and p90 stay per residence country and visa class."""
    days = col("days")
    record_count = col("records")
    stay_count = sum_where(days.isNotNull(), record_count)
    quantiles = F.percentile(days, [0.5, 0.9], record_count)
    return (
        _count_records(arrivals, "i94res", "i94visa", stay_days().alias("days"))
        .groupBy("i94res", "i94visa")
        .agg(
            F.sum(record_count).alias("records"),
            stay_count.alias("stays"),
            try_divide(F.sum(days.cast("double") * record_count), stay_count).alias(
                "mean_days"
            ),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def stay_quantiles(
    arrivals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute stay counts and stay length quantiles per state, without deduplicating rows."""
    return (
        day_histogram(
            arrivals.where(col("i94addr").isNotNull()), ["i94addr"], stay_days()
        )
        .groupBy("i94addr")
        .agg(
            F.sum("rows").alias("stays"),
            *[
                percent_quantile(percentile).alias(f"p{percentile}_days")
                for percentile in percentiles
            ],
        )
    )


def visitors_present(arrivals: DataFrame, year: int = TRAVEL_YEAR) -> DataFrame:
    """Count arrivals, departures and end-of-day visitors per state and day of `year`.

    Uses a running sum of +1 arrival and -1 departure events instead of exploding each stay into
    daily rows. Visitors without a departure date are counted as present indefinitely.
    """
    year_start, year_end = get_year_bounds(year)
    has_valid_dates = departure_date().isNull() | (departure_date() >= arrival_date())
    valid_arrivals = arrivals.where(
        all_not_null(["i94addr", arrival_date()]) & has_valid_dates
    )
    stays = _count_records(
        valid_arrivals,
        "i94addr",
        arrival_date().alias("since"),
        departure_date().alias("until"),
    )
    event_date = col("day")
    delta = col("change")
    record_count = col("records")
    events = stack(lit(2), "since", record_count, "until", -record_count).alias(
        "day", "change"
    )
    in_year = event_date.between(year_start, year_end)
    clamped_date = least(greatest(event_date, lit(year_start)), lit(year_end))
    daily_counts = (
        stays.select("i94addr", events)
        .where(event_date.isNotNull())
        .groupBy("i94addr", clamped_date.alias("calendar_date"))
        .agg(
            sum_where(in_year & (delta > 0), delta).alias("arrived"),
            sum_where(in_year & (delta < 0), -delta).alias("departed"),
            sum_where(event_date <= year_end, delta).alias("visitors"),
        )
    )
    cumulative_window = Window.partitionBy("i94addr").orderBy("calendar_date")
    gap_filled = fill_missing_days(
        daily_counts, ["i94addr"], "calendar_date", year_start, year_end
    )
    return gap_filled.withColumn("visitors", F.sum("visitors").over(cumulative_window))


def overstay_rates(arrivals: DataFrame, year: int = TRAVEL_YEAR) -> DataFrame:
    """Compute overstay rates and missing departure counts for admissions expiring in `year`."""
    is_late = col("late")
    expiring = arrivals.where(
        col("dtaddto").endswith(f"{year:04d}") & admitted_until_date().isNotNull()
    )
    late_flag = (departure_date() > admitted_until_date()).alias("late")
    return (
        _count_records(expiring, "i94cit", "i94visa", late_flag)
        .groupBy("i94cit", "i94visa")
        .agg(
            F.sum("records").alias("due"),
            sum_where(is_late, "records").alias("left_late"),
            sum_where(is_late.isNull(), "records").alias("no_departure"),
        )
        .withColumn(
            "late_rate", try_divide("left_late", col("due") - col("no_departure"))
        )
    )


def implied_departures(arrivals: DataFrame) -> DataFrame:
    """Return open stays whose traveller arrived again, with the next arrival date as `left_by`.

    Travellers are identified by `link_travellers`. `surely_in_time` is true if the next arrival
    is on or before the admitted-until date.
    """
    dated_arrivals = arrivals.select(
        "arrival_id",
        arrival_date().alias("arrival_date"),
        departure_date().isNull().alias("is_open"),
        admitted_until_date().alias("last_allowed_day"),
    ).where(col("arrival_date").isNotNull())
    repeat_travellers = (
        link_travellers(arrivals).where(col("records") > 1).drop("records")
    )
    visits = materialize(
        join_lookup(dated_arrivals, repeat_travellers, ["arrival_id"]), "visits"
    )
    visit_keys = ["traveller_id", "arrival_date"]
    # Aggregate first so the window processes one row per traveller and day, even for skewed keys.
    traveller_window = Window.partitionBy("traveller_id").orderBy("arrival_date")
    next_arrivals = (
        visits.groupBy(*visit_keys)
        .agg(bool_or("is_open").alias("has_open_stay"))
        .withColumn("left_by", lead("arrival_date").over(traveller_window))
        .where(col("has_open_stay") & col("left_by").isNotNull())
    )
    left_on_time = (col("left_by") <= col("last_allowed_day")).eqNullSafe(True)
    return (
        join_lookup(visits.where("is_open"), next_arrivals, visit_keys)
        .select(
            "arrival_id",
            "arrival_date",
            "left_by",
            left_on_time.alias("surely_in_time"),
        )
        .distinct()
    )


def _count_records(arrivals: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct arrival_ids per group. Duplicates are identical, so they never span groups."""
    return arrivals.groupBy(*keys).agg(count_distinct("arrival_id").alias("records"))
