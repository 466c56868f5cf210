"""Row count reconciliation for arrivals that are dropped or fanned out during enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    least,
    lit,
    month,
    when,
)

from landfall.enrichment.analytic import (
    CLIMATE_KEY,
    count_by_lookup_keys,
    with_climate_match_count,
    with_state_match_count,
)
from landfall.enrichment.lookups import Lookups, is_climate_reading
from landfall.functions.arrivals import arrival_date
from landfall.functions.values import sum_where
from landfall.operators.joins import join_lookup
from landfall.schemas import CLIMATE_YEAR


def find_rejected_arrivals(
    arrivals: DataFrame,
    airports: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
) -> DataFrame:
    """Return the full arrival records dropped by enrichment, with the first applicable `reason`."""
    # Build a bitmask of the months in which each city has a valid reading.
    month_bit = when(is_climate_reading(year), _month_bit("dt")).otherwise(0)
    city_coverage = temperatures.groupBy(col("city").alias("municipality")).agg(
        bit_or(month_bit).alias("_months")
    )
    port_coverage = (
        airports.where(col("iata_code").isNotNull())
        .join(city_coverage, "municipality", "left")
        .groupBy(col("iata_code").alias("i94port"))
        .agg(count("municipality").alias("_cities"), bit_or("_months").alias("_months"))
    )
    reason = (
        when(col("i94addr").isNull(), "no_state")
        .when(arrival_date().isNull(), "no_arrival_date")
        .when(col("_cities").isNull(), "unknown_port")
        .when(col("_cities") == 0, "no_city")
        .when(col("_months").isNull(), "unknown_city")
        .when(
            col("_months").bitwiseAND(_month_bit(arrival_date())) == 0, "no_temperature"
        )
    )
    joined = join_lookup(arrivals, port_coverage, ["i94port"], "left")
    return joined.select(*arrivals.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def reconcile_ports(arrivals: DataFrame, lookups: Lookups) -> DataFrame:
    """Count input, dropped, single-match, fanned-out and output rows per port."""
    counts = with_state_match_count(count_by_lookup_keys(arrivals), lookups, "states")
    counts = with_climate_match_count(counts, lookups, "readings")
    arrival_count = col("arrival_rows")
    fan_out = col("states") * col("readings")
    return counts.groupBy(col("origin_airport_code").alias("i94port")).agg(
        F.sum(arrival_count).alias("input_rows"),
        sum_where(fan_out == 0, arrival_count).alias("dropped_rows"),
        sum_where(fan_out == 1, arrival_count).alias("single_rows"),
        sum_where(fan_out > 1, arrival_count).alias("multiplied_rows"),
        F.sum(arrival_count * fan_out).alias("output_rows"),
    )


def compute_edition_impact(
    arrivals: DataFrame, old_lookups: Lookups, new_lookups: Lookups
) -> DataFrame:
    """Count the analytic rows per port that a new lookup version retains, removes and adds.

    State averages are excluded from the comparison. Neither analytic table is built: an arrival's
    rows differ only in their climate match, so the common row count is derived from the readings
    shared by both versions and the smaller of the two state match counts.
    """
    old_readings = old_lookups.climate.rows.withColumn("in_old", lit(True))
    new_readings = new_lookups.climate.rows.withColumn("in_new", lit(True))
    reading_counts = (
        old_readings.join(new_readings, old_lookups.climate.rows.columns, "full")
        .groupBy(*CLIMATE_KEY)
        .agg(
            count("in_old").alias("old_readings"),
            count("in_new").alias("new_readings"),
            count_if(col("in_old") & col("in_new")).alias("common_readings"),
        )
    )
    counts = with_state_match_count(
        count_by_lookup_keys(arrivals), old_lookups, "old_states"
    )
    counts = with_state_match_count(counts, new_lookups, "new_states")
    counts = counts.withColumn("common_states", least("old_states", "new_states"))

    def sum_output_rows(prefix: str) -> Column:
        output_count = (
            col("arrival_rows") * col(f"{prefix}_states") * col(f"{prefix}_readings")
        )
        return F.sum(output_count).alias(f"{prefix}_rows")

    return (
        join_lookup(
            counts.where(col("stay_state").isNotNull()), reading_counts, CLIMATE_KEY
        )
        .groupBy("origin_airport_code")
        .agg(sum_output_rows("old"), sum_output_rows("new"), sum_output_rows("common"))
        .withColumn("lost_rows", col("old_rows") - col("common_rows"))
        .withColumn("gained_rows", col("new_rows") - col("common_rows"))
    )


def _month_bit(date_col: Column | str) -> Column:
    return call_function("shiftleft", lit(1), month(date_col))
