"""Alternatives to joining temperatures on the port's city name for a single fixed year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    min_by,
    month,
    struct,
    upper,
)

from landfall.climate.positions import (
    STATION_KEY,
    has_valid_airport_coordinates,
    find_nearest_stations,
)
from landfall.enrichment.labels import get_label_lookup, deduplicate_labels
from landfall.enrichment.lookups import (
    STATE_METRICS,
    is_in_year,
    get_port_cities,
    compute_state_code_metrics,
)
from landfall.functions.arrivals import arrival_date
from landfall.functions.values import all_not_null, is_finite
from landfall.operators.joins import Lookup, join_lookup, measure
from landfall.schemas import CLIMATE_YEAR
from landfall.storage.workspace import checkpoint


def build_residence_lookup(code_labels: DataFrame) -> Lookup:
    """Build the lookup from i94res code to country of `residence`."""
    return measure(
        get_label_lookup(deduplicate_labels(code_labels), "residence", numeric=True)
    )


def compute_home_temperatures(
    residences: Lookup, temperatures: DataFrame, year: int = CLIMATE_YEAR
) -> DataFrame:
    """Compute each country's mean temperature in `year` per (i94res, residence, month_no)."""
    # Pre-aggregate so that upper() runs on the distinct spellings rather than on every reading.
    monthly_totals = (
        _filter_finite_readings(temperatures, year)
        .groupBy("country", "month_no")
        .agg(F.sum("average_temperature").alias("total"), count("*").alias("readings"))
        .withColumn("country", upper("country"))
    )
    countries = residences.rows.withColumn("country", upper("residence"))
    return (
        monthly_totals.join(countries, "country")
        .groupBy("i94res", "residence", "month_no")
        .agg((F.sum("total") / F.sum("readings")).alias("home_temperature"))
    )


def with_home_temperature(
    arrivals: DataFrame,
    code_labels: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
) -> DataFrame:
    """Add arrival_date, the country of `residence`, and its mean temperature in that month."""
    residences = build_residence_lookup(code_labels)
    home_temperatures = compute_home_temperatures(residences, temperatures, year).drop(
        "residence"
    )
    with_residence = join_lookup(
        _with_arrival_date_and_month(arrivals), residences, ["i94res"], "left"
    )
    return join_lookup(
        with_residence, home_temperatures, ["i94res", "month_no"], "left"
    ).drop("month_no")


def enrich_without_fanout(
    arrivals: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
) -> DataFrame:
    """Return exactly one enriched row per arrival, so that the joins preserve row counts.

    Each port uses the temperature of the station nearest to its airport, and each state code uses
    the averages over all its rows. Unmatched lookup columns are null.
    """
    port_airports = (
        airports.where(col("iata_code").isNotNull() & has_valid_airport_coordinates())
        .groupBy(col("iata_code").alias("i94port"))
        .agg(
            F.min("ident").alias("ident"),
            min_by("coordinates", "ident").alias("coordinates"),
        )
    )
    nearest = find_nearest_stations(port_airports, temperatures)
    stations = measure(
        nearest.where(col("distance_km").isNotNull()).drop("distance_km")
    )
    port_temperatures = (
        join_lookup(_filter_finite_readings(temperatures, year), stations, STATION_KEY)
        .groupBy("i94port", "month_no")
        .agg(avg("average_temperature").alias("port_temperature"))
    )
    states = compute_state_code_metrics(demographics).withColumnRenamed(
        "state_code", "i94addr"
    )

    enriched = _with_arrival_date_and_month(
        arrivals.select("arrival_id", "arrdate", "i94port", "i94addr")
    )
    enriched = join_lookup(enriched, stations, ["i94port"], "left")
    enriched = join_lookup(enriched, port_temperatures, ["i94port", "month_no"], "left")
    return join_lookup(enriched, states, ["i94addr"], "left").select(
        "arrival_id",
        "arrival_date",
        "ident",
        col("city").alias("station_city"),
        col("country").alias("station_country"),
        "port_temperature",
        *STATE_METRICS,
    )


def get_latest_known_temperatures(
    arrivals: DataFrame, airports: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Return the latest reading for the same calendar month per port, arrival date and city.

    This is an as-of join on the arrival date. For each city, only the last reading before its
    first arrival date and later ones up to its last arrival date can match, so map-side aggregation
    discards the rest of its history. Ties on reading date resolve to the lowest temperature.
    """
    daily_counts = checkpoint(
        arrivals.groupBy("i94port", arrival_date().alias("arrival_date"))
        .agg(count("*").alias("arrival_rows"))
        .where(all_not_null(["i94port", "arrival_date"]))
        .withColumn("month_no", month("arrival_date"))
    )
    cities = get_port_cities(airports).withColumnRenamed("iata_code", "i94port")
    arrival_date_ranges = daily_counts.groupBy("i94port", "month_no").agg(
        F.min("arrival_date").alias("first_day"),
        F.max("arrival_date").alias("last_day"),
    )
    readings = temperatures.where(
        is_finite("average_temperature") & col("country").isNotNull()
    )
    series_keys = ["i94port", "month_no", "city", "country"]
    latest = F.max(struct("dt", (-col("average_temperature")).alias("negated")))
    validity_intervals = (
        join_lookup(
            readings.withColumn("month_no", month("dt")),
            arrival_date_ranges.join(cities, "i94port"),
            ["city", "month_no"],
        )
        .where(col("dt") <= col("last_day"))
        .groupBy(*series_keys, greatest("dt", "first_day").alias("since"))
        .agg(
            latest["dt"].alias("reading_date"),
            (-latest["negated"]).alias("temperature"),
        )
        .withColumn(
            "until",
            lead("since").over(Window.partitionBy(*series_keys).orderBy("since")),
        )
    )
    as_of_date = col("arrival_date")
    matched_readings = (
        join_lookup(
            validity_intervals,
            daily_counts.drop("arrival_rows"),
            ["i94port", "month_no"],
        )
        .where(
            (as_of_date >= col("since"))
            & (col("until").isNull() | (as_of_date < col("until")))
        )
        .drop("month_no")
    )
    return daily_counts.join(
        matched_readings, ["i94port", "arrival_date"], "left"
    ).select(
        "i94port",
        "arrival_date",
        "city",
        "country",
        "arrival_rows",
        "reading_date",
        "temperature",
    )


def _with_arrival_date_and_month(arrivals: DataFrame) -> DataFrame:
    with_date = arrivals.withColumn("arrival_date", arrival_date())
    return with_date.withColumn("month_no", month("arrival_date"))


def _filter_finite_readings(temperatures: DataFrame, year: int) -> DataFrame:
    readings = temperatures.where(is_in_year(year) & is_finite("average_temperature"))
    return readings.withColumn("month_no", month("dt"))
