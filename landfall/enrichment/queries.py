"""Run the enrichment steps and their variants on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.enrichment import day_numbers, labels, lookups, temperatures
from landfall.sources.tables import read_table, read_tables


def convert_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's arrival and departure dates, with a flag for invalid day numbers."""
    return day_numbers.convert_day_numbers(read_table(spark, data_dir, "arrivals"))


def state_average_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every numeric demographics column by state name and code."""
    return lookups.compute_state_averages(read_table(spark, data_dir, "demographics"))


def port_month_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from airport code and calendar month to city, country and temperature."""
    return lookups.build_port_month_climate(
        *read_tables(spark, data_dir, "airports", "temperatures")
    )


def decode_arrival_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each arrival's codes with human-readable labels."""
    return labels.decode_arrival_codes(
        *read_tables(spark, data_dir, "arrivals", "code_labels")
    )


def residence_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each arrival with its residence country's temperature in the month of arrival."""
    tables = read_tables(spark, data_dir, "arrivals", "code_labels", "temperatures")
    enriched = temperatures.with_home_temperature(*tables)
    return enriched.select(
        "arrival_id", "arrival_date", "residence", "home_temperature"
    )


def enriched_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per arrival, with its nearest station's temperature and state metrics."""
    tables = read_tables(
        spark, data_dir, "arrivals", "airports", "demographics", "temperatures"
    )
    return temperatures.enrich_without_fanout(*tables)


def latest_known_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's latest reading for the same calendar month as of each arrival date."""
    tables = read_tables(spark, data_dir, "arrivals", "airports", "temperatures")
    return temperatures.get_latest_known_temperatures(*tables)
