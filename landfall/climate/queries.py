"""Temperature station reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.climate import positions, series
from landfall.sources.tables import read_table, read_tables


def nearest_station_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's nearest temperature station by coordinates rather than city name."""
    airports, temperatures = read_tables(spark, data_dir, "airports", "temperatures")
    return positions.find_nearest_stations(
        airports.select("ident", "coordinates"), temperatures
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's deviation from the station's mean for that calendar month."""
    return series.compute_anomalies(read_table(spark, data_dir, "temperatures"))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly series with missing values imputed from other years."""
    return series.fill_gaps(read_table(spark, data_dir, "temperatures"))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's long-term trend, to assess older years as a proxy for recent ones."""
    return series.compute_warming_trends(read_table(spark, data_dir, "temperatures"))
