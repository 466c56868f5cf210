"""Queries that fit and apply the models using the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.models import segments
from landfall.models.climate_types import cluster_climate_types
from landfall.models.forecast import forecast_ports
from landfall.models.stay_length import fit_stay_length, score_stay_length
from landfall.models.stay_state import fit_stay_state, score_stay_state
from landfall.schemas import TRAVEL_YEAR
from landfall.sources.tables import read_table, read_tables
from landfall.storage.workspace import materialize, new_temp_location

# The predictive models are trained on the first three quarters and score later arrivals.
LAST_QUARTER = date(TRAVEL_YEAR, 10, 1)


def predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict the length of stay for records from October onward."""
    arrivals = read_table(spark, data_dir, "arrivals")
    model_location = new_temp_location(spark, "stay-length-model")
    fit_stay_length(arrivals, LAST_QUARTER, model_location)
    return score_stay_length(arrivals, LAST_QUARTER, model_location)


def predict_stay_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state of stay where it is unknown, and for all records from October onward."""
    tables = read_tables(spark, data_dir, "arrivals", "demographics")
    model_location = new_temp_location(spark, "stay-state-model")
    fit_stay_state(*tables, LAST_QUARTER, model_location)
    return score_stay_state(*tables, LAST_QUARTER, model_location)


def forecast_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily arrivals per port for the four weeks after October."""
    training_range = date(TRAVEL_YEAR, 1, 1), date(TRAVEL_YEAR, 10, 31)
    return forecast_ports(read_table(spark, data_dir, "arrivals"), *training_range)


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into six climate types."""
    return cluster_climate_types(read_table(spark, data_dir, "temperatures"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and typical traits of each of the eight visitor segments."""
    return segments.summarize_segments(visitor_segment_members(spark, data_dir))


def visitor_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's visitor segment and the traits used to assign it."""
    tables = read_tables(spark, data_dir, *segments.TRAIT_TABLES)
    traits = materialize(segments.build_visitor_traits(*tables), "traits")
    model_location = new_temp_location(spark, "segments-model")
    segments.fit_segments(traits, model_location)
    return segments.segment_members(traits, model_location)
