"""Clustering of stations into climate types by their monthly temperature profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from landfall.climate.positions import STATION_KEY
from landfall.climate.series import (
    build_monthly_array,
    mean_of_months,
    aggregate_station_years,
)
from landfall.operators.clustering import fit_centres, nearest_centre
from landfall.storage.workspace import checkpoint


def build_station_profiles(temperatures: DataFrame) -> DataFrame:
    """Return the twelve monthly means as `profile` for stations with data for every month."""
    return (
        aggregate_station_years(temperatures)
        .groupBy(*STATION_KEY)
        .agg(build_monthly_array(lambda i: avg(col("months")[i])).alias("profile"))
        .withColumn("yearly_mean", mean_of_months("profile"))
        .where(col("yearly_mean").isNotNull())
    )


def cluster_climate_types(temperatures: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Assign each station a climate_type by k-means on its unscaled profile; 0 is the coldest."""
    profiles = checkpoint(build_station_profiles(temperatures))
    cluster = nearest_centre(
        "profile", fit_centres(profiles, STATION_KEY, "profile", num_clusters)
    )
    return profiles.select(*STATION_KEY, "yearly_mean", cluster.alias("climate_type"))
