"""Reports comparing state demographics with arrival counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from landfall.enrichment.lookups import STATE_METRICS
from landfall.functions.values import all_not_null, safe_corr, finite_or_null
from landfall.schemas import VISA_CLASSES


def weighted_demographics(demographics: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute population-weighted state metrics, counting each city once.

    The analytic table's unweighted averages instead count a city once per population group.
    """
    population = col("total_population")
    cities = (
        demographics.where(all_not_null(["state_code", "city"]))
        .groupBy("state_code", "city")
        .agg(
            *[
                F.max(finite_or_null(metric)).alias(metric)
                for metric in STATE_METRICS.values()
            ]
        )
        .where(population > 0)
    )

    def per_capita(amount: Column) -> Column:
        return F.sum(amount) / F.sum(when(amount.isNotNull(), population))

    states = cities.groupBy("state_code").agg(
        count("*").alias("cities"),
        F.sum(population).alias("population"),
        per_capita(col("median_age") * population).alias("median_age"),
        per_capita(col("average_household_size") * population).alias("household_size"),
        per_capita(col("foreign_born")).alias("foreign_born_share"),
    )
    arrival_counts = arrivals.groupBy(col("i94addr").alias("state_code")).agg(
        count_distinct("arrival_id").alias("records")
    )
    arrivals_per_1000 = 1000 * coalesce("records", lit(0)) / col("population")
    return states.join(arrival_counts, "state_code", "left").select(
        *states.columns, arrivals_per_1000.alias("arrivals_per_1000")
    )


def demand_correlations(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute each metric's Pearson correlation with arrivals across states, per visa class.

    The correlation is null with fewer than two states, or if either variable is constant.
    """
    metrics = list(STATE_METRICS.values())
    visas = list(VISA_CLASSES.values())
    arrival_counts = arrivals.groupBy(col("i94addr").alias("state_code")).agg(
        map_from_arrays(
            lit(visas), array(*[count_if(col("i94visa") == visa) for visa in visas])
        ).alias("arrivals")
    )
    observations = (
        demographics.where(col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(*[avg(finite_or_null(metric)).alias(metric) for metric in metrics])
        .join(arrival_counts, "state_code", "left")
        .unpivot("arrivals", metrics, "figure", "x")
    )
    # Add a placeholder row per metric so that metrics without observations appear in the result.
    placeholders = arrivals.sparkSession.range(1).select(
        explode(lit(metrics)).alias("figure")
    )

    x = col("x")
    y = when(x.isNotNull(), coalesce(col("arrivals")[col("visa_code")], lit(0)))
    return (
        observations.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("visa_code", explode(lit(visas)))
        .groupBy("visa_code", "figure")
        .agg(count(x).alias("states"), safe_corr(x, y).alias("correlation"))
    )
