"""Correlation between tourist demand and temperature in the country of residence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month

from landfall.functions.arrivals import arrival_date, arrives_in
from landfall.functions.values import safe_corr
from landfall.schemas import TOURIST, TRAVEL_YEAR


def correlate_climate_and_demand(
    arrivals: DataFrame, home_temperatures: DataFrame, year: int = TRAVEL_YEAR
) -> DataFrame:
    """Correlate each residence country's temperature with its share of monthly tourist arrivals.

    Using shares removes seasonality common to all countries. A negative `correlation` indicates
    a market that peaks in its own winter. `months` counts the months with both a temperature and
    tourists from any country; `tourist_rows` counts the country's arrivals in those months.
    """
    monthly_counts = (
        arrivals.where(arrives_in(year) & (col("i94visa") == TOURIST))
        .groupBy("i94res", month(arrival_date()).alias("month_no"))
        .agg(count("*").alias("rows"))
    )
    tourist_count = coalesce("rows", lit(0))
    return (
        monthly_counts.join(home_temperatures, ["i94res", "month_no"], "full")
        .withColumn(
            "share", tourist_count / F.sum("rows").over(Window.partitionBy("month_no"))
        )
        .dropna(subset=["share", "home_temperature"])
        .groupBy("i94res", "residence")
        .agg(
            count("*").alias("months"),
            F.sum(tourist_count).alias("tourist_rows"),
            safe_corr(col("home_temperature"), col("share")).alias("correlation"),
        )
        .where(col("tourist_rows") > 0)
    )
