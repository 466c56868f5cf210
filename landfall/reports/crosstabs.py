"""Cross tabulations of the analytic table.

These are computed from pre-aggregated arrival and lookup counts, which avoids building the table
and keeps the cost independent of join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_position, col, grouping_id

from landfall.enrichment.analytic import count_analytic_rows
from landfall.enrichment.lookups import Lookups
from landfall.functions.arrivals import arrival_date, arrives_in, season
from landfall.functions.values import sum_where
from landfall.schemas import HOME_COUNTRY, TRAVEL_YEAR


def country_season_visa_cube(
    arrivals: DataFrame,
    lookups: Lookups,
    year: int = TRAVEL_YEAR,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count a year's foreign analytic rows by country, season and visa class, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of rolled-up columns (country 4, season 2, visa 1).
    It distinguishes a subtotal from a null visa code.
    """
    arrival_dimensions = {"season": season(arrival_date()), "visa_code": col("i94visa")}
    arrivals_in_year = arrivals.where(arrives_in(year))
    return (
        count_analytic_rows(
            arrivals_in_year, lookups, arrival_dimensions, ["origin_country"]
        )
        .where(col("origin_country") != home_country)
        .cube("origin_country", *arrival_dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("analytic_rows").alias("arrival_rows"),
        )
        .select("rolled_up", "origin_country", *arrival_dimensions, "arrival_rows")
    )


def state_month_pivot(
    arrivals: DataFrame, lookups: Lookups, year: int = TRAVEL_YEAR
) -> DataFrame:
    """Pivot a year's analytic row counts per state into m01 to m12, with total and peak month."""
    arrival_dimensions = {
        "stay_state": col("i94addr"),
        "month_no": F.month(arrival_date()),
    }
    month_columns = {f"m{month:02d}": month for month in range(1, 13)}
    monthly_counts = array(*month_columns)
    return (
        count_analytic_rows(
            arrivals.where(arrives_in(year)), lookups, arrival_dimensions
        )
        .groupBy("stay_state")
        .agg(
            *[
                sum_where(col("month_no") == month, "analytic_rows").alias(name)
                for name, month in month_columns.items()
            ],
            F.sum("analytic_rows").alias("year_total"),
        )
        .withColumn(
            "peak_month",
            array_position(monthly_counts, array_max(monthly_counts)).cast("int"),
        )
    )
