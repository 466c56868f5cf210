"""SQL exploration helpers and standard queries for the stored analytic table.

Queries count analytic rows, so an arrival that fans out during enrichment counts multiple times.
Each ranking returns its `top_n` groups, or all groups if None. Ties are broken by grouping key.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import HOME_COUNTRY
from landfall.storage.keyed import read_current_snapshot

VIEW_NAME = "immigration_table"
DEFAULT_TOP_N = 5

_FOREIGN_IN_PERIOD = "origin_country <> :home AND arrival_date BETWEEN :first AND :last"


def open_analytic_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot and register it as the temp view immigration_table."""
    df = read_current_snapshot(spark, location)
    df.createOrReplaceTempView(VIEW_NAME)
    return df


def preview(spark: SparkSession, num_rows: int = DEFAULT_TOP_N) -> DataFrame:
    """Return up to `num_rows` arbitrary rows from the registered view."""
    return spark.table(VIEW_NAME).limit(num_rows)


def countries_with_temperature(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    top_n: int | None = DEFAULT_TOP_N,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Rank foreign countries by arrivals in a date range, one row per country and temperature."""
    group_keys = "origin_country, origin_avg_temperature"
    params = {"home": home_country, "first": start_date, "last": end_date}
    return _rank_by_count(
        spark, "count_country", group_keys, _FOREIGN_IN_PERIOD, params, top_n
    )


def states_with_foreign_born(
    spark: SparkSession, top_n: int | None = DEFAULT_TOP_N
) -> DataFrame:
    """Rank states by arrivals, including each state's average foreign-born population."""
    return _rank_by_count(
        spark, "count_state", "stay_state, avg_foreign_born", "true", {}, top_n
    )


def countries_by_visa(
    spark: SparkSession,
    visa_code: int,
    start_date: date,
    end_date: date,
    top_n: int | None = DEFAULT_TOP_N,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Rank foreign countries by arrivals for one visa class in a date range."""
    condition = f"{_FOREIGN_IN_PERIOD} AND visa_code = :visa"
    params = {
        "home": home_country,
        "first": start_date,
        "last": end_date,
        "visa": visa_code,
    }
    return _rank_by_count(
        spark, "count_country", "origin_country", condition, params, top_n
    )


def _rank_by_count(
    spark: SparkSession,
    count_alias: str,
    group_keys: str,
    condition: str,
    params: dict,
    top_n: int | None,
) -> DataFrame:
    ranked = spark.sql(
        f"SELECT count(*) AS {count_alias}, {group_keys} FROM {VIEW_NAME} WHERE {condition} "
        f"GROUP BY {group_keys} ORDER BY {count_alias} DESC, {group_keys} NULLS LAST",
        args=params,
    )
    return ranked if top_n is None else ranked.limit(top_n)
