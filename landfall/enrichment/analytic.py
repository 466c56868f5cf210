"""Build the analytic table by enriching arrivals with climate and state lookups.

Each arrival produces one row per combination of climate match and state match:

* Arrivals without a state of stay, a valid arrival date or a climate match are dropped.
* States missing from the demographics get null averages.
* A city name with multiple readings, or a state code with multiple names, causes join fan-out.

The origin_ columns describe the city of the port of entry, not where the visitor comes from.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, month

from landfall.enrichment.lookups import Lookups
from landfall.functions.arrivals import arrival_date, departure_date
from landfall.functions.values import all_not_null
from landfall.operators.joins import Lookup, join_lookup

COLUMN_DESCRIPTIONS = {
    "arrival_date": "Day of arrival",
    "departure_date": "Day of departure, if one is recorded",
    "arrival_month": "Month of arrival as it was keyed, which may be at odds with the date",
    "origin_airport_code": "Code of the port of entry",
    "visa_code": "1 for business, 2 for tourism, 3 for study",
    "stay_state": "Code of the state of stay",
    "origin_city": "City that the port of entry serves",
    "origin_country": "Country that has a city of that name",
    "avg_population": "Mean population of the cities of the state of stay",
    "avg_foreign_born": "Mean foreign-born population of those cities",
    "avg_household_size": "Mean of their average household sizes",
    "avg_median_age": "Mean of their median ages",
    "origin_avg_temperature": "Degrees Celsius in origin_city, in that month of the climate year",
}

ANALYTIC_COLUMNS = tuple(COLUMN_DESCRIPTIONS)

# These columns must be non-null in every published row.
REQUIRED_COLUMNS = ("arrival_date", "origin_airport_code", "stay_state")

CLIMATE_KEY = ("origin_airport_code", "month_no")
STATE_KEY = ("stay_state",)


def enrich_arrivals(
    arrivals: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Build analytic rows from batch or streaming arrivals, with the `keep` columns first."""
    facts = arrivals.where(all_not_null(["i94addr", "i94port", "arrdate"])).select(
        *keep,
        arrival_date().alias("arrival_date"),
        departure_date().alias("departure_date"),
        col("i94mon").alias("arrival_month"),
        col("i94port").alias("origin_airport_code"),
        col("i94visa").alias("visa_code"),
        col("i94addr").alias("stay_state"),
    )
    facts = facts.withColumn("month_no", month("arrival_date"))
    with_climate = join_lookup(facts, lookups.climate, CLIMATE_KEY)
    with_states = join_lookup(with_climate, lookups.states, STATE_KEY, "left")
    return with_states.select(*keep, *ANALYTIC_COLUMNS)


def count_by_lookup_keys(
    arrivals: DataFrame, group_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count arrivals as `arrival_rows`, grouped by the lookup join keys and `group_exprs`.

    Arrivals with the same join keys match the same lookup rows, so analytic row counts can be
    derived from these aggregates without materializing the enriched rows.
    """
    keys = {
        "origin_airport_code": col("i94port"),
        "month_no": month(arrival_date()),
        "stay_state": col("i94addr"),
        **(group_exprs or {}),
    }
    group_cols = [key.alias(name) for name, key in keys.items()]
    return arrivals.groupBy(*group_cols).agg(count("*").alias("arrival_rows"))


def with_state_match_count(
    counts: DataFrame, lookups: Lookups, output_col: str
) -> DataFrame:
    """Add the state join's row count per arrival as `output_col` (0 if the state is null)."""
    joined = join_lookup(
        counts, _matches(lookups.states, STATE_KEY, output_col), STATE_KEY, "left"
    )
    has_state = col("stay_state").isNotNull().cast("long")
    return joined.withColumn(output_col, coalesce(output_col, has_state))


def with_climate_match_count(
    counts: DataFrame, lookups: Lookups, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the climate match count as `output_col`, with one row per `group_cols` combination."""
    match_counts = _matches(lookups.climate, [*CLIMATE_KEY, *group_cols], output_col)
    return join_lookup(counts, match_counts, CLIMATE_KEY, "left").fillna(
        {output_col: 0}
    )


def count_analytic_rows(
    arrivals: DataFrame,
    lookups: Lookups,
    arrival_exprs: Mapping[str, Column],
    climate_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `analytic_rows` per group, equivalent to counting the output of `enrich_arrivals`.

    Group by `arrival_exprs` (expressions on the arrivals) and `climate_cols` (origin_ columns).
    """
    weighted_counts = (
        with_state_match_count(
            count_by_lookup_keys(arrivals, arrival_exprs), lookups, "states"
        )
        .groupBy(*dict.fromkeys([*CLIMATE_KEY, *arrival_exprs]))
        .agg(F.sum(col("arrival_rows") * col("states")).alias("state_rows"))
    )
    return (
        with_climate_match_count(weighted_counts, lookups, "readings", climate_cols)
        .groupBy(*arrival_exprs, *climate_cols)
        .agg(F.sum(col("state_rows") * col("readings")).alias("analytic_rows"))
        .where(col("analytic_rows") > 0)
    )


def _matches(lookup: Lookup, keys: Sequence[str], output_col: str) -> Lookup:
    return lookup.derived(lookup.rows.groupBy(*keys).agg(count("*").alias(output_col)))
