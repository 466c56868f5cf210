"""Lookups for the analytic table: metrics per state, and climate per port and month.

Airports and temperatures are pre-joined, so the arrivals are scanned only once and are not
shuffled as long as the lookups are small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnan, month
from pyspark.sql.types import NumericType

from landfall.functions.dates import get_year_bounds
from landfall.functions.values import all_not_null, named
from landfall.operators.joins import Lookup, join_lookup, measure
from landfall.schemas import CLIMATE_YEAR
from landfall.session import run_concurrently
from landfall.sources.lookup_files import (
    AIRPORTS_CSV,
    DEMOGRAPHICS_CSV,
    LINE_TABLES,
    TEMPERATURES_CSV,
    LookupFiles,
    parse_lines,
    read_lines,
)
from landfall.sources.tables import read_tables

# Maps each analytic table column to the demographics column it averages.
STATE_METRICS = {
    "avg_population": "total_population",
    "avg_foreign_born": "foreign_born",
    "avg_household_size": "average_household_size",
    "avg_median_age": "median_age",
}


def average_numeric_columns(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each numeric non-key column per group, as avg_<column>."""
    return df.groupBy(*map(named, group_cols)).agg(
        *[
            avg(named(field.name)).alias(f"avg_{field.name}")
            for field in df.schema
            if isinstance(field.dataType, NumericType) and field.name not in group_cols
        ]
    )


def compute_state_averages(demographics: DataFrame) -> DataFrame:
    """Average city demographics by state, without weighting by population."""
    return average_numeric_columns(demographics, ["state_name", "state_code"])


def compute_state_code_metrics(demographics: DataFrame) -> DataFrame:
    """Compute STATE_METRICS with one row per state_code, even if a code has multiple names."""
    averages = [
        avg(source_col).alias(name) for name, source_col in STATE_METRICS.items()
    ]
    return (
        demographics.where(col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(*averages)
    )


def get_port_cities(airports: DataFrame) -> DataFrame:
    """Return the distinct (iata_code, city) pairs. A code can map to more than one city."""
    pairs = airports.select("iata_code", col("municipality").alias("city"))
    return pairs.where(all_not_null(pairs.columns)).distinct()


def is_in_year(year: int) -> Column:
    """Check whether a temperature reading falls in `year`."""
    return col("dt").between(*get_year_bounds(year))


def is_climate_reading(year: int) -> Column:
    """Check whether a reading is in `year` and has a country and a non-null, non-NaN value."""
    is_complete = all_not_null(["country", "average_temperature"]) & ~isnan(
        "average_temperature"
    )
    return is_in_year(year) & is_complete


def build_port_month_climate(
    airports: DataFrame, temperatures: DataFrame, year: int = CLIMATE_YEAR
) -> DataFrame:
    """Return the distinct readings in `year` for each airport code and calendar month.

    The only join key is the city name, so a port also matches readings from same-named cities in
    other countries.
    """
    readings = temperatures.where(is_climate_reading(year)).select(
        month("dt").alias("month_no"), "city", "country", "average_temperature"
    )
    joined = join_lookup(readings, get_port_cities(airports), ["city"])
    return joined.select("iata_code", *readings.columns).distinct()


@dataclass(frozen=True)
class Lookups:
    """Precomputed climate and state lookups with known sizes, using analytic table column names."""

    climate: Lookup
    states: Lookup

    @property
    def fit_broadcast(self) -> bool:
        """Whether both lookups can be broadcast, avoiding a shuffle of the arrivals."""
        return self.climate.fits_broadcast and self.states.fits_broadcast

    @classmethod
    def build(
        cls,
        airports: DataFrame,
        demographics: DataFrame,
        temperatures: DataFrame,
        year: int = CLIMATE_YEAR,
    ) -> "Lookups":
        climate = build_port_month_climate(
            airports, temperatures, year
        ).withColumnsRenamed(
            {
                "iata_code": "origin_airport_code",
                "city": "origin_city",
                "country": "origin_country",
                "average_temperature": "origin_avg_temperature",
            }
        )
        states = compute_state_averages(demographics).select(
            col("state_code").alias("stay_state"),
            *[
                col(f"avg_{source_col}").alias(name)
                for name, source_col in STATE_METRICS.items()
            ],
        )
        tasks = [partial(measure, climate), partial(measure, states)]
        return cls(*run_concurrently(airports.sparkSession, tasks))

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, year: int = CLIMATE_YEAR
    ) -> "Lookups":
        """Build lookups from the typed tables in `data_dir`."""
        tables = read_tables(
            spark, data_dir, "airports", "demographics", "temperatures"
        )
        return cls.build(*tables, year)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        lookup_files: LookupFiles,
        year: int = CLIMATE_YEAR,
        crlf: bool = False,
    ) -> "Lookups":
        """Build lookups from the three source or landed CSVs, which may contain malformed lines."""
        return cls._from_lines(
            *[read_lines(spark, file, crlf) for file in lookup_files], year
        )

    @classmethod
    def from_edition(
        cls, spark: SparkSession, data_dir: str, year: int = CLIMATE_YEAR
    ) -> "Lookups":
        """Build the later lookup version from raw line tables, which may have malformed lines."""
        return cls._from_lines(*read_tables(spark, data_dir, *LINE_TABLES), year)

    @classmethod
    def _from_lines(
        cls,
        airports: DataFrame,
        demographics: DataFrame,
        temperatures: DataFrame,
        year: int,
    ) -> "Lookups":
        # The file spans centuries, so pre-filter on the year to avoid parsing irrelevant lines.
        candidate_lines = temperatures.where(col("line_text").contains(f"{year:04d}-"))
        return cls.build(
            parse_lines(airports, AIRPORTS_CSV),
            parse_lines(demographics, DEMOGRAPHICS_CSV),
            parse_lines(candidate_lines, TEMPERATURES_CSV),
            year,
        )


def load_lookup_versions(spark: SparkSession, data_dir: str) -> list[Lookups]:
    """Load the lookups from the typed tables and their later version from the raw line tables."""
    builders = (Lookups.from_tables, Lookups.from_edition)
    return run_concurrently(
        spark, [partial(build, spark, data_dir) for build in builders]
    )
