"""Run the load plans on a data directory's tables, writing new tables to the shared directory."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from landfall.enrichment.analytic import ANALYTIC_COLUMNS
from landfall.enrichment.lookups import Lookups, load_lookup_versions
from landfall.plans import amendments, by_month, temperature_history
from landfall.plans.daily_load import Filings, load_filings
from landfall.plans.full_load import build_from_tables
from landfall.plans.warehouse import Warehouse
from landfall.schemas import TRAVEL_YEAR
from landfall.session import run_concurrently
from landfall.sources.tables import read_updated_lookup, read_table, read_tables
from landfall.storage.versioned import VersionedTable
from landfall.storage.workspace import checkpoint, materialize, new_temp_location

# Loads spanning the year boundary. The December 31 load runs twice.
_DAILY_LOADS = (
    Filings("initial", last=date(TRAVEL_YEAR, 12, 29), undated=True),
    *[Filings.of_day(date(TRAVEL_YEAR, 12, day)) for day in (30, 31, 31)],
    Filings("catch_up", first=date(TRAVEL_YEAR + 1, 1, 1)),
)

_ROWS_PER_MONTH_AND_STATE = """
SELECT :table_name AS table_name, :stage AS stage, trunc(arrival_date, 'month') AS month_start,
    stay_state, count(*) AS analytic_rows, count_if(departure_date IS NULL) AS open_rows
FROM IDENTIFIER(:view) GROUP BY month_start, stay_state"""


def enriched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the analytic table: arrivals with dates, demographics, city and climate."""
    return build_from_tables(spark, data_dir, new_temp_location(spark, "analytic"))


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load by filing date across the year boundary, and count rows per load and arrival date."""
    arrivals = read_table(spark, data_dir, "arrivals")
    lookups = Lookups.from_tables(spark, data_dir)
    table = _create_table(spark, "daily")
    for filings in _DAILY_LOADS:
        load_filings(table, arrivals, lookups, filings)
    return (
        table.read()
        .groupBy("load_name", "arrival_date")
        .agg(count("*").alias("stored_rows"))
    )


def merge_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the arrivals, apply amendments (upserts and deletes), and return current records."""
    table = _create_table(spark, "records")
    amendments.initialize_records(table, read_table(spark, data_dir, "arrivals"))
    amendments.merge_amendments(table, read_table(spark, data_dir, "amendments"))
    return amendments.get_current_records(table)


def arrival_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each record with its validity interval (SCD Type 2)."""
    history = amendments.build_version_history(
        *read_tables(spark, data_dir, "arrivals", "amendments")
    )
    return materialize(history, "history")


def refresh_amended_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytic table partitioned by month, then refresh it with the amendments."""
    lookups = Lookups.from_tables(spark, data_dir)
    table = _create_table(spark, "by-month")
    by_month.store_by_month(table, read_table(spark, data_dir, "arrivals"), lookups)
    by_month.refresh_amended(table, read_table(spark, data_dir, "amendments"), lookups)
    return table.read()


def reload_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytic table by month, then backfill July to December with updated lookups."""
    arrivals = read_table(spark, data_dir, "arrivals")
    table = _create_table(spark, "by-month")
    old_lookups, new_lookups = load_lookup_versions(spark, data_dir)
    by_month.store_by_month(table, arrivals, old_lookups)
    period = date(TRAVEL_YEAR, 7, 1), date(TRAVEL_YEAR, 12, 31)
    by_month.reload_period(table, arrivals, new_lookups, *period)
    return table.read().select(*ANALYTIC_COLUMNS)


def upsert_temperature_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the temperature history, then upsert readings from the updated source file."""
    table = _create_table(spark, "temperatures")
    temperature_history.initialize_history(
        table, read_table(spark, data_dir, "temperatures")
    )
    updates = read_updated_lookup(spark, data_dir, "temperature_lines")
    temperature_history.merge_edition(
        table, updates, new_temp_location(spark, "rejected-lines")
    )
    return table.read()


def publish_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the daily and monthly tables to SQL and query them by name as they are updated.

    Rows are counted per month and state before and after each table's remaining loads or refresh.
    """
    arrivals, amendments_df = read_tables(spark, data_dir, "arrivals", "amendments")
    lookups = Lookups.from_tables(spark, data_dir)
    run_id = uuid.uuid4().hex

    def snapshot_counts(table_name: str, stage: str) -> DataFrame:
        params = {
            "table_name": table_name,
            "stage": stage,
            "view": f"{table_name}_{run_id}",
        }
        return checkpoint(spark.sql(_ROWS_PER_MONTH_AND_STATE, params))

    def run_daily_loads() -> DataFrame:
        table = _create_table(spark, "daily")
        load_filings(table, arrivals, lookups, _DAILY_LOADS[0])
        table.expose(f"daily_{run_id}")
        counts_before = snapshot_counts("daily", "before")
        for filings in _DAILY_LOADS[1:]:
            load_filings(table, arrivals, lookups, filings)
        return counts_before.union(snapshot_counts("daily", "after"))

    def run_monthly_refresh() -> DataFrame:
        table = _create_table(spark, "by-month")
        by_month.store_by_month(table, arrivals, lookups)
        table.expose(f"monthly_{run_id}")
        counts_before = snapshot_counts("monthly", "before")
        by_month.refresh_amended(table, amendments_df, lookups)
        return counts_before.union(snapshot_counts("monthly", "after"))

    return DataFrame.union(
        *run_concurrently(spark, [run_daily_loads, run_monthly_refresh])
    )


def build_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits, origins and states in two half-year batches and join them on surrogate keys."""
    arrivals = read_table(spark, data_dir, "arrivals")
    lookups = Lookups.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_temp_location(spark, "warehouse"))
    warehouse.load(arrivals, lookups, date.min, date(TRAVEL_YEAR, 6, 30))
    warehouse.load(arrivals, lookups, date(TRAVEL_YEAR, 7, 1), date.max)
    return warehouse.joined()


def _create_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, new_temp_location(spark, label))
