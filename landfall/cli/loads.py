"""Commands that build the stored tables and keep them up to date."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.cli.options import (
    ARRIVALS_OPTIONS,
    CHECK_HEADERS_OPTION,
    CLIMATE_YEAR_OPTION,
    CRLF_OPTION,
    LOOKUP_OPTIONS,
    OUTPUT_OPTION,
    STRICT_OPTION,
    TABLE_OPTION,
    Option,
    arrival_files,
    command,
    date_option,
    location,
    read_lookup_table,
    lookups,
)
from landfall.plans import amendments, by_month, compaction, temperature_history
from landfall.plans.compaction import TARGET_FILE_BYTES
from landfall.plans.daily_load import Filings, load_filings
from landfall.plans.full_load import build_analytic_table, run_yearly_load
from landfall.plans.monthly_load import MonthlyLoad
from landfall.plans.warehouse import Warehouse
from landfall.quality.lookup_keys import repair_codes
from landfall.sources.lookup_files import (
    TEMPERATURES_CSV,
    LookupFiles,
    parse_lines,
    read_lines,
)
from landfall.sources.tables import read_parquet
from landfall.storage.versioned import VersionedTable

_AMENDMENTS_OPTION = location("--amendments", "a Parquet file or folder of amendments")


@command(
    *ARRIVALS_OPTIONS,
    *LOOKUP_OPTIONS,
    OUTPUT_OPTION,
    STRICT_OPTION,
    Option(
        "--repair-codes", "put padded and lower-case codes right", action="store_true"
    ),
)
def build(spark: SparkSession, args: Namespace) -> None:
    """Build the analytic table from arrival deliveries and the three lookup tables."""
    arrivals = arrival_files(spark, args).read()
    if args.repair_codes:
        lookup_dfs = [
            read_lookup_table(spark, args, table_name)
            for table_name in ("airports", "demographics")
        ]
        arrivals = repair_codes(arrivals, *lookup_dfs)
    build_analytic_table(arrivals, lookups(spark, args), args.output, args.strict)


@command(
    *ARRIVALS_OPTIONS,
    *[
        location(f"--{name}", f"the delivered CSV file of {name}")
        for name in LookupFiles._fields
    ],
    location("--landing-area", "the folder that the CSV files are copied to"),
    OUTPUT_OPTION,
    CLIMATE_YEAR_OPTION,
    STRICT_OPTION,
    CRLF_OPTION,
    CHECK_HEADERS_OPTION,
)
def yearly_load(spark: SparkSession, args: Namespace) -> None:
    """Land the lookup files, build the analytic table from the copies and run null checks."""
    run_yearly_load(
        arrival_files(spark, args),
        LookupFiles(args.airports, args.demographics, args.temperatures),
        args.landing_area,
        args.output,
        args.climate_year,
        args.strict,
        args.crlf,
        args.check_headers,
    )


@command(*ARRIVALS_OPTIONS, *LOOKUP_OPTIONS, TABLE_OPTION)
def monthly_load(spark: SparkSession, args: Namespace) -> None:
    """Load pending deliveries one at a time; rerun to resume after an interruption."""
    table = VersionedTable(spark, args.table)
    MonthlyLoad(arrival_files(spark, args), lookups(spark, args), table).run()


@command(
    *ARRIVALS_OPTIONS,
    *LOOKUP_OPTIONS,
    TABLE_OPTION,
    date_option("--first", "the first filing date"),
    date_option("--last", "the last filing date, by default the first", required=False),
    Option("--name", "the name of the load, by default its first date"),
    Option("--undated", "also take records without a filing date", action="store_true"),
)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Load the records filed in a date range; rerunning a load overwrites the rows it wrote."""
    load_name = args.name or str(args.first)
    end_date = args.last or args.first
    arrivals = arrival_files(spark, args).read([*schemas.CORE_FIELDS, "dtadfile"])
    filings = Filings(load_name, args.first, end_date, args.undated)
    load_filings(
        VersionedTable(spark, args.table), arrivals, lookups(spark, args), filings
    )


@command(*ARRIVALS_OPTIONS, *LOOKUP_OPTIONS, TABLE_OPTION)
def store_by_month(spark: SparkSession, args: Namespace) -> None:
    """Initialize an analytic table partitioned by arrival month, for refresh and reload."""
    table = VersionedTable(spark, args.table)
    by_month.store_by_month(
        table, _read_arrival_records(spark, args), lookups(spark, args)
    )


@command(_AMENDMENTS_OPTION, *LOOKUP_OPTIONS, TABLE_OPTION)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the analytic table's monthly partitions affected by a batch of amendments."""
    amendments_df = read_parquet(spark, args.amendments, schemas.AMENDMENTS)
    by_month.refresh_amended(
        VersionedTable(spark, args.table), amendments_df, lookups(spark, args)
    )


@command(
    *ARRIVALS_OPTIONS,
    *LOOKUP_OPTIONS,
    TABLE_OPTION,
    date_option("--first", "the first arrival date"),
    date_option("--last", "the last arrival date"),
)
def reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range of the analytic table, leaving the rest unchanged."""
    table = VersionedTable(spark, args.table)
    arrivals = _read_arrival_records(spark, args)
    by_month.reload_period(table, arrivals, lookups(spark, args), args.first, args.last)


@command(*ARRIVALS_OPTIONS, TABLE_OPTION)
def store_records(spark: SparkSession, args: Namespace) -> None:
    """Start a table with each arrival record once, for merge-amendments."""
    amendments.initialize_records(
        VersionedTable(spark, args.table), _read_arrival_records(spark, args)
    )


@command(_AMENDMENTS_OPTION, TABLE_OPTION)
def merge_amendments(spark: SparkSession, args: Namespace) -> None:
    """Apply reissues (upserts) and withdrawals (deletes) to the stored records."""
    amendments_df = read_parquet(spark, args.amendments, schemas.AMENDMENTS)
    amendments.merge_amendments(VersionedTable(spark, args.table), amendments_df)


@command(
    location("--temperatures", "a Parquet file or folder of readings"), TABLE_OPTION
)
def store_temperatures(spark: SparkSession, args: Namespace) -> None:
    """Start the temperature history, for merge-temperatures."""
    readings = read_parquet(spark, args.temperatures, schemas.TEMPERATURES)
    temperature_history.initialize_history(VersionedTable(spark, args.table), readings)


@command(
    location("--edition", "the later edition of the CSV file"),
    location("--rejects", "the Parquet folder to create for unusable lines"),
    TABLE_OPTION,
    CRLF_OPTION,
)
def merge_temperatures(spark: SparkSession, args: Namespace) -> None:
    """Merge a newer version of the temperature file into the history table."""
    updates_df = parse_lines(
        read_lines(spark, args.edition, args.crlf), TEMPERATURES_CSV
    )
    temperature_history.merge_edition(
        VersionedTable(spark, args.table), updates_df, args.rejects
    )


@command(
    TABLE_OPTION,
    Option(
        "--file-mib", "the size to aim at", type=int, default=TARGET_FILE_BYTES >> 20
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files from daily loads by month; list-unused shows the obsolete ones."""
    compaction.compact(VersionedTable(spark, args.table), args.file_mib << 20)


@command(
    TABLE_OPTION,
    Option("--name", "the view to create, as [database.]name", required=True),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Register a stored analytic table as a catalog view that later loads keep up to date."""
    VersionedTable(spark, args.table).expose(args.name)


@command(
    *ARRIVALS_OPTIONS,
    *LOOKUP_OPTIONS,
    location("--warehouse", "the folder of the three tables"),
    Option("--database", "where SQL finds them by name", default="default"),
    date_option("--first", "the first arrival date"),
    date_option("--last", "the last arrival date"),
)
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load a date range into the visits, origins and states tables and validate their ids."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.load(
        arrival_files(spark, args).read(), lookups(spark, args), args.first, args.last
    )


@command(TABLE_OPTION)
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the directories a table no longer references, for a retention job to delete."""
    for folder in VersionedTable(spark, args.table).unused_folders():
        print(folder)


def _read_arrival_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return arrival_files(spark, args).read(
        ["arrival_id", "file_month", *schemas.CORE_FIELDS]
    )


COMMANDS = (
    build,
    yearly_load,
    monthly_load,
    daily_load,
    store_by_month,
    refresh,
    reload,
    store_records,
    merge_amendments,
    store_temperatures,
    merge_temperatures,
    compact,
    publish,
    load_warehouse,
    list_unused,
)
