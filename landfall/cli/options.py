"""Helpers for declaring subcommands, and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall.enrichment.lookups import Lookups
from landfall.quality.headers import require_headers
from landfall.schemas import CLIMATE_YEAR, TRAVEL_YEAR
from landfall.sources.arrival_files import ArrivalFiles
from landfall.sources.lookup_files import LAYOUTS, LookupFiles, parse_lines, read_lines
from landfall.sources.tables import read_table
from landfall.storage.workspace import persist_parquet

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option:
    """The arguments of one `add_argument` call."""

    def __init__(self, name: str, meaning: str, **settings: Any):
        self.name = name
        self.settings = {"help": meaning, **settings}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    options: tuple[Option, ...]
    run: CommandHandler

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    return partial(Command, options)


def location(name: str, meaning: str) -> Option:
    """Create a required option that takes a path or URL."""
    return Option(name, meaning, required=True, metavar="LOCATION")


def date_option(name: str, meaning: str, required: bool = True) -> Option:
    return Option(
        name, meaning, required=required, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


ARRIVALS_OPTIONS = (
    Option("--arrivals", "what the names of the deliveries start with", required=True),
    Option(
        "--exact", "--arrivals names one delivery, not a prefix", action="store_true"
    ),
    Option("--format", "sas7bdat, or a format that Spark loads", default="parquet"),
    Option(
        "--read-option",
        "NAME=VALUE for the format's reader",
        action="append",
        default=[],
    ),
)
CLIMATE_YEAR_OPTION = Option(
    "--climate-year", "the year of the temperatures", type=int, default=CLIMATE_YEAR
)
CRLF_OPTION = Option(
    "--crlf", "the lines of the CSV files end in CR LF", action="store_true"
)
CHECK_HEADERS_OPTION = Option(
    "--check-headers", "stop at unexpected CSV headings", action="store_true"
)
LOOKUP_OPTIONS = (
    location("--lookups", "the folder with airports, demographics and temperatures"),
    Option(
        "--lookup-format",
        "their extension",
        choices=("parquet", "csv"),
        default="parquet",
    ),
    CLIMATE_YEAR_OPTION,
    CRLF_OPTION,
    CHECK_HEADERS_OPTION,
)
YEAR_OPTION = Option("--year", "the year of travel", type=int, default=TRAVEL_YEAR)
DATA_OPTION = location(
    "--data", "the folder with the input tables, each as <name>.parquet"
)
STRICT_OPTION = Option(
    "--strict", "stop on a day number that is no date", action="store_true"
)
OUTPUT_OPTION = location("--output", "the Parquet folder to create")
TABLE_OPTION = location("--table", "the stored table")
RESULT_OPTIONS = (
    Option(
        "--output", "store the result in this new Parquet folder instead of showing it"
    ),
    Option("--rows", "how many rows to show", type=int, default=20),
)


def arrival_files(spark: SparkSession, args: Namespace) -> ArrivalFiles:
    """Return the arrival files specified by ARRIVALS_OPTIONS."""
    reader_options = dict(option.split("=", 1) for option in args.read_option)
    return ArrivalFiles(spark, args.arrivals, args.format, reader_options, args.exact)


def lookups(spark: SparkSession, args: Namespace) -> Lookups:
    """Load the lookup tables specified by LOOKUP_OPTIONS."""
    if args.lookup_format == "parquet":
        return Lookups.from_tables(spark, args.lookups, args.climate_year)
    lookup_files = LookupFiles.in_folder(args.lookups)
    if args.check_headers:
        require_headers(spark, lookup_files, args.crlf)
    return Lookups.from_csv(spark, lookup_files, args.climate_year, args.crlf)


def read_lookup_table(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    """Read one of the three lookup tables specified by LOOKUP_OPTIONS as a typed DataFrame."""
    if args.lookup_format == "parquet":
        return read_table(spark, args.lookups, table_name)
    csv_path = getattr(LookupFiles.in_folder(args.lookups), table_name)
    return parse_lines(read_lines(spark, csv_path, args.crlf), LAYOUTS[table_name])


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write a result to Parquet or display it, as specified by RESULT_OPTIONS."""
    if args.output:
        persist_parquet(df, args.output)
    else:
        df.show(args.rows, truncate=False)
