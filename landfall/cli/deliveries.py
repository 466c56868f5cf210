"""Ingestion commands that land source files, list them and convert them to Parquet."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from landfall import schemas
from landfall.cli.options import (
    ARRIVALS_OPTIONS,
    CRLF_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    YEAR_OPTION,
    Option,
    arrival_files,
    command,
    deliver,
    location,
)
from landfall.plans.conversion import convert_to_parquet
from landfall.sources import landing
from landfall.sources.lineage import summarize_deliveries
from landfall.sources.lookup_files import LAYOUTS, parse_lines, read_lines
from landfall.sources.sas_inbox import ingest_sas_files
from landfall.storage.files import escape_glob
from landfall.storage.workspace import persist_parquet

_REPORT_OPTION = location("--report", "the Parquet folder to create for the report")


@command(
    Option("source", "the delivered file or folder"),
    Option(
        "target", "its name in the landing area, or with --each the prefix of the names"
    ),
    Option(
        "--each", "land each file of the folder under its own name", action="store_true"
    ),
    Option(
        "--no-replace", "fail if a copy exists", action="store_false", dest="replace"
    ),
    Option("--upload", "the source is on this machine only", action="store_true"),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Copy source files into the landing area unchanged."""
    source = landing.stage_local(spark, args.source) if args.upload else args.source
    copy_fn = landing.land_folder if args.each else landing.land_file
    copy_fn(spark, source, args.target, args.replace)


@command(Option("prefix", "the landing area"), *RESULT_OPTIONS)
def list_landed(spark: SparkSession, args: Namespace) -> None:
    """List the files in the landing area with their line counts and sizes in bytes."""
    deliver(landing.list_landed(spark, args.prefix).orderBy("file_name"), args)


@command(*ARRIVALS_OPTIONS, YEAR_OPTION, *RESULT_OPTIONS)
def list_deliveries(spark: SparkSession, args: Namespace) -> None:
    """List the row count, record count and date range of each arrival delivery."""
    deliver(
        summarize_deliveries(arrival_files(spark, args), args.year).orderBy(
            "source_name"
        ),
        args,
    )


@command(
    *ARRIVALS_OPTIONS,
    OUTPUT_OPTION,
    Option("--fields", "the fields to keep", nargs="+", default=schemas.ARRIVALS.names),
)
def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert arrival deliveries, such as SAS files, into a single Parquet table."""
    convert_to_parquet(arrival_files(spark, args), args.output, args.fields)


@command(
    Option("inbox", "a folder of SAS files of up to 2 GB each"),
    OUTPUT_OPTION,
    _REPORT_OPTION,
)
def ingest_sas(spark: SparkSession, args: Namespace) -> None:
    """Ingest the valid SAS files in an inbox directory and write a report covering every file."""
    files_df = spark.read.format("binaryFile").load(escape_glob(args.inbox))
    files_with_id_df = files_df.select(xxhash64("path"), "path", "content")
    persist_parquet(
        ingest_sas_files(
            files_with_id_df.toDF(*schemas.SAS_FILES.names), args.output
        ).report,
        args.report,
    )


@command(
    Option("kind", "which lookup it is", choices=LAYOUTS),
    Option("file", "its CSV"),
    OUTPUT_OPTION,
    CRLF_OPTION,
)
def convert_lookup(spark: SparkSession, args: Namespace) -> None:
    """Convert a lookup CSV to a typed table, preserving the raw text of malformed lines."""
    persist_parquet(
        parse_lines(read_lines(spark, args.file, args.crlf), LAYOUTS[args.kind]),
        args.output,
    )


COMMANDS = (land, list_landed, list_deliveries, convert, ingest_sas, convert_lookup)
