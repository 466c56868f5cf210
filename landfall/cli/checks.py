"""Data quality commands that fail a scheduled run or quarantine invalid records."""

from argparse import Namespace

from pyspark.sql import SparkSession

from landfall import schemas
from landfall.cli.options import (
    ARRIVALS_OPTIONS,
    OUTPUT_OPTION,
    TABLE_OPTION,
    YEAR_OPTION,
    Option,
    arrival_files,
    command,
)
from landfall.enrichment.analytic import REQUIRED_COLUMNS
from landfall.quality import gates
from landfall.quality.validation import quarantine_invalid_rows
from landfall.storage.keyed import read_current_snapshot


@command(
    TABLE_OPTION,
    Option("--columns", "the columns, in order", nargs="+", default=REQUIRED_COLUMNS),
)
def check_nulls(spark: SparkSession, args: Namespace) -> None:
    """Check the given columns of a stored table and fail on the first that contains nulls."""
    gates.require_no_nulls(read_current_snapshot(spark, args.table), args.columns)


@command(
    Option("tables", "catalog tables, or NAME=LOCATION for stored ones", nargs="+"),
    Option(
        "--template",
        f"{' or '.join(gates.TEMPLATES)}, or SQL with the places {{column}} and {{table}}",
        default="null_ids",
    ),
)
def check_tables(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL check on each table's id column, and fail on the first count above 0."""
    table_specs = [spec.partition("=") for spec in args.tables]
    for name, _, location in table_specs:
        if location:
            read_current_snapshot(spark, location).createOrReplaceTempView(name)
    template = gates.TEMPLATES.get(args.template, args.template)
    gates.require_tables_pass(spark, template, [name for name, _, _ in table_specs])


@command(*ARRIVALS_OPTIONS, OUTPUT_OPTION, YEAR_OPTION)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine arrivals with missing, malformed or inconsistent core fields.

    Valid rows are written to the table=clean output partition, invalid rows to table=quarantine.
    """
    arrivals = arrival_files(spark, args).read(schemas.ARRIVALS.names)
    quarantine_invalid_rows(arrivals, args.output, args.year)


COMMANDS = (check_nulls, check_tables, validate)
