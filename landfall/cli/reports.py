"""Commands that run predefined reports, or ad hoc SQL against the analytic table."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from landfall.cli.options import (
    DATA_OPTION,
    RESULT_OPTIONS,
    TABLE_OPTION,
    Option,
    command,
    deliver,
)
from landfall.climate import queries as climate
from landfall.enrichment import queries as enrichment
from landfall.models import queries as models
from landfall.plans import queries as plans
from landfall.quality import queries as quality
from landfall.reports import exploration
from landfall.reports import queries as reports
from landfall.sources import queries as sources

# Every public function in a `queries` module takes a SparkSession and a data directory.
REPORTS = {
    name: function
    for module in (plans, sources, enrichment, quality, climate, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@command(
    Option("name", "one of %(choices)s", choices=sorted(REPORTS), metavar="NAME"),
    DATA_OPTION,
    *RESULT_OPTIONS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on the tables in a data directory."""
    deliver(REPORTS[args.name](spark, args.data), args)


@command(
    TABLE_OPTION,
    Option("text", "the query; without one, five rows are shown", nargs="?"),
    *RESULT_OPTIONS,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the stored analytic table, registered in SQL as immigration_table."""
    exploration.open_analytic_table(spark, args.table)
    deliver(spark.sql(args.text) if args.text else exploration.preview(spark), args)


COMMANDS = (report, sql)
