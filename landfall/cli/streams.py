"""Streaming commands. Without --interval, they process the backlog and exit, for scheduled runs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.cli.options import (
    LOOKUP_OPTIONS,
    TABLE_OPTION,
    Option,
    command,
    location,
    lookups,
)
from landfall.sources.tables import read_parquet
from landfall.storage.versioned import VersionedTable
from landfall.streaming import amendments, arrivals, counts
from landfall.streaming.runtime import (
    FILES_PER_BATCH,
    Progress,
    await_all,
    read_parquet_stream,
)

_ARRIVALS_OPTION = location(
    "--arrivals", "the folder into which Parquet files of arrivals are delivered"
)
_AMENDMENTS_OPTION = location(
    "--amendments", "the folder into which amendments are delivered"
)
_STREAM_OPTIONS = (
    location("--progress", "where the job saves its progress, and resumes from"),
    Option(
        "--interval", 'keep running, and look for files this often, such as "1 minute"'
    ),
    Option(
        "--files-per-batch",
        "the most files in a batch",
        type=int,
        default=FILES_PER_BATCH,
    ),
    Option(
        "--state-partitions",
        "the tasks that hold state; fixed at the first start",
        type=int,
    ),
)


@command(_ARRIVALS_OPTION, *LOOKUP_OPTIONS, TABLE_OPTION, *_STREAM_OPTIONS)
def stream_enriched(spark: SparkSession, args: Namespace) -> None:
    """Enrich arrivals as their files land, and append them to the analytic table."""
    stream_df = _read_arrivals_stream(spark, args)
    await_all(
        arrivals.start_enrichment(
            stream_df, lookups(spark, args), args.table, _build_stream_config(args)
        )
    )


@command(_ARRIVALS_OPTION, TABLE_OPTION, *_STREAM_OPTIONS)
def stream_distinct(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the arrivals stream so that each record is emitted once."""
    await_all(
        arrivals.start_deduplication(
            _read_arrivals_stream(spark, args), args.table, _build_stream_config(args)
        )
    )


@command(
    _ARRIVALS_OPTION,
    TABLE_OPTION,
    location("--quarantine", "the table for bad rows"),
    *_STREAM_OPTIONS
)
def stream_null_gate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine arrivals missing a date, port or state, and write the rest to the table."""
    stream_df = _read_arrivals_stream(spark, args)
    await_all(
        *arrivals.start_null_validation(
            stream_df, args.table, args.quarantine, _build_stream_config(args)
        )
    )


@command(_ARRIVALS_OPTION, TABLE_OPTION, *_STREAM_OPTIONS)
def stream_weekly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running arrival counts per port and week."""
    table = VersionedTable(spark, args.table)
    await_all(
        counts.start_weekly_port_counts(
            _read_arrivals_stream(spark, args), table, _build_stream_config(args)
        )
    )


@command(
    _ARRIVALS_OPTION,
    location("--demographics", "the Parquet table of cities"),
    TABLE_OPTION,
    *_STREAM_OPTIONS
)
def stream_top_states(spark: SparkSession, args: Namespace) -> None:
    """Maintain a ranking of each month's most visited states."""
    stream_df = _read_arrivals_stream(spark, args)
    table = VersionedTable(spark, args.table)
    demographics = read_parquet(spark, args.demographics, schemas.DEMOGRAPHICS)
    await_all(
        counts.start_top_states(
            stream_df, demographics, table, _build_stream_config(args)
        )
    )


@command(_AMENDMENTS_OPTION, TABLE_OPTION, *_STREAM_OPTIONS)
def stream_latest_amendments(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest amendment for each amended record."""
    stream_df = _read_amendments_stream(spark, args)
    table = VersionedTable(spark, args.table)
    await_all(
        amendments.start_latest_amendments(stream_df, table, _build_stream_config(args))
    )


@command(_ARRIVALS_OPTION, _AMENDMENTS_OPTION, TABLE_OPTION, *_STREAM_OPTIONS)
def stream_departures(spark: SparkSession, args: Namespace) -> None:
    """Join arrivals that have no departure to the amendments that report it."""
    stream_dfs = _read_arrivals_stream(spark, args), _read_amendments_stream(
        spark, args
    )
    await_all(
        amendments.start_departure_join(
            *stream_dfs, args.table, _build_stream_config(args)
        )
    )


def _read_arrivals_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.arrivals, schemas.ARRIVALS, args.files_per_batch
    )


def _read_amendments_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.amendments, schemas.AMENDMENTS, args.files_per_batch
    )


def _build_stream_config(args: Namespace) -> Progress:
    return Progress(args.progress, args.interval, args.state_partitions)


COMMANDS = (
    stream_enriched,
    stream_distinct,
    stream_null_gate,
    stream_weekly_counts,
    stream_top_states,
    stream_latest_amendments,
    stream_departures,
)
