"""Streaming jobs that enrich, deduplicate and null-check arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from landfall.enrichment.analytic import enrich_arrivals
from landfall.enrichment.lookups import Lookups
from landfall.functions.arrivals import arrival_date
from landfall.functions.values import all_not_null
from landfall.schemas import CORE_FIELDS
from landfall.streaming.runtime import Progress, deduplicate_stream


def start_enrichment(
    arrivals: DataFrame, lookups: Lookups, output_path: str, progress: Progress
) -> StreamingQuery:
    """Enrich incoming arrivals and append them to a table, retaining arrival_id."""
    return progress.append(
        enrich_arrivals(arrivals, lookups, keep=["arrival_id"]), output_path
    )


def start_deduplication(
    arrivals: DataFrame, output_path: str, progress: Progress
) -> StreamingQuery:
    """Deduplicate arrivals by arrival_id and append their core fields to a table."""
    deduplicated_df = deduplicate_stream(
        arrivals.select("arrival_id", *CORE_FIELDS), "arrival_id"
    )
    return progress.append(deduplicated_df, output_path)


def start_null_validation(
    arrivals: DataFrame, valid_path: str, quarantine_path: str, progress: Progress
) -> list[StreamingQuery]:
    """Quarantine rows with a null arrival date, port or state instead of failing the load."""
    is_valid = all_not_null(_get_required_columns().values())
    return [
        progress.within("passed").append(arrivals.where(is_valid), valid_path),
        progress.within("quarantined").append(
            arrivals.where(~is_valid), quarantine_path
        ),
    ]


def summarize_null_validation(
    valid_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count valid rows, quarantined rows and nulls in each required column, by file month."""
    is_quarantined = col("diverted")
    return (
        valid_df.withColumn("diverted", lit(False))
        .unionByName(quarantined_df.withColumn("diverted", lit(True)))
        .groupBy("file_month")
        .agg(
            count_if(~is_quarantined).alias("passed_rows"),
            count_if(is_quarantined).alias("quarantined_rows"),
            *[
                count_if(column.isNull()).alias(f"null_{name}")
                for name, column in _get_required_columns().items()
            ],
        )
    )


def _get_required_columns() -> dict[str, Column]:
    return {
        "arrival_date": arrival_date(),
        "port": col("i94port"),
        "state": col("i94addr"),
    }
