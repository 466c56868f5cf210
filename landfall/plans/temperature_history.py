"""Store the temperature history and upsert newer editions of the source file into it.

An edition covers all years for its stations, so each merge rewrites the history as one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from landfall.climate.positions import STATION_KEY
from landfall.functions.values import all_not_null
from landfall.operators.windows import with_key_aggregates
from landfall.schemas import TEMPERATURES
from landfall.storage.versioned import VersionedTable
from landfall.storage.workspace import (
    materialize,
    validate_outputs_absent,
    persist_parquet,
)

READING_KEY = ("dt", *STATION_KEY)

_PARTITION = "history"


def initialize_history(table: VersionedTable, temperatures: DataFrame) -> None:
    """Initialize the table. Every row has status "kept" until a newer edition replaces it."""
    table.require_new()
    initial_df = temperatures.select(*TEMPERATURES.names, lit("kept").alias("status"))
    table.publish(table.write(initial_df, _PARTITION))


def merge_edition(
    table: VersionedTable, updates: DataFrame, rejects_table: str
) -> None:
    """Upsert parsed lines into the history, keeping the highest line_no per reading key.

    A line replaces all existing rows with its key (status "replaced") or is added ("inserted").
    Malformed lines and lines with a null key column are written to the new `rejects_table`.
    """
    validate_outputs_absent(table.spark, rejects_table)
    existing_df = table.read()
    is_valid = ~col("malformed") & all_not_null(READING_KEY)
    lines = materialize(updates, "edition")
    persist_parquet(lines.where(~is_valid), rejects_table)

    # Union both sides to merge in one shuffle. Existing rows lack line_no; updates lack status.
    valid_updates = lines.where(is_valid).select(*TEMPERATURES.names, "line_no")
    combined_df = existing_df.unionByName(valid_updates, allowMissingColumns=True)
    annotated_df = with_key_aggregates(
        combined_df,
        READING_KEY,
        last_line=F.max("line_no"),
        stored_rows=count("status"),
    )
    upsert_status = when(col("stored_rows") > 0, "replaced").otherwise("inserted")
    merged_df = annotated_df.where(col("line_no").eqNullSafe(col("last_line"))).select(
        *TEMPERATURES.names, coalesce("status", upsert_status).alias("status")
    )
    table.publish(table.write(merged_df, _PARTITION))
