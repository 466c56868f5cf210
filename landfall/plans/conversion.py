"""Convert the deliveries to Parquet once, so downstream jobs read only the data they need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.schemas import ARRIVALS
from landfall.sources.arrival_files import ArrivalFiles
from landfall.storage.workspace import persist_parquet


def convert_to_parquet(
    arrival_files: ArrivalFiles,
    output: str,
    fields: Sequence[str] = tuple(ARRIVALS.names),
) -> DataFrame:
    """Write `fields` from all deliveries to a new Parquet table, using their declared types."""
    return persist_parquet(arrival_files.read(fields), output)
