"""Apply re-issues and withdrawals to stored arrival records and build their version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, when

from landfall.functions.arrivals import is_withdrawal
from landfall.operators.hot_keys import repartition_distinct
from landfall.operators.windows import number_distinct_rows
from landfall.schemas import CORE_FIELDS
from landfall.storage.keyed import KeyedTable
from landfall.storage.versioned import VersionedTable
from landfall.storage.workspace import checkpoint

# Columns that sort a record's amendments from oldest to newest.
AMENDMENT_ORDER = ("issued_at", "amendment_id")


def key_by_arrival_id(table: VersionedTable) -> KeyedTable:
    """Wrap `table` as a keyed table with one row per arrival_id."""
    return KeyedTable(table, "arrival_id")


def latest_amendment_agg() -> Column:
    """Return an aggregate for a record's latest amendment, with `withdrawn` and the core fields."""
    return F.max(
        struct(*AMENDMENT_ORDER, is_withdrawal().alias("withdrawn"), *CORE_FIELDS)
    )


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each arrival_id."""
    latest_df = amendments.groupBy("arrival_id").agg(
        latest_amendment_agg().alias("newest")
    )
    return latest_df.select("arrival_id", "newest.*")


def initialize_records(table: VersionedTable, arrivals: DataFrame) -> None:
    """Initialize the records table that `merge_amendments` keeps up to date."""
    # Co-locate ranges of consecutive IDs so that a lookup of a few IDs can skip most blocks.
    id_range = shiftright("arrival_id", 14)
    records_df = repartition_distinct(
        arrivals.select("arrival_id", *CORE_FIELDS), "arrival_id", run=id_range
    )
    key_by_arrival_id(table).start(
        _to_initial_versions(records_df).withColumn("delivered", lit(True))
    )


def merge_amendments(table: VersionedTable, amendments: DataFrame) -> None:
    """Merge a batch of amendments. Batches may be replayed, overlap or arrive out of order.

    Each stored record tracks its last applied amendment, and withdrawn records remain as
    tombstones, so a late-arriving older amendment never overwrites a newer one.
    """
    latest_df = checkpoint(get_latest_amendments(amendments))
    records_table = key_by_arrival_id(table)
    existing_df = records_table.matching(latest_df).select(
        "arrival_id", "delivered", struct(*AMENDMENT_ORDER).alias("applied")
    )
    records_table.upsert(
        latest_df.join(existing_df, "arrival_id", "left")
        .where(col("applied").isNull() | (struct(*AMENDMENT_ORDER) > col("applied")))
        .drop("applied")
        .fillna({"delivered": False})
    )


def get_current_records(table: VersionedTable) -> DataFrame:
    """Return non-withdrawn records with their status: original, replaced or inserted."""
    status = (
        when(col("amendment_id").isNull(), "original")
        .when(col("delivered"), "replaced")
        .otherwise("inserted")
    )
    records_df = key_by_arrival_id(table).read().where(~col("withdrawn"))
    return records_df.select("arrival_id", *CORE_FIELDS, status.alias("status"))


def build_version_history(arrivals: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a [valid_from, valid_to) interval for each record version.

    The original record is version 0 with a null valid_from; the latest has a null valid_to.
    """
    amended_versions_df = amendments.select(
        "arrival_id", *AMENDMENT_ORDER, is_withdrawal().alias("withdrawn"), *CORE_FIELDS
    )
    # Original records have a null issued_at, so they sort before all amendments.
    versions_df = _to_initial_versions(arrivals).unionByName(amended_versions_df)
    numbered_df = number_distinct_rows(versions_df, "arrival_id", AMENDMENT_ORDER)
    return numbered_df.select(
        "arrival_id",
        col("position").cast("int").alias("version_no"),
        "amendment_id",
        col("issued_at").alias("valid_from"),
        col("next").alias("valid_to"),
        "withdrawn",
        *CORE_FIELDS,
    )


def _to_initial_versions(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        "arrival_id",
        lit(None).cast("timestamp").alias("issued_at"),
        lit(None).cast("long").alias("amendment_id"),
        lit(False).alias("withdrawn"),
        *CORE_FIELDS,
    )
