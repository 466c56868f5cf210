"""Streaming jobs for the amendment feed, which contains duplicate and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.arrivals import arrival_date, departure_date, is_withdrawal
from landfall.functions.dates import utc_date
from landfall.plans.amendments import (
    AMENDMENT_ORDER,
    key_by_arrival_id,
    latest_amendment_agg,
)
from landfall.schemas import CORE_FIELDS
from landfall.storage.versioned import VersionedTable
from landfall.streaming.runtime import Progress, deduplicate_stream


def start_latest_amendments(
    amendments: DataFrame, table: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert the latest amendment and the amendment count for each amended arrival."""
    projected_df = amendments.select(
        "arrival_id", *AMENDMENT_ORDER, "change_kind", *CORE_FIELDS
    )
    latest_df = (
        deduplicate_stream(projected_df, "amendment_id")
        .groupBy("arrival_id")
        .agg(
            latest_amendment_agg().alias("newest"), count("*").alias("amendment_count")
        )
        .select(
            "arrival_id",
            "newest.amendment_id",
            "newest.withdrawn",
            "amendment_count",
            *[f"newest.{name}" for name in CORE_FIELDS],
        )
    )
    return progress.for_each_batch(latest_df, "update", key_by_arrival_id(table).upsert)


def start_departure_join(
    arrivals: DataFrame,
    amendments: DataFrame,
    output_path: str,
    progress: Progress,
    within_days: int = 180,
    num_salts: int = 4,
) -> StreamingQuery:
    """Join arrivals with no departure date to amendments that report one, and append the matches.

    An amendment must be issued within `within_days` of the arrival. Either side may arrive first,
    so both are filtered to candidate rows and buffered in the stream-stream join state. Salting
    spreads one arrival's amendments over `num_salts` state partitions, at the cost of replicating
    each open arrival that many times. `num_salts` must not change between runs.
    """
    open_arrivals = arrivals.where(
        arrival_date().isNotNull() & departure_date().isNull()
    ).select("arrival_id", arrival_date().alias("arrival_date"))
    departures = amendments.where(
        ~is_withdrawal() & departure_date().isNotNull()
    ).select(
        "amendment_id",
        "arrival_id",
        departure_date().alias("departure_date"),
        utc_date("issued_at").alias("issued_on"),
    )
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    amendment_salt = pmod(F.hash("amendment_id"), num_salts)
    stay_days = datediff("departure_date", "arrival_date")
    matched_df = (
        deduplicate_stream(open_arrivals, "arrival_id")
        .withColumn("way", all_salts)
        .join(
            deduplicate_stream(departures, "amendment_id").withColumn(
                "way", amendment_salt
            ),
            ["arrival_id", "way"],
        )
        .where(
            (stay_days >= 0)
            & datediff("issued_on", "arrival_date").between(0, within_days)
        )
        .select(
            "amendment_id",
            "arrival_id",
            "arrival_date",
            "departure_date",
            stay_days.alias("stay_days"),
        )
    )
    return progress.append(matched_df, output_path)
