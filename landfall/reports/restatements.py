"""Restatements of reported counts caused by late filings and amendments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from landfall.functions.arrivals import (
    arrival_date,
    departure_date,
    filing_date,
    is_withdrawal,
)
from landfall.functions.dates import month_start, utc_date
from landfall.plans.amendments import AMENDMENT_ORDER


def restated_counts(
    arrivals: DataFrame, amendments: DataFrame, reported_at: datetime
) -> DataFrame:
    """Count records and open stays per month and state, as of `reported_at` and as of now.

    Reported counts include amendments issued up to `reported_at` and records filed before its
    UTC date. Records without a filing date are treated as filed before the cutoff.
    """
    report_columns = [
        month_start(arrival_date()).alias("month_start"),
        col("i94addr"),
        departure_date().isNull().alias("is_open"),
    ]
    filed_by_cutoff = coalesce(filing_date() < utc_date(lit(reported_at)), lit(True))
    original_versions = arrivals.select(
        "arrival_id",
        filed_by_cutoff.alias("known"),
        lit(False).alias("withdrawn"),
        *report_columns,
    )
    amended_versions = amendments.select(
        "arrival_id",
        (col("issued_at") <= reported_at).alias("known"),
        *AMENDMENT_ORDER,
        is_withdrawal().alias("withdrawn"),
        *report_columns,
    )
    # Original versions have a null issued_at, so they sort before all amendments.
    version = struct(*amended_versions.drop("arrival_id", "known").columns)
    current_and_reported = array(F.max(version), F.max(when(col("known"), version)))
    is_reported = col("then") == 1
    is_open = col("version.is_open")
    return (
        amended_versions.unionByName(original_versions, allowMissingColumns=True)
        .groupBy("arrival_id")
        .agg(current_and_reported.alias("versions"))
        .select(posexplode("versions").alias("then", "version"))
        .where(~col("version.withdrawn"))
        .groupBy("version.month_start", "version.i94addr")
        .agg(
            count_if(is_reported).alias("reported_records"),
            count_if(~is_reported).alias("current_records"),
            count_if(is_reported & is_open).alias("reported_open_stays"),
            count_if(~is_reported & is_open).alias("current_open_stays"),
        )
    )
