"""Validate raw arrival records and quarantine invalid ones before loading."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, month, split, when

from landfall.functions.arrivals import arrival_date, departure_date
from landfall.functions.values import is_full_match
from landfall.schemas import TRAVEL_YEAR, VISA_CLASSES
from landfall.sources.tables import read_parquet
from landfall.storage import files
from landfall.storage.workspace import (
    validate_outputs_absent,
    persist_parquet,
    write_partitioned,
)


class ValidationResult(NamedTuple):
    """The stored clean and quarantine tables. Quarantined rows list failed rules in `faults`."""

    clean: DataFrame
    quarantine: DataFrame


def build_validation_rules(year: int = TRAVEL_YEAR) -> dict[str, Column]:
    """Map each rule name to its failure condition. A null result counts as a pass."""
    arrival = arrival_date()
    departure = departure_date()
    visa = col("i94visa")
    return {
        "no_arrival_date": arrival.isNull(),
        "outside_year": F.year(arrival) != year,
        "wrong_month": arrival.isNotNull() & ~col("i94mon").eqNullSafe(month(arrival)),
        "unusable_departure": col("depdate").isNotNull() & departure.isNull(),
        "leaves_before_arrival": departure < arrival,
        "bad_visa": visa.isNull() | ~visa.isin(*VISA_CLASSES.values()),
        "bad_port": col("i94port").isNull() | ~is_full_match("i94port", "[A-Z]{3}"),
        "bad_state": col("i94addr").isNull() | ~is_full_match("i94addr", "[A-Z]{2}"),
    }


def quarantine_invalid_rows(
    arrivals: DataFrame, output_dir: str, year: int = TRAVEL_YEAR
) -> ValidationResult:
    """Write each full record to either the clean or the quarantine table in a single pass.

    The tables are partitions table=clean and table=quarantine of the new directory `output_dir`.
    """
    spark = arrivals.sparkSession
    validate_outputs_absent(spark, output_dir)
    failed_rules = concat_ws(
        ",", *[when(rule, name) for name, rule in build_validation_rules(year).items()]
    )
    flagged = arrivals.withColumn(
        "faults", when(failed_rules != "", split(failed_rules, ","))
    )
    target_table = when(col("faults").isNull(), "clean").otherwise("quarantine")
    write_partitioned(flagged.withColumn("table", target_table), output_dir, "table")

    def read_or_create_partition(name: str) -> DataFrame:
        partition_dir = files.join_path(output_dir, f"table={name}")
        if files.exists(spark, partition_dir):
            return read_parquet(spark, partition_dir, flagged.schema)
        return persist_parquet(flagged.limit(0), partition_dir)

    return ValidationResult(
        read_or_create_partition("clean").drop("faults"),
        read_or_create_partition("quarantine"),
    )


def count_faults_per_record(quarantine: DataFrame) -> DataFrame:
    """Return one row per arrival_id and failed rule, with the record count in `copies`."""
    faults = quarantine.select("arrival_id", explode("faults").alias("fault"))
    return faults.groupBy("arrival_id", "fault").agg(count("*").alias("copies"))
