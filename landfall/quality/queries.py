"""Entry points that run the data quality checks on the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.enrichment.analytic import (
    ANALYTIC_COLUMNS,
    COLUMN_DESCRIPTIONS,
    REQUIRED_COLUMNS,
)
from landfall.enrichment.lookups import Lookups, load_lookup_versions
from landfall.plans.queries import enriched_arrivals
from landfall.quality import (
    deliveries,
    gates,
    lookup_keys,
    profile,
    reconciliation,
    validation,
)
from landfall.schemas import CORE_FIELDS
from landfall.sources.tables import read_updated_lookup, read_table, read_tables
from landfall.storage.workspace import materialize, new_temp_location

_SOURCE_TABLES = ("arrivals", "airports", "demographics", "temperatures")


def output_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the stored analytic table, for the required columns and for all columns."""
    check_lists = {"required": REQUIRED_COLUMNS, "all": ANALYTIC_COLUMNS}
    return gates.null_report(enriched_arrivals(spark, data_dir), check_lists)


def analytic_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each column of the stored analytic table, with its null count and value range."""
    return profile.build_data_dictionary(
        enriched_arrivals(spark, data_dir), COLUMN_DESCRIPTIONS
    )


def table_check_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check arrivals and amendments for null and duplicate IDs using SQL templates."""
    table_names = ("arrivals", "amendments")
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return gates.template_report(spark, gates.TEMPLATES, table_names)


def source_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and blank strings in every column of the four source tables."""
    reports = [
        profile.count_missing_values(table).select(lit(name).alias("table_name"), "*")
        for name, table in zip(
            _SOURCE_TABLES, read_tables(spark, data_dir, *_SOURCE_TABLES)
        )
    ]
    return reduce(DataFrame.unionByName, reports)


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split arrivals into clean and quarantine tables, and list each record's failed rules."""
    arrivals = read_table(spark, data_dir, "arrivals")
    result = validation.quarantine_invalid_rows(
        arrivals, new_temp_location(spark, "validated")
    )
    return validation.count_faults_per_record(result.quarantine)


def enrichment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the arrivals dropped by enrichment and list them with the rejection reason."""
    tables = read_tables(spark, data_dir, "arrivals", "airports", "temperatures")
    rejected = materialize(reconciliation.find_rejected_arrivals(*tables), "rejects")
    return rejected.select("arrival_id", "i94port", "reason")


def enrichment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrichment input and output row counts per port."""
    arrivals = read_table(spark, data_dir, "arrivals")
    return reconciliation.reconcile_ports(
        arrivals, Lookups.from_tables(spark, data_dir)
    )


def lookup_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analytic rows per port that the updated lookups would remove, add or retain."""
    old_lookups, new_lookups = load_lookup_versions(spark, data_dir)
    return reconciliation.compute_edition_impact(
        read_table(spark, data_dir, "arrivals"), old_lookups, new_lookups
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port and state codes missing from the lookups, with any match after normalization."""
    tables = read_tables(spark, data_dir, "arrivals", "airports", "demographics")
    return lookup_keys.find_unmatched_codes(*tables)


def repair_arrival_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's core fields, with padded or lowercase port and state codes repaired."""
    arrivals, *lookups = read_tables(
        spark, data_dir, "arrivals", "airports", "demographics"
    )
    return lookup_keys.repair_codes(
        arrivals.select("arrival_id", *CORE_FIELDS), *lookups
    )


def ambiguous_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique lookup keys and count the arrivals affected by each."""
    return lookup_keys.find_ambiguous_keys(
        *read_tables(spark, data_dir, *_SOURCE_TABLES)
    )


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city from the temperature table for each unmatched airport municipality."""
    return lookup_keys.suggest_cities(
        *read_tables(spark, data_dir, "airports", "temperatures")
    )


def airport_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports added, removed or changed in the updated lookup; count affected arrivals."""
    airports, arrivals = read_tables(spark, data_dir, "airports", "arrivals")
    updated_airports = read_updated_lookup(spark, data_dir, "airport_lines")
    return lookup_keys.detect_airport_changes(airports, updated_airports, arrivals)


def latest_record_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arrivals, including re-keyed records, keeping the latest filing per trip."""
    return deliveries.get_latest_record_per_trip(
        read_table(spark, data_dir, "arrivals")
    )


def filing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filing delays per port and month, which indicate how complete a daily load is."""
    return deliveries.compute_filing_delays(read_table(spark, data_dir, "arrivals"))


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in code distributions between consecutive monthly files."""
    return deliveries.compute_distribution_drift(
        read_table(spark, data_dir, "arrivals")
    )
