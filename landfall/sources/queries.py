"""Queries that run the source readers on raw lines and files stored as tables in a data folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.sources.inference import infer_column_types
from landfall.sources.lookup_files import LINE_TABLES
from landfall.sources.sas_inbox import IngestionResult, ingest_sas_files
from landfall.sources.tables import read_updated_lookup, read_table
from landfall.storage.workspace import materialize, new_temp_location


def read_airports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the airports CSV into typed rows, flagging malformed lines."""
    return _import_line_table(spark, data_dir, "airport_lines")


def read_demographics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the demographics CSV into typed rows, flagging malformed lines."""
    return _import_line_table(spark, data_dir, "demographic_lines")


def read_temperatures_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the temperatures CSV into typed rows, flagging malformed lines."""
    return _import_line_table(spark, data_dir, "temperature_lines")


def infer_lookup_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in the three lookup files."""
    report_dfs = [
        infer_column_types(read_table(spark, data_dir, table_name), layout).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, layout in LINE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def ingest_sas_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of all valid SAS files, skipping duplicate files."""
    return _ingest_sas_files(spark, data_dir).records


def sas_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SAS file's status (loaded, damaged, incomplete or repeated) and record count."""
    return _ingest_sas_files(spark, data_dir).report


def _ingest_sas_files(spark: SparkSession, data_dir: str) -> IngestionResult:
    return ingest_sas_files(
        read_table(spark, data_dir, "sas_files"),
        new_temp_location(spark, "sas-records"),
    )


def _import_line_table(
    spark: SparkSession, data_dir: str, line_table: str
) -> DataFrame:
    """Materialize the parsed rows with `malformed_text`, then return them without that column."""
    return materialize(
        read_updated_lookup(spark, data_dir, line_table), line_table
    ).drop("malformed_text")
