"""Readers for typed input tables, stored as `<name>.parquet` files or folders in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.sources.lookup_files import LINE_TABLES, parse_lines
from landfall.storage import files


def get_table_location(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema to avoid schema inference."""
    return spark.read.schema(schema).parquet(files.escape_glob(location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, get_table_location(data_dir, name), schemas.TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_updated_lookup(
    spark: SparkSession, data_dir: str, line_table: str
) -> DataFrame:
    """Read an updated lookup from a table of raw CSV lines and parse it into typed rows."""
    return parse_lines(read_table(spark, data_dir, line_table), LINE_TABLES[line_table])
