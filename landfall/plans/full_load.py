"""Run a full load of the analytic table into a new Parquet directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.enrichment.analytic import REQUIRED_COLUMNS, enrich_arrivals
from landfall.enrichment.day_numbers import validate_day_numbers
from landfall.enrichment.lookups import Lookups
from landfall.quality.gates import require_no_nulls
from landfall.quality.headers import require_headers
from landfall.schemas import CLIMATE_YEAR
from landfall.session import run_concurrently
from landfall.sources.arrival_files import ArrivalFiles
from landfall.sources.landing import land_file
from landfall.sources.lookup_files import LookupFiles
from landfall.sources.tables import get_table_location
from landfall.storage.workspace import validate_outputs_absent, persist_parquet


def build_analytic_table(
    arrivals: DataFrame, lookups: Lookups, output: str, strict: bool = False
) -> DataFrame:
    """Enrich the arrivals, write them to `output`, and return the stored rows.

    Fails if `output` already exists. An invalid day number yields a null date or, if `strict`,
    fails the job before anything is written.
    """
    validate_outputs_absent(arrivals.sparkSession, output)
    if strict:
        validate_day_numbers(arrivals)
    return persist_parquet(enrich_arrivals(arrivals, lookups), output)


def build_from_tables(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run `build_analytic_table` on the arrivals and lookup tables in `data_dir`."""
    arrival_files = ArrivalFiles(
        spark, get_table_location(data_dir, "arrivals"), exact=True
    )
    inputs = run_concurrently(
        spark, [arrival_files.read, lambda: Lookups.from_tables(spark, data_dir)]
    )
    return build_analytic_table(*inputs, output)


def run_yearly_load(
    arrival_files: ArrivalFiles,
    lookup_files: LookupFiles,
    landing_area: str,
    output: str,
    climate_year: int = CLIMATE_YEAR,
    strict: bool = False,
    crlf: bool = False,
    check_headers: bool = False,
) -> DataFrame:
    """Copy the lookups to the landing area, build the table from the copies, and check for nulls.

    A failed step raises, skipping the remaining steps. Set `crlf` if the lookup files use CRLF
    line endings, and `check_headers` to validate their headers before copying.
    """
    spark = arrival_files.spark
    validate_outputs_absent(spark, output)
    if check_headers:
        require_headers(spark, lookup_files, crlf)
    landed_files = LookupFiles.in_folder(landing_area)
    run_concurrently(
        spark,
        [
            partial(land_file, spark, *paths)
            for paths in zip(lookup_files, landed_files)
        ],
    )
    read_lookups = partial(Lookups.from_csv, spark, landed_files, climate_year, crlf)
    arrivals, lookups = run_concurrently(spark, [arrival_files.read, read_lookups])
    analytic_df = build_analytic_table(arrivals, lookups, output, strict)
    require_no_nulls(analytic_df, REQUIRED_COLUMNS)
    return analytic_df
