"""Store the analytic table partitioned by arrival year and month, for post-load corrections.

Rows retain their arrival_id. Every change must pass a null check before it is published, and files
in unaffected partitions are not rewritten. A companion table stores the latest state of each
amended record.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from landfall.enrichment.analytic import REQUIRED_COLUMNS, enrich_arrivals
from landfall.enrichment.lookups import Lookups
from landfall.functions.dates import day_number_between, format_year_month
from landfall.operators.joins import join_lookup, measure
from landfall.operators.upsert import collect_partition_names
from landfall.plans.amendments import (
    key_by_arrival_id,
    merge_amendments,
    initialize_records,
)
from landfall.quality.gates import require_no_nulls
from landfall.schemas import ARRIVALS
from landfall.storage import files
from landfall.storage.versioned import (
    VersionedTable,
    rebalance_by_partition,
    create_empty_df,
)

_KEY = ("arrival_id",)
_OUT_OF_MONTH_COLUMN = "out_of_its_month"


def store_by_month(
    table: VersionedTable, arrivals: DataFrame, lookups: Lookups
) -> None:
    """Run the table's initial load. `arrivals` must include arrival_id and file_month."""
    table.require_new()
    _replace_months(
        table, _enrich_and_repartition(arrivals, lookups), [], _OUT_OF_MONTH_COLUMN
    )


def refresh_amended(
    table: VersionedTable, amendments: DataFrame, lookups: Lookups
) -> list[str]:
    """Rebuild each amended record's rows from its latest amendment; return the rewritten months.

    Batches may be replayed or arrive out of order; retry a batch if its refresh failed. Months
    whose rows are unchanged are not rewritten, so repeating a refresh is a no-op.
    """
    existing_df = table.read()
    amended_table = _amended_records_table(table)
    if not amended_table.version:
        initialize_records(amended_table, create_empty_df(table.spark, ARRIVALS))
    merge_amendments(amended_table, amendments)
    latest_records = measure(
        key_by_arrival_id(amended_table).matching(amendments.select(*_KEY).distinct())
    )
    amended_keys = latest_records.only(*_KEY)
    updated_df = enrich_arrivals(
        latest_records.rows.where(~col("withdrawn")), lookups, _KEY
    )
    stale_df = join_lookup(existing_df, amended_keys, _KEY, "semi")
    diff_df = (
        updated_df.withColumn("balance", lit(1))
        .unionByName(stale_df.withColumn("balance", lit(-1)))
        .groupBy(*updated_df.columns)
        .agg(F.sum("balance").alias("balance"))
        .where(col("balance") != 0)
    )
    months = diff_df.agg(collect_partition_names(_arrival_month())).first()[0]
    if months:
        unchanged_df = join_lookup(table.read(months), amended_keys, _KEY, "anti")
        if not amended_keys.fits_broadcast:
            unchanged_df = rebalance_by_partition(unchanged_df, _arrival_month())
        inserts_df = rebalance_by_partition(
            updated_df.where(_arrival_month().isin(months)), _arrival_month()
        )
        _replace_months(table, unchanged_df.unionByName(inserts_df), months)
    return months


def reload_period(
    table: VersionedTable,
    arrivals: DataFrame,
    lookups: Lookups,
    first: date,
    last: date,
) -> None:
    """Overwrite rows with arrival dates from `first` through `last` by re-enriching `arrivals`.

    If the period starts or ends mid-month, the other rows in that month are preserved. Amendments
    from earlier refreshes are reapplied.
    """
    if first > last:
        raise ValueError("The period ends before it starts")
    months = [name for name in table.folders if str(first)[:7] <= name <= str(last)[:7]]
    unchanged_df = table.read(months).where(~col("arrival_date").between(first, last))
    period_df = _apply_stored_amendments(table, arrivals).where(
        day_number_between("arrdate", first, last)
    )
    merged_df = _enrich_and_repartition(period_df, lookups).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    _replace_months(table, merged_df, months, _OUT_OF_MONTH_COLUMN)


def _amended_records_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, files.join_path(table.location, "_amended"))


def _apply_stored_amendments(table: VersionedTable, arrivals: DataFrame) -> DataFrame:
    if not (amended_table := _amended_records_table(table)).version:
        return arrivals
    amended_df = key_by_arrival_id(amended_table).read()
    unchanged_df = join_lookup(arrivals, amended_df.select(*_KEY), _KEY, "anti")
    return unchanged_df.unionByName(
        amended_df.where(~col("withdrawn")), allowMissingColumns=True
    )


def _enrich_and_repartition(arrivals: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich arrivals and distribute them to avoid writing small files across many months.

    Most records in a source file belong to that file's month and are written without a shuffle.
    Only late and misdated records are shuffled.
    """
    enriched_df = enrich_arrivals(arrivals, lookups, [*_KEY, "file_month"])
    if not lookups.fit_broadcast:
        enriched_df = rebalance_by_partition(enriched_df, _arrival_month())
        needs_shuffle = lit(False)
    else:
        needs_shuffle = ~month("arrival_date").eqNullSafe(col("file_month"))
    return enriched_df.withColumn(_OUT_OF_MONTH_COLUMN, needs_shuffle).drop(
        "file_month"
    )


def _replace_months(
    table: VersionedTable,
    rows: DataFrame,
    months: list[str],
    shuffle_flag_col: str | None = None,
) -> None:
    staged = table.write(rows, _arrival_month(), shuffle_flag_col)
    other_months = table.folders.keys() - months
    snapshot_df = (
        staged.rows.unionByName(table.read(other_months))
        if other_months
        else staged.rows
    )
    require_no_nulls(snapshot_df, REQUIRED_COLUMNS)
    table.publish(staged, replacing=months)


def _arrival_month() -> Column:
    return format_year_month("arrival_date")
