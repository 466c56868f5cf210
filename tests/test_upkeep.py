"""Tests for daily table compaction and warehouse loads."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, make_date, rand

from landfall import schemas
from landfall.enrichment.sql import ANALYTIC_ROWS
from landfall.plans.compaction import compact, summarize_monthly_files
from landfall.plans.daily_load import Filings, load_filings
from landfall.plans.queries import build_warehouse_tables
from landfall.plans.warehouse import Warehouse
from landfall.quality.gates import QualityError
from landfall.storage.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    create_df,
    collect_rows,
)
from tests.worked_example import build_arrival_record


class LossyTable(VersionedTable):
    """A table that simulates data loss by keeping only one row per write."""

    def write(self, df, partition):
        return super().write(df.limit(1), partition)


def test_compaction_preserves_rows_and_allows_reloads(spark, tmp_path, example_lookups):
    records = [
        build_arrival_record(
            n, f"201{5 + n % 2}-01-01", dtadfile=f"2016010{1 + n // 2}"
        )
        for n in range(4)
    ]
    arrivals = create_df(spark, schemas.ARRIVALS, records)
    location = str(tmp_path)
    daily_filings = [Filings.of_day(date(2016, 1, day)) for day in (1, 2)]
    for filings in daily_filings:
        load_filings(
            VersionedTable(spark, location), arrivals, example_lookups, filings
        )
    with pytest.raises(QualityError, match="are not its 4 stored ones"):
        compact(LossyTable(spark, location))

    table = VersionedTable(spark, location)
    original_rows = collect_rows(table.read())
    for _ in range(2):
        compact(table)
    assert table.version == 3 and len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), original_rows)
    # Output from the two loads and the failed compaction is listed as unused but not deleted.
    assert len(table.unused_folders()) == 3

    load_filings(
        table, arrivals.where("arrival_id > 0"), example_lookups, daily_filings[0]
    )
    load_counts_df = table.read().groupBy("load_name").count()
    assert_same_rows(
        load_counts_df, [(daily_filings[0].name, 1), (daily_filings[1].name, 2)]
    )


def test_compaction_splits_large_month_by_target_file_size(spark, tmp_path):
    df = spark.range(60_000).select(
        lit(date(2016, 1, 1)).alias("arrival_date"),
        lit(None).cast("date").alias("departure_date"),
        date_from_unix_date((col("id") % 20).cast("int")).alias("filing_date"),
        rand(1).alias("noise"),
    )
    table = VersionedTable(spark, str(tmp_path))
    table.publish(table.write(df, col("filing_date")))
    compact(table, file_bytes=100_000)
    [summary] = summarize_monthly_files(table).collect()
    assert (summary.stored_rows, summary.open_rows, summary.filing_days) == (
        60_000,
        60_000,
        20,
    )
    assert 1 < summary.data_files <= 1 + summary.stored_bytes // 100_000
    assert not table.unused_folders()


def test_compaction_writes_one_file_per_task_without_sorting(
    spark, tmp_path, default_writers
):
    month = (col("id") % 12 + 1).cast("int")
    arrival_date = make_date(lit(2016), month, lit(1)).alias("arrival_date")
    df = spark.range(240).select("id", arrival_date)
    table = VersionedTable(spark, str(tmp_path))
    table.publish(table.write(df, "load"))
    with executed_plans(spark) as plans:
        compact(table)
    task_ids = [path.rpartition("/part-")[2][:5] for path in table.read().inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 12
    [write_plan] = [plan for plan in plans if "WriteFiles" in plan]
    assert "Sort" not in write_plan
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_warehouse_matches_analytic_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    joined_df = build_warehouse_tables(spark, data_dir)
    assert_matches_sql(
        joined_df.drop("visit_id", "origin_id", "state_id"), data_dir, ANALYTIC_ROWS
    )
    states_df = spark.table("states").drop("state_id")
    assert states_df.count() == states_df.distinct().count()


def test_warehouse_surrogate_keys_are_stable_and_validated(
    spark, tmp_path, example_lookups
):
    records = [
        build_arrival_record(1, "2016-01-05"),
        build_arrival_record(2, "2016-04-05", i94addr="ZZ"),
        build_arrival_record(3, "2016-06-05"),
    ]
    arrivals = create_df(spark, schemas.ARRIVALS, records)
    warehouse = Warehouse(spark, str(tmp_path))

    def load_months(first_month, last_month):
        period = date(2016, first_month, 1), date(2016, last_month, 28)
        warehouse.load(arrivals, example_lookups, *period)
        return set(collect_rows(warehouse.joined()))

    rows_through_january = load_months(1, 1)
    rows_through_may = load_months(2, 5)
    assert (
        rows_through_january < rows_through_may == load_months(1, 1)
        and len(rows_through_may) == 3
    )
    assert [spark.table(name).count() for name in ("origins", "states")] == [2, 2]
    with pytest.raises(ValueError, match="overlaps"):
        load_months(5, 6)

    states_table = VersionedTable(spark, f"{tmp_path}/states")
    states_table.publish(states_table.write(states_table.read(), "copied"))
    with pytest.raises(
        QualityError, match="Table states fails the check repeated_ids with 2"
    ):
        load_months(6, 6)
    assert spark.table("visits").count() == 3
