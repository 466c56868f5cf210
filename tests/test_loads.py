"""Tests for load guarantees: restartability, idempotency, atomicity and incremental writes."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from landfall import schemas
from landfall.operators.hot_keys import HOT_KEY_ROWS_SETTING
from landfall.plans import amendments, by_month, daily_load, temperature_history
from landfall.plans.daily_load import Filings, load_filings
from landfall.plans.monthly_load import MonthlyLoad
from landfall.plans.sql import MERGED_RECORDS
from landfall.quality.gates import QualityError
from landfall.sources.arrival_files import ArrivalFiles
from landfall.sources.tables import read_updated_lookup, read_table, read_tables
from landfall.storage.keyed import read_current_snapshot
from landfall.storage.versioned import VersionedTable
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    create_df,
    collect_rows,
)
from tests.worked_example import build_arrival_record


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def crash_after_publishes(table: VersionedTable, after: int = 0) -> VersionedTable:
    """Return a handle to `table` that publishes `after` times, then crashes before the next."""
    last_version = table.version + after

    class CrashingTable(VersionedTable):
        def publish(self, *args, **kwargs):
            if self.version == last_version:
                raise SimulatedCrash
            super().publish(*args, **kwargs)

    return CrashingTable(table.spark, table.location)


def amendment(amendment_id: int, record: dict, kind: str = "U") -> dict:
    issued_at = datetime(2017, 1, amendment_id, tzinfo=UTC)
    return {
        "amendment_id": amendment_id,
        "issued_at": issued_at,
        "change_kind": kind,
        **record,
    }


def test_monthly_load_resumes_in_order_without_duplicates(
    spark, table, example_lookups, tmp_path
):
    for month in (1, 2, 10):
        records = [build_arrival_record(month, f"2016-01-{month:02d}")] * 2
        pq.write_table(
            create_arrow_table(schemas.ARRIVALS, records), tmp_path / f"a_{month}"
        )
    deliveries = ArrivalFiles(spark, f"{tmp_path}/a_")
    with pytest.raises(SimulatedCrash):
        MonthlyLoad(
            deliveries, example_lookups, crash_after_publishes(table, after=1)
        ).run()

    load = MonthlyLoad(
        deliveries, example_lookups, VersionedTable(spark, table.location)
    )
    assert_same_rows(
        load.status(), [("a_1", 2, 2, 1), ("a_2", 2, 0, None), ("a_10", 2, 0, None)]
    )
    assert load.run() == ["a_2", "a_10"]
    assert load.run() == [] and load.table.version == 3
    assert_same_rows(
        load.status(), [("a_1", 2, 2, 1), ("a_2", 2, 2, 2), ("a_10", 2, 2, 2)]
    )


def test_daily_load_replaces_only_its_own_rows(
    spark, table, example_lookups, monkeypatch
):
    filing_dates = ["20160101", "20160102", "20160102"]
    records = [
        build_arrival_record(n, "2016-01-01", dtadfile=filing_date)
        for n, filing_date in enumerate(filing_dates)
    ]
    first_day, second_day = (Filings.of_day(date(2016, 1, n)) for n in (1, 2))

    def run_load(num_records: int, filings: Filings) -> None:
        arrivals_df = create_df(spark, schemas.ARRIVALS, records[:num_records])
        load_filings(table, arrivals_df, example_lookups, filings)

    run_load(2, first_day)
    first_day_files = table.read().inputFiles()
    run_load(2, second_day)
    run_load(3, second_day)
    with pytest.raises(ValueError, match="overlaps"):
        run_load(3, Filings("january", date(2016, 1, 2), date(2016, 1, 31)))
    monkeypatch.setattr(daily_load, "REQUIRED_COLUMNS", ["departure_date"])
    with pytest.raises(QualityError):
        run_load(2, second_day)

    counts_df = (
        read_current_snapshot(spark, table.location).groupBy("load_name").count()
    )
    assert_same_rows(counts_df, [(first_day.name, 1), (second_day.name, 2)])
    assert table.read([first_day.name]).inputFiles() == first_day_files


def test_merge_amendments_handles_late_duplicate_and_failed_batches(
    spark, table, odd_dir
):
    arrivals_df, amendments_df = read_tables(spark, odd_dir, "arrivals", "amendments")
    amendments.initialize_records(table, arrivals_df)
    initial_rows = collect_rows(table.read())
    with pytest.raises(SimulatedCrash):
        amendments.merge_amendments(crash_after_publishes(table), amendments_df)
    assert_same_rows(read_current_snapshot(spark, table.location), initial_rows)

    is_recent = col("issued_at") >= "2016-09-01"
    for batch_df in (
        amendments_df.where(is_recent),
        amendments_df.where(~is_recent),
        amendments_df.where(is_recent),
    ):
        amendments.merge_amendments(table, batch_df)
    assert table.version == 3
    assert_matches_sql(amendments.get_current_records(table), odd_dir, MERGED_RECORDS)


@pytest.mark.parametrize("records", [100, 100_000])
def test_single_amendment_writes_one_row_regardless_of_table_size(
    spark, table, records
):
    ids_df = spark.range(records).toDF("arrival_id")
    amendments.initialize_records(table, ids_df.to(schemas.ARRIVALS))
    initial_folders = dict(table.folders)
    amendments_df = create_df(
        spark, schemas.AMENDMENTS, [amendment(1, {"arrival_id": 7}, "D")]
    )
    amendments.merge_amendments(table, amendments_df)
    assert initial_folders.items() <= table.folders.items()
    assert table.read(table.folders.keys() - initial_folders.keys()).count() == 1
    assert amendments.get_current_records(table).count() == records - 1


@pytest.mark.parametrize("records", [2_000, 8_000])
def test_rows_per_write_task_stay_bounded_as_input_grows(
    spark, table, configure, records
):
    configure(HOT_KEY_ROWS_SETTING, 100)
    ids_df = spark.range(0, records << 14, 1 << 14).toDF("arrival_id")
    amendments.initialize_records(table, ids_df.to(schemas.ARRIVALS))
    rows_per_file = [
        count
        for _, count in collect_rows(
            table.read().groupBy("_metadata.file_path").count()
        )
    ]
    assert sum(rows_per_file) == records and max(rows_per_file) < 600


def test_late_records_do_not_create_one_file_per_task(spark, table, example_lookups):
    records = [
        build_arrival_record(n, f"2016-0{n % 2 * 3 + 1}-01", file_month=4)
        for n in range(40)
    ]
    arrivals_df, read_counter = with_read_counter(
        create_df(spark, schemas.ARRIVALS, records).repartition(4, "arrival_id")
    )
    by_month.store_by_month(table, arrivals_df, example_lookups)
    assert read_counter.value == len(records) and not table.unused_folders()
    assert len(table.read(["2016-01"]).inputFiles()) == 1
    assert [table.read([month]).count() for month in ("2016-01", "2016-04")] == [20, 40]


def test_refresh_rewrites_only_changed_month_partitions(spark, table, example_lookups):
    records = [
        build_arrival_record(1, "2016-01-05"),
        build_arrival_record(2, "2016-04-05"),
        build_arrival_record(3, "2015-01-05"),
    ]
    by_month.store_by_month(
        table, create_df(spark, schemas.ARRIVALS, records), example_lookups
    )
    january_folder = table.folders["2016-01"]
    changes = [
        amendment(1, records[0]),
        amendment(2, build_arrival_record(2, "2016-06-05")),
        amendment(3, {"arrival_id": 3}, "D"),
    ]
    amendments_df = create_df(spark, schemas.AMENDMENTS, changes)

    rewritten_months = by_month.refresh_amended(table, amendments_df, example_lookups)
    assert rewritten_months == ["2015-01", "2016-04", "2016-06"]
    assert (
        table.folders.keys() == {"2016-01", "2016-06"}
        and table.folders["2016-01"] == january_folder
    )
    expected = [(1, date(2016, 1, 5)), (2, date(2016, 6, 5)), (2, date(2016, 6, 5))]
    assert_same_rows(table.read().select("arrival_id", "arrival_date"), expected)
    assert by_month.refresh_amended(table, amendments_df, example_lookups) == []


def test_stale_amendment_and_reload_do_not_restore_deleted_record(
    spark, table, example_lookups
):
    arrivals_df = create_df(
        spark,
        schemas.ARRIVALS,
        [build_arrival_record(1, "2016-01-05"), build_arrival_record(2, "2016-01-06")],
    )
    by_month.store_by_month(table, arrivals_df, example_lookups)
    newer_batch = [
        amendment(8, build_arrival_record(2, "2016-01-20")),
        amendment(9, {"arrival_id": 1}, "D"),
    ]
    older_batch = [
        amendment(1, build_arrival_record(1, "2016-01-07")),
        amendment(2, build_arrival_record(2, "2016-01-08")),
    ]
    for batch in (newer_batch, older_batch):
        by_month.refresh_amended(
            table, create_df(spark, schemas.AMENDMENTS, batch), example_lookups
        )
    by_month.reload_period(
        table, arrivals_df, example_lookups, date(2016, 1, 1), date(2016, 1, 6)
    )
    assert_same_rows(
        table.read().select("arrival_id", "arrival_date"), [(2, date(2016, 1, 20))]
    )


def test_reload_overwrites_period_only_after_quality_checks_pass(
    spark, table, example_lookups, monkeypatch
):
    arrival_dates = ["2015-01-20", "2016-01-09", "2016-01-10", "2017-01-05"]
    original_df = create_df(
        spark,
        schemas.ARRIVALS,
        [
            build_arrival_record(n, arrival_date)
            for n, arrival_date in enumerate(arrival_dates)
        ],
    )
    after = original_df.where("arrival_id < 3").withColumn("i94addr", lit("NY"))
    by_month.store_by_month(table, original_df, example_lookups)
    unaffected_folder = table.folders["2015-01"]
    period = (date(2016, 1, 10), date(2017, 6, 30))
    for _ in range(2):
        by_month.reload_period(table, after, example_lookups, *period)
    monkeypatch.setattr(by_month, "REQUIRED_COLUMNS", ["departure_date"])
    with pytest.raises(QualityError):
        by_month.reload_period(table, original_df, example_lookups, *period)

    snapshot_df = read_current_snapshot(spark, table.location).select(
        "arrival_id", "stay_state"
    )
    assert_same_rows(snapshot_df, [(0, "CA"), (1, "CA"), (2, "NY")])
    assert table.folders["2015-01"] == unaffected_folder


def test_merge_edition_is_atomic_and_idempotent(spark, table, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "temperatures")
    edition_df = read_updated_lookup(spark, odd_dir, "temperature_lines")
    temperature_history.initialize_history(table, history_df)
    with pytest.raises(SimulatedCrash):
        temperature_history.merge_edition(
            crash_after_publishes(table), edition_df, str(tmp_path / "failed")
        )
    assert_same_rows(
        read_current_snapshot(spark, table.location).drop("status"), history_df
    )

    snapshots = []
    for name in ("once", "twice"):
        temperature_history.merge_edition(table, edition_df, str(tmp_path / name))
        snapshots.append(table.read().drop("status"))
    assert_same_rows(*snapshots)
    reject_condition = (
        "malformed OR concat(dt, city, country, latitude, longitude) IS NULL"
    )
    assert not edition_df.where(reject_condition).isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "once")), edition_df.where(reject_condition)
    )
