"""Tests for the streaming jobs, covering restarts with late and duplicate records."""

from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall import schemas
from landfall.storage.keyed import read_current_snapshot
from landfall.storage.versioned import VersionedTable
from landfall.streaming import amendments, arrivals, counts
from landfall.streaming.runtime import Progress, await_all, read_parquet_stream
from tests.support import (
    NAN,
    create_arrow_table,
    assert_same_rows,
    to_sas_date,
    create_df,
)
from tests.worked_example import build_arrival_record


class FileStreamSource:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._numbers = count()

    def deliver(self, *batches: list[dict]):
        """Write one file per batch and return a new stream over all files written so far."""
        for records in batches:
            path = self._folder / f"{next(self._numbers)}.parquet"
            pq.write_table(create_arrow_table(self._schema, records), path)
        return read_parquet_stream(
            self._spark, str(self._folder), self._schema, files_per_batch=1
        )


@pytest.fixture
def arrival_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "arrivals", schemas.ARRIVALS)


@pytest.fixture
def amendment_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "amendments", schemas.AMENDMENTS)


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"), state_partitions=2)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def amendment(amendment_id: int, arrival_id: int, issued_at_iso: str, **fields) -> dict:
    issued_at = datetime.fromisoformat(issued_at_iso).replace(tzinfo=UTC)
    return {
        "amendment_id": amendment_id,
        "arrival_id": arrival_id,
        "issued_at": issued_at,
        **fields,
    }


def test_enrichment_appends_each_file_once(
    spark, arrival_feed, example_lookups, output, progress
):
    runs = [
        build_arrival_record(1, "2016-04-01"),
        build_arrival_record(2, "2016-02-01"),
    ], [build_arrival_record(3, "1990-01-01")] * 2
    for records in runs:
        stream = arrival_feed.deliver(records)
        await_all(arrivals.start_enrichment(stream, example_lookups, output, progress))
    stored_df = read_current_snapshot(spark, output).select(
        "arrival_id", "origin_avg_temperature"
    )
    assert_same_rows(stored_df, [(1, 12.0), (1, 15.5), (3, 18.0), (3, 18.0)])


def test_enrichment_without_broadcasts(
    spark, arrival_feed, example_lookups, output, progress, as_if_large
):
    stream = arrival_feed.deliver(
        [
            build_arrival_record(1, "2016-01-01"),
            build_arrival_record(2, "2016-01-01", i94addr="ZZ"),
        ]
    )
    await_all(arrivals.start_enrichment(stream, example_lookups, output, progress))
    stored_df = read_current_snapshot(spark, output).select(
        "arrival_id", "avg_population"
    )
    assert_same_rows(stored_df, [(1, 80.0), (2, None)])


def test_deduplicates_across_restarts(spark, arrival_feed, output, progress):
    original_conf = spark.conf.getAll
    first = build_arrival_record(1, "2016-04-01")
    second = build_arrival_record(2, "2016-04-01")
    id_only = {"arrival_id": 3}
    for records in ([first, first, id_only], [id_only, second, first]):
        await_all(
            arrivals.start_deduplication(
                arrival_feed.deliver(records), output, progress
            )
        )
    assert_same_rows(
        read_current_snapshot(spark, output).select("arrival_id"), [(1,), (2,), (3,)]
    )
    assert spark.conf.getAll == original_conf


def test_null_validation_quarantines_invalid_rows_and_continues(
    spark, arrival_feed, tmp_path, progress
):
    table_paths = str(tmp_path / "passed"), str(tmp_path / "quarantined")
    invalid_records = [
        {"arrival_id": 1, "arrdate": NAN},
        build_arrival_record(2, "2016-01-01", i94addr=None),
    ]
    for records in (
        invalid_records,
        [build_arrival_record(3, "2016-01-01", i94port="")] * 2,
    ):
        await_all(
            *arrivals.start_null_validation(
                arrival_feed.deliver(records), *table_paths, progress
            )
        )
    valid_df, quarantined_df = (
        read_current_snapshot(spark, path) for path in table_paths
    )
    assert_same_rows(quarantined_df.select("arrival_id"), [(1,), (2,)])
    assert_same_rows(
        arrivals.summarize_null_validation(valid_df, quarantined_df),
        [(None, 2, 2, 1, 1, 2)],
    )


def test_weekly_counts_recover_from_crash_after_publish(
    spark, arrival_feed, output, progress
):
    class CrashingTable(VersionedTable):
        def publish(self, *args, **kwargs):
            super().publish(*args, **kwargs)
            raise RuntimeError("stopped before the progress was saved")

    initial_records = [
        build_arrival_record(1, "2016-01-03", i94visa=1.0),
        build_arrival_record(2, "2016-01-04", i94visa=3.0),
    ]
    crashing_table = CrashingTable(spark, output)
    with pytest.raises(StreamingQueryException, match="before the progress was saved"):
        await_all(
            counts.start_weekly_port_counts(
                arrival_feed.deliver(initial_records), crashing_table, progress
            )
        )

    late_records = [build_arrival_record(3, "2015-12-28"), {"arrival_id": 4}]
    table = VersionedTable(spark, output)
    await_all(
        counts.start_weekly_port_counts(
            arrival_feed.deliver(late_records), table, progress
        )
    )
    expected = [
        ("LOS", date(2015, 12, 28), 2, 1, 0, 0),
        ("LOS", date(2016, 1, 4), 1, 0, 0, 1),
    ]
    assert_same_rows(table.read(), expected)


def test_small_micro_batch_is_written_as_single_file(
    spark, arrival_feed, output, progress
):
    stream = arrival_feed.deliver(
        [build_arrival_record(n, "2016-05-01", i94port=str(n)) for n in range(20)]
    )
    table = VersionedTable(spark, output)
    await_all(counts.start_weekly_port_counts(stream, table, progress))
    assert len(table.read().inputFiles()) == 1


def test_ranking_is_refreshed_after_every_batch(spark, arrival_feed, output, progress):
    demographics = create_df(
        spark, schemas.DEMOGRAPHICS, [{"state_code": "NY", "foreign_born": 7}]
    )
    table = VersionedTable(spark, output)
    may = date(2016, 5, 1)
    expected_rankings = {
        ("TX", "NY", "CA"): [(may, 1, "CA", 1, None), (may, 2, "NY", 1, 7.0)],
        ("TX", None, None): [(may, 1, "TX", 2, None), (may, 2, "CA", 1, None)],
    }
    for states, expected in expected_rankings.items():
        stream = arrival_feed.deliver(
            [build_arrival_record(0, "2016-05-31", i94addr=state) for state in states]
        )
        await_all(
            counts.start_top_states(stream, demographics, table, progress, places=2)
        )
        assert_same_rows(table.read(), expected)


def test_older_amendment_is_counted_but_does_not_overwrite_latest(
    spark, amendment_feed, output, progress
):
    withdrawal = amendment(5, 1, "2016-06-01", change_kind="D")
    runs = (
        [withdrawal, amendment(7, 2, "2016-06-01", gender="F")],
        [
            withdrawal,
            amendment(9, 1, "2016-05-01"),
            amendment(8, 2, "2016-06-01", gender="M"),
        ],
    )
    table = VersionedTable(spark, output)
    for records in runs:
        stream = amendment_feed.deliver(records)
        await_all(amendments.start_latest_amendments(stream, table, progress))
    columns = "arrival_id", "amendment_id", "withdrawn", "amendment_count", "gender"
    stored_df = read_current_snapshot(spark, output)
    assert_same_rows(
        stored_df.select(*columns), [(1, 5, True, 2, None), (2, 8, False, 2, "M")]
    )


def test_departure_join_matches_regardless_of_stream_order(
    spark, arrival_feed, amendment_feed, output, progress
):
    departure = {"depdate": to_sas_date("2016-01-11")}
    boundary_amendment = amendment(10, 1, "2016-06-29T23:59:59", **departure)
    unmatched_amendments = [
        amendment(11, 1, "2016-06-30", **departure),
        amendment(12, 1, "2015-12-31T23:59:59", **departure),
        amendment(13, 1, "2016-02-01", change_kind="D", **departure),
        amendment(14, 1, "2016-02-01", depdate=to_sas_date("2015-12-31")),
        amendment(15, 3, "2016-02-01", **departure),
    ]
    first, second, departed = (build_arrival_record(n, "2016-01-01") for n in (1, 2, 3))
    runs = (
        ([first, departed | departure], [amendment(20, 2, "2016-01-01", **departure)]),
        (
            [first, second],
            [boundary_amendment, boundary_amendment, *unmatched_amendments],
        ),
    )
    for arrival_batch, amendment_batch in runs:
        streams = arrival_feed.deliver(arrival_batch), amendment_feed.deliver(
            amendment_batch
        )
        await_all(amendments.start_departure_join(*streams, output, progress))
    expected_stay = date(2016, 1, 1), date(2016, 1, 11), 10
    assert_same_rows(
        read_current_snapshot(spark, output),
        [(10, 1, *expected_stay), (20, 2, *expected_stay)],
    )
