"""Tests for reading arrival files by path prefix across formats and schemas."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from landfall import schemas
from landfall.plans.queries import enriched_arrivals
from landfall.sources.arrival_files import ArrivalFiles, MissingFieldError
from landfall.sources.landing import land_file, land_folder
from landfall.sources.lineage import summarize_deliveries
from tests.support import (
    NAN,
    create_arrow_table,
    assert_same_rows,
    to_sas_date,
    create_df,
    get_physical_plan,
)

TYPICAL_ROWS = [(20545.5, None, 4.0, 2.0, "LOS", "CA", 1980.0, "F")] * 2
EDGE_CASE_ROWS = [(NAN, -0.5, None, None, "", " ca ", 0.0, None)]


def deliver(path, records, schema=schemas.ARRIVAL_CORE):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, records), path)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_columns_are_matched_by_name(spark, tmp_path, file_format):
    df = create_df(spark, schemas.ARRIVAL_CORE, TYPICAL_ROWS)
    reordered_df = df.select(
        lit("x").alias("note"), *[name.upper() for name in df.columns[::-1]]
    )
    for name, delivery_df in (
        ("arrivals_1", df),
        ("arrivals_2", reordered_df),
        ("copy_1", df),
    ):
        delivery_df.write.save(str(tmp_path / name), file_format, header=True, sep=";")
    result_df = ArrivalFiles(
        spark, f"{tmp_path}/arrivals_", file_format, {"sep": ";"}
    ).read()
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df, TYPICAL_ROWS * 2)


def test_files_with_same_schema_share_scan_and_preserve_edge_case_values(
    spark, tmp_path
):
    folder = tmp_path / "year [2016] {a,b}"
    for name in (
        "a1.parquet",
        "a2/first.parquet",
        "a2/second.parquet",
        "a3/deep/er.parquet",
    ):
        deliver(folder / name, EDGE_CASE_ROWS)
    result_df = ArrivalFiles(spark, f"{folder}/a").read()
    assert get_physical_plan(result_df).count("FileScan") == 1
    assert_same_rows(result_df, EDGE_CASE_ROWS * 4)


def test_numeric_columns_are_cast_to_declared_type(spark, tmp_path):
    deliver(tmp_path / "a1.parquet", TYPICAL_ROWS)
    table = create_arrow_table(schemas.ARRIVAL_CORE, TYPICAL_ROWS)
    int_table = table.set_column(3, "i94visa", table["i94visa"].cast(pa.int64()))
    pq.write_table(int_table, tmp_path / "a2.parquet")
    assert_same_rows(ArrivalFiles(spark, f"{tmp_path}/a").read(), TYPICAL_ROWS * 2)


@pytest.mark.parametrize("prefix", ["absent", "empty"])
def test_raises_when_no_files_match_prefix(spark, tmp_path, prefix):
    (tmp_path / "empty_folder").mkdir()
    with pytest.raises(FileNotFoundError, match="No arrival file starts with"):
        ArrivalFiles(spark, f"{tmp_path}/{prefix}").read()


def test_missing_field_error_names_file_and_field(spark, tmp_path):
    for name in ("good", "very_good"):
        deliver(tmp_path / "a1" / f"{name}.parquet", TYPICAL_ROWS)
    assert_same_rows(ArrivalFiles(spark, f"{tmp_path}/a").read(), TYPICAL_ROWS * 2)
    deliver(tmp_path / "a1" / "short.parquet", TYPICAL_ROWS, schemas.ARRIVAL_CORE[:-1])
    with pytest.raises(MissingFieldError, match="short.parquet lacks gender"):
        ArrivalFiles(spark, f"{tmp_path}/a").read()


def write_part_files(folder, file_format, *dfs):
    """Write one part file per DataFrame, numbered as if produced by a single write."""
    folder.mkdir()
    for index, df in enumerate(dfs):
        staging_dir = folder.parent / f"outbox-{index}"
        df.coalesce(1).write.save(
            str(staging_dir), file_format, header=True, ignoreNullFields=False
        )
        shutil.copy(
            next(staging_dir.glob("part-*")), folder / f"part-{index:05d}.{file_format}"
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
@pytest.mark.parametrize("field", ["i94addr", "biryear"])
def test_missing_field_in_later_part_file_is_reported(
    spark, tmp_path, file_format, field
):
    df = create_df(spark, schemas.ARRIVAL_CORE, TYPICAL_ROWS)
    write_part_files(tmp_path / "a 1%+é", file_format, df, df.drop(field), df)
    with pytest.raises(
        MissingFieldError, match=f"é/part-00001.{file_format} lacks {field}$"
    ):
        ArrivalFiles(spark, f"{tmp_path}/a", file_format).read()


def test_csv_parts_with_different_column_order_are_matched_by_name(spark, tmp_path):
    df = create_df(spark, schemas.ARRIVAL_CORE, TYPICAL_ROWS)
    write_part_files(tmp_path / "a1", "csv", df, df.select(*df.columns[::-1]), df)
    assert_same_rows(
        ArrivalFiles(spark, f"{tmp_path}/a", "csv").read(), TYPICAL_ROWS * 3
    )


def test_landed_csv_chunks_share_header(spark, tmp_path):
    write_part_files(
        tmp_path / "inbox",
        "csv",
        create_df(spark, schemas.ARRIVAL_CORE, TYPICAL_ROWS * 4),
    )
    land_file(
        spark, f"{tmp_path}/inbox/part-00000.csv", f"{tmp_path}/a1", piece_bytes=100
    )
    assert_same_rows(
        ArrivalFiles(spark, f"{tmp_path}/a", "csv").read(), TYPICAL_ROWS * 4
    )


@pytest.mark.parametrize("count", [1, 201])
def test_read_uses_session_file_systems_regardless_of_file_count(
    spark, tmp_path, mounted, count
):
    for index in range(count):
        deliver(tmp_path / f"a{index}.parquet", TYPICAL_ROWS)
    assert ArrivalFiles(spark, f"{mounted}/a").read().count() == 2 * count


def test_backup_file_next_to_table_is_ignored(spark, sample_dir, tmp_path):
    for name in ("arrivals", "airports", "demographics", "temperatures"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    shutil.copy(tmp_path / "arrivals.parquet", tmp_path / "arrivals.parquet.bak")
    assert_same_rows(
        enriched_arrivals(spark, str(tmp_path)), enriched_arrivals(spark, sample_dir)
    )


def test_reads_deliveries_from_landing_area(spark, tmp_path):
    deliver(tmp_path / "inbox" / "a1.parquet", TYPICAL_ROWS)
    land_folder(spark, str(tmp_path / "inbox"), str(tmp_path / "area"))
    assert_same_rows(ArrivalFiles(spark, f"{tmp_path}/area/a").read(), TYPICAL_ROWS)


def test_lineage_is_derived_from_source_file(spark, tmp_path):
    def build_record(arrival_id, arrival_date):
        return {
            "arrival_id": arrival_id,
            "file_month": 3,
            "arrdate": arrival_date and to_sas_date(arrival_date),
        }

    deliveries = {
        "a 1+.snappy.parquet": [
            build_record(-1, "2016-03-01"),
            build_record(63, "2015-03-31"),
        ]
        * 2,
        "a2/x.parquet": [build_record(2**63 - 1, None)],
        "a2/y.parquet": [build_record(2**63 - 1, None), build_record(0, None)],
    }
    for name, records in deliveries.items():
        deliver(tmp_path / name, records, schemas.ARRIVALS)
    expected = [
        ("a 1+", 4, 2, date(2015, 3, 31), date(2016, 3, 1), 2),
        ("a2", 3, 2, None, None, 0),
    ]
    assert_same_rows(
        summarize_deliveries(ArrivalFiles(spark, f"{tmp_path}/a")), expected
    )
