"""Tests for reading SAS7BDAT source files."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.plans.conversion import convert_to_parquet
from landfall.sources import sas
from landfall.sources.arrival_files import ArrivalFiles
from landfall.sources.sas_inbox import ingest_sas_files
from landfall.storage import files
from tests.sas_files import HEADER_BYTES, PAGE_BYTES, build_sas_file
from tests.support import assert_same_rows, create_df, collect_rows

COLUMN_WIDTHS = dict.fromkeys(schemas.CORE_FIELDS) | {
    "i94port": 3,
    "i94addr": 4,
    "gender": 1,
}

RECORDS = [
    (20000.5 + n, None, 4.0, 2.0, f"Ö{n % 100}", [" NY", None][n % 2], -1.0, "F")
    for n in range(600)
]


@pytest.mark.parametrize(
    "order, range_bytes", [("<", 1500), (">", HEADER_BYTES + PAGE_BYTES)]
)
@pytest.mark.parametrize("compressed", [False, True])
def test_byte_range_reads_return_each_row_once(
    spark, tmp_path, order, range_bytes, compressed
):
    path = tmp_path / "month.sas7bdat"
    path.write_bytes(build_sas_file(COLUMN_WIDTHS, RECORDS, order, compressed))
    assert list(pd.read_sas(path)["arrdate"]) == [record[0] for record in RECORDS]

    source = files.get_file_status(spark, str(path))
    df = sas.read_sas(spark, [source], schemas.ARRIVAL_CORE, range_bytes)
    # Each task that decodes rows writes them to a separate file.
    assert len(df.inputFiles()) > 5
    assert_same_rows(df.drop(sas.PATH_COLUMN), RECORDS)


def test_converts_files_of_any_size_and_layout(spark, tmp_path, mounted):
    reordered_widths = {"note": 2} | {
        name.upper(): COLUMN_WIDTHS[name] for name in reversed(COLUMN_WIDTHS)
    }
    contents = {
        "a_empty": build_sas_file(COLUMN_WIDTHS, [], "<"),
        "a_short": build_sas_file(COLUMN_WIDTHS, RECORDS[:3], "<"),
        "a_turned": build_sas_file(
            reordered_widths, [("x", *record[::-1]) for record in RECORDS[3:]], ">"
        ),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.sas7bdat").write_bytes(content)
    source_files = ArrivalFiles(spark, f"{mounted}/a_", sas.FORMAT)
    stored_df = convert_to_parquet(
        source_files, str(tmp_path / "output"), schemas.CORE_FIELDS
    )
    assert_same_rows(stored_df, RECORDS)


@pytest.mark.parametrize("batch_rows", [3, 55])
def test_batch_boundaries_need_not_align_with_byte_ranges(
    spark, tmp_path, monkeypatch, batch_rows
):
    monkeypatch.setattr(sas, "BATCH_ROWS", batch_rows)
    (tmp_path / "month").write_bytes(build_sas_file(COLUMN_WIDTHS, RECORDS, "<"))
    source = files.get_file_status(spark, str(tmp_path / "month"))
    df = sas.read_sas(spark, [source], schemas.ARRIVAL_CORE, PAGE_BYTES)
    assert_same_rows(df.drop(sas.PATH_COLUMN), RECORDS)


@pytest.mark.parametrize("names", [["gender", "arrdate"], ["i94addr"], ["biryear"]])
def test_supports_column_pruning(spark, tmp_path, names):
    (tmp_path / "month").write_bytes(
        build_sas_file(COLUMN_WIDTHS, RECORDS, ">", compressed=True)
    )
    source = files.get_file_status(spark, str(tmp_path / "month"))
    schema = StructType([schemas.ARRIVAL_CORE[name] for name in names])
    df = sas.read_sas(spark, [source], schema, source.size // 2).drop(sas.PATH_COLUMN)
    column_indices = [list(COLUMN_WIDTHS).index(name) for name in names]
    assert_same_rows(
        df, [tuple(record[i] for i in column_indices) for record in RECORDS]
    )


def test_rejects_corrupt_files(spark, tmp_path):
    # Both files are synthetic and intentionally corrupt.
    (tmp_path / "cut.sas7bdat").write_bytes(
        build_sas_file(COLUMN_WIDTHS, RECORDS, "<")[:-PAGE_BYTES]
    )
    (tmp_path / "text.sas7bdat").write_text("no SAS here" * 100)
    with pytest.raises(Exception, match="is cut short"):
        ArrivalFiles(spark, f"{tmp_path}/cut", sas.FORMAT).read().count()
    with pytest.raises(ValueError, match="not a readable SAS7BDAT file"):
        ArrivalFiles(spark, f"{tmp_path}/text", sas.FORMAT).read()


def test_rejects_file_with_fewer_rows_than_declared(spark, tmp_path):
    # Zero out the last page to drop its rows without changing the file size.
    content = build_sas_file(COLUMN_WIDTHS, RECORDS, "<")[:-PAGE_BYTES] + bytes(
        PAGE_BYTES
    )
    (tmp_path / "short.sas7bdat").write_bytes(content)
    with pytest.raises(
        ValueError, match="short.sas7bdat announces 600 rows but holds 555"
    ):
        ArrivalFiles(spark, f"{tmp_path}/short", sas.FORMAT).read()


def test_byte_range_reads_of_sample_files_match_pandas(spark, large_dir, tmp_path):
    """Check one file per sender: uncompressed and both compression types, 32-bit and 64-bit."""
    for sample in pq.read_table(f"{large_dir}/sas_files.parquet")[:4].to_pylist():
        path = tmp_path / sample["file_name"]
        path.write_bytes(sample["content"])
        source = files.get_file_status(spark, str(path))
        expected_pdf = pd.read_sas(path, encoding="infer")
        schema = sas.read_sas_metadata(spark, [source])[source.path].schema
        df = sas.read_sas(spark, [source], schema, source.size // 4).drop(
            sas.PATH_COLUMN
        )
        assert_same_rows(
            df,
            expected_pdf.astype(object)
            .where(expected_pdf.notna(), None)
            .values.tolist(),
        )


def test_ingestion_skips_duplicate_and_invalid_files(spark, tmp_path):
    # All files are synthetic, and the last three are intentionally corrupt.
    valid_content = build_sas_file(COLUMN_WIDTHS, RECORDS, ">", compressed=True)
    incomplete_widths = dict(list(COLUMN_WIDTHS.items())[1:])
    contents_by_result = {
        ("loaded", 600): valid_content,
        ("repeated", 600): valid_content,
        ("loaded", 0): build_sas_file(COLUMN_WIDTHS, [], "<"),
        ("incomplete", 0): build_sas_file(incomplete_widths, [RECORDS[0][1:]], "<"),
    }
    file_contents = [
        *contents_by_result.values(),
        valid_content[:-10],
        b"plain text",
        None,
    ]
    inbox_df = create_df(
        spark, schemas.SAS_FILES, [(n, f"f{n}", c) for n, c in enumerate(file_contents)]
    )
    records_df, report_df = ingest_sas_files(inbox_df, str(tmp_path / "records"))
    assert_same_rows(
        records_df.select("file_id", *COLUMN_WIDTHS),
        [(0, *record) for record in RECORDS],
    )
    results = collect_rows(report_df.orderBy("file_id").select("status", "records"))
    assert results == [*contents_by_result, *[("damaged", 0)] * 3]
