"""Tests for copying files to the landing area and reading lookup files from it."""

import gzip
from pathlib import Path

import pytest

from landfall.sources.byte_ranges import FileAccess
from landfall.sources.landing import (
    resolve_current_copy,
    land_file,
    land_folder,
    list_landed,
)
from landfall.sources.lookup_files import TEMPERATURES_CSV, parse_lines, read_lines
from tests.support import assert_same_rows, collect_rows

# Synthetic edge cases: invalid UTF-8, mixed line endings, a long line and no trailing newline.
EDGE_CASE_BYTES = (
    b'\xef\xbb\xbf a,"b" \r\n\n\n\xff\xfe\x00\rc\n' + b"x" * 300 + b"\nlast"
)


def read_landed_bytes(spark, target) -> bytes:
    part_files = sorted(Path(resolve_current_copy(spark, str(target))).glob("part-*"))
    return b"".join(part_file.read_bytes() for part_file in part_files)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "delivered.csv"
    path.write_bytes(EDGE_CASE_BYTES)
    return path


@pytest.mark.parametrize("piece_bytes", [40, 10_000])
def test_concatenated_chunks_match_source_bytes(spark, source, tmp_path, piece_bytes):
    target = tmp_path / "area" / "named.csv"
    land_file(spark, str(source), str(target), piece_bytes=piece_bytes)
    assert read_landed_bytes(spark, target) == EDGE_CASE_BYTES
    assert collect_rows(list_landed(spark, str(target.parent))) == [
        ("named.csv", 5, len(EDGE_CASE_BYTES))
    ]


def test_landed_copy_is_replaced_only_if_changed_and_replace_enabled(
    spark, source, tmp_path
):
    target = tmp_path / "named.csv"
    land_file(spark, str(source), str(target))
    initial_paths = set(target.rglob("*"))
    land_file(spark, str(source), str(target))
    assert set(target.rglob("*")) == initial_paths

    source.write_bytes(EDGE_CASE_BYTES[::-1])
    with pytest.raises(FileExistsError):
        land_file(spark, str(source), str(target), replace=False)
    assert read_landed_bytes(spark, target) == EDGE_CASE_BYTES
    land_file(spark, str(source), str(target))
    assert read_landed_bytes(spark, target) == EDGE_CASE_BYTES[::-1]


def test_land_file_does_not_overwrite_unmanaged_file(spark, source, tmp_path):
    target = tmp_path / "other.csv"
    target.write_text("kept")
    with pytest.raises(FileExistsError, match="plain files"):
        land_file(spark, str(source), str(target))
    assert target.read_text() == "kept"


def test_land_folder_skips_subfolders(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    landing_dir = str(tmp_path / "area")
    (source_dir / "deeper").mkdir(parents=True)
    for name, content in {
        "a.csv": b"1\n2\n",
        "empty.csv": b"",
        "deeper/b.csv": b"3\n",
    }.items():
        (source_dir / name).write_bytes(content)
    land_folder(spark, str(source_dir), landing_dir)
    (source_dir / "new.csv").write_bytes(b"4\n")
    with pytest.raises(FileExistsError):
        land_folder(spark, str(source_dir), landing_dir, replace=False)
    assert_same_rows(
        list_landed(spark, landing_dir), [("a.csv", 2, 4), ("empty.csv", 0, 0)]
    )


@pytest.mark.parametrize(
    "name, encode", [("t.csv", bytes), ("t.csv.gz", gzip.compress)]
)
def test_parsing_landed_file_preserves_line_order_and_malformed_text(
    spark, tmp_path, name, encode
):
    # Synthetic records, intentionally malformed.
    malformed_lines = ["2012-13-01,1,0,A,B,1N,1E", 'x"y']
    lines = [
        "dt,other,headings",
        *malformed_lines,
        "",
        *[f"2012-01-01,{n},,A,B,1N,1E" for n in range(30)],
    ]
    (tmp_path / name).write_bytes(encode("\r\n".join(lines).encode()))
    land_file(spark, str(tmp_path / name), str(tmp_path / "landed"), piece_bytes=100)

    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path / "landed"), crlf=True), TEMPERATURES_CSV
    )
    result_df = parsed_df.orderBy("line_no").select(
        "average_temperature", "longitude", "malformed_text"
    )
    valid_rows = [(n, "1E", None) for n in range(30)]
    assert collect_rows(result_df) == [
        (1, "1E", malformed_lines[0]),
        (None, None, malformed_lines[1]),
        *valid_rows,
    ]


def test_file_access_uses_session_s3_settings():
    # These are dummy credentials.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "store.example",
        "fs.s3a.bucket.inbox.access.key": "own",
    }
    access = FileAccess(settings)
    expected = {
        "access_key": "own",
        "secret_key": "secret",
        "endpoint_override": "store.example",
    }
    assert access.s3_options("inbox") == expected
    assert access.s3_options("other") == expected | {"access_key": "general"}
    assert "secret" not in repr(access)


def test_land_file_supports_mounted_file_system(spark, tmp_path, mounted):
    (tmp_path / "file.csv").write_text("a\nb\n")
    land_file(spark, f"{mounted}/file.csv", f"{mounted}/area/file.csv")
    assert [tuple(row) for row in list_landed(spark, f"{mounted}/area").collect()] == [
        ("file.csv", 2, 4)
    ]
