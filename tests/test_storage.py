"""Tests for versioned tables and the storage of intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit

from landfall.storage import files
from landfall.storage.keyed import KeyedTable, read_current_snapshot
from landfall.storage.versioned import VersionedTable
from landfall.storage.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    Scratch,
    materialize,
    get_shared_folder,
)
from tests.support import assert_same_rows, create_df


def test_rows_are_visible_only_after_publish(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(table.write(spark.range(2), "all"))
    staged_write = table.write(spark.range(5), "all")
    assert read_current_snapshot(spark, table.location).count() == 2
    table.publish(staged_write)
    assert read_current_snapshot(spark, table.location).count() == 5
    [unused_folder] = table.unused_folders()
    assert spark.read.parquet(unused_folder).count() == 2


def test_partition_names_support_special_characters(spark, tmp_path):
    names = ["a/b=c", "100%", "[x]*", "é +"]
    df = create_df(spark, "name string", zip(names))
    table = VersionedTable(spark, str(tmp_path))
    table.publish(table.write(df, col("name")))
    table.publish(table.write(df.limit(0), names[0]), replacing=[names[1]])
    assert_same_rows(table.read(), zip(names[2:]))
    assert_same_rows(table.read([names[3], "absent"]), [(names[3],)])


def test_view_returns_only_published_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd `name`, {x} 100%"))
    table.publish(table.write(spark.range(4), concat(lit("a,b="), col("id") % 2)))
    for _ in range(2):
        table.expose("numbers")
    assert table.version == 2

    reopened_table = VersionedTable(spark, table.location)
    reader_session = spark.newSession()
    staged_write = reopened_table.write(spark.range(7, 8), "a,b=1")
    assert_same_rows(reader_session.sql("SELECT * FROM numbers"), zip(range(4)))
    reopened_table.publish(staged_write)
    assert_same_rows(reader_session.sql("SELECT * FROM numbers"), zip([0, 2, 7]))


@pytest.mark.parametrize("start", ["layered", "in parts"])
def test_upserts_keep_latest_rows_and_bound_layer_count(spark, tmp_path, start):
    expected = dict.fromkeys(range(40), 0)
    table = VersionedTable(spark, str(tmp_path))
    df = create_df(spark, "id long, batch long", expected.items())
    if start == "layered":
        KeyedTable(table, "id").start(df)
    else:
        table.publish(table.write(df, col("id") % 3))
    for batch, ids in enumerate([range(9), [3], [3], [50], range(35, 45), [0]], 1):
        changes = dict.fromkeys(ids, batch if batch != 3 else None)
        KeyedTable(table, "id").upsert(
            create_df(spark, "id long, batch long", changes.items())
        )
        expected |= changes
        assert VersionedTable(spark, table.location).version == batch + 1
        assert len(table.notes["layers"]) <= 3
        assert_same_rows(read_current_snapshot(spark, table.location), expected.items())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "numbers") as scratch:
        [file_path] = scratch.keep(spark.range(0, 3, 1, 1)).inputFiles()
        assert files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


def test_stale_writer_fails_on_version_conflict(spark, tmp_path):
    first_writer, stale_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.publish(first_writer.write(spark.range(1), "all"))
    with pytest.raises(FileExistsError):
        stale_writer.publish(stale_writer.write(spark.range(9), "all"))
    assert read_current_snapshot(spark, str(tmp_path)).count() == 1


def test_write_rejects_unversioned_parquet_folder(spark, tmp_path):
    location = str(tmp_path / "plain")
    spark.range(3).write.parquet(location)
    with pytest.raises(FileExistsError, match="plain files"):
        VersionedTable(spark, location).write(spark.range(1), "all")
    assert read_current_snapshot(spark, location).count() == 3


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY)
    assert all(
        folder in path for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
