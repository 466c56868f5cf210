"""Compact the small files written by daily loads into a few files per arrival month."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    spark_partition_id,
    xxhash64,
)

from landfall.functions.dates import format_year_month, month_start
from landfall.functions.values import named, sum_where
from landfall.operators.joins import join_lookup, measure_with_aggregates
from landfall.operators.upsert import collect_partition_names
from landfall.quality.gates import QualityError
from landfall.storage.versioned import VersionedTable

TARGET_FILE_BYTES = 64 * 1024 * 1024
MONTH_PREFIX = "month-"


def month_partition() -> Column:
    return concat(lit(MONTH_PREFIX), format_year_month("arrival_date"))


def compact(table: VersionedTable, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each month to at most one file, plus one per `file_bytes` of data.

    Only months with new rows or too many files are rewritten, and the new files are published
    only if their row count and checksum match the originals. Superseded files are deleted if they
    were written by this `table` instance; those from earlier runs are left to `unused_folders`.
    """
    if load_partitions := [
        name for name in table.folders if not name.startswith(MONTH_PREFIX)
    ]:
        months = (
            table.read(load_partitions)
            .agg(collect_partition_names(month_partition()))
            .first()[0]
        )
        _rewrite_partitions(table, load_partitions + months, file_bytes)
    # Larger files compress better, so a rewritten month may still exceed its file limit.
    exceeds_file_limit = col("files") > 1 + floor(col("bytes") / file_bytes)
    while fragmented_months := [
        row.month
        for row in _get_monthly_file_sizes(table.read())
        .where(exceeds_file_limit)
        .collect()
    ]:
        _rewrite_partitions(table, fragmented_months, file_bytes)
    table.remove_own_superseded()


def summarize_monthly_files(table: VersionedTable) -> DataFrame:
    """Count rows, open stays, filing dates, files and bytes per month of a compacted table."""
    file_stats = _group_by_file(
        table.read(), month_start("arrival_date").alias("month_start")
    ).agg(
        count("*").alias("rows"),
        count_if(col("departure_date").isNull()).alias("open"),
        collect_set("filing_date").alias("days"),
    )
    is_first_for_file = coalesce("at", lit(0)) == 0
    return (
        file_stats.select("*", posexplode_outer("days").alias("at", "day"))
        .groupBy("month_start")
        .agg(
            sum_where(is_first_for_file, "rows").alias("stored_rows"),
            sum_where(is_first_for_file, "open").alias("open_rows"),
            count_distinct("day").alias("filing_days"),
            count_if(is_first_for_file).alias("data_files"),
            sum_where(is_first_for_file, "file_size").alias("stored_bytes"),
        )
    )


def _rewrite_partitions(
    table: VersionedTable, partitions: list[str], file_bytes: int
) -> None:
    df = table.read(partitions)
    target_file_count = greatest(lit(1), floor(col("bytes") / file_bytes)).alias(
        "files"
    )
    file_offset = F.sum("files").over(Window.orderBy("month")) - col("files")
    file_ranges = (
        _get_monthly_file_sizes(df)
        .select("month", target_file_count)
        .withColumn("first_file", file_offset)
    )
    layout, totals = measure_with_aggregates(file_ranges, files=F.sum("files"))
    row_hash = xxhash64(spark_partition_id(), *map(named, df.columns))
    # Explicit partition IDs give each output file its own task; hash partitioning would collide.
    repartitioned_df = join_lookup(
        df.withColumn("month", month_partition()), layout, ["month"]
    ).repartitionById(
        totals["files"] or 1, (col("first_file") + pmod(row_hash, "files")).cast("int")
    )
    staged = table.write(repartitioned_df.select(*df.columns), month_partition())
    (old_count, old_checksum), (new_count, new_checksum) = _fingerprint(
        df
    ), _fingerprint(staged.rows)
    if (old_count, old_checksum) != (new_count, new_checksum):
        message = f"The {new_count} compacted rows of {table.location} are not its {old_count} stored ones"
        raise QualityError(message, table.location, abs(new_count - old_count))
    table.publish(staged, replacing=partitions)


def _get_monthly_file_sizes(df: DataFrame) -> DataFrame:
    """Return each month's file count (`files`) and size (`bytes`), prorated by row count."""
    counts = _group_by_file(df, month_partition().alias("month")).count()
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    return (
        counts.withColumn("bytes", row_fraction * col("file_size"))
        .groupBy("month")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def _group_by_file(df: DataFrame, key: Column) -> GroupedData:
    if not df.inputFiles():
        null_metadata = lit(None).cast("struct<file_path: string, file_size: long>")
        df = df.withColumn("_metadata", null_metadata)
    return df.groupBy(key, "_metadata.file_path", "_metadata.file_size")


def _fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum (the sum of the row hashes)."""
    columns = [named(name) for name in df.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first())
