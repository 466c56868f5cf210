"""Data quality checks for loads, each available as a report and as a gate that raises."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from landfall.functions.values import named

log = logging.getLogger(__name__)

TEMPLATES = {
    "null_ids": "SELECT count(*) FROM {table} WHERE {column} IS NULL",
    "repeated_ids": "SELECT count({column}) - count(DISTINCT {column}) FROM {table}",
}


class QualityError(ValueError):
    """Raised when a quality check finds `count` invalid rows in `subject`, a column or table."""

    def __init__(self, message: str, subject: str, count: int):
        super().__init__(message)
        self.subject = subject
        self.count = count


def null_report(df: DataFrame, check_lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count nulls per column in each named check list and flag each list's first failing column."""
    check_structs = [
        struct(
            lit(list_name).alias("check_list"),
            lit(list(columns)).alias("columns"),
            array(*map(named, columns)).alias("counts"),
        )
        for list_name, columns in check_lists.items()
    ]
    position = col("index") + 1
    first_failure = array_position(
        transform("counts", lambda null_count: null_count > 0), True
    )
    return (
        _count_nulls(df, chain(*check_lists.values()))
        .select(inline(array(*check_structs)))
        .select("*", posexplode("counts").alias("index", "null_rows"))
        .select(
            "check_list",
            element_at("columns", position).alias("column_name"),
            position.alias("list_position"),
            "null_rows",
            (position == first_failure).alias("first_failure"),
        )
    )


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise QualityError for the first of `columns` that contains nulls."""
    for name, null_count in _count_nulls(df, columns).first().asDict().items():
        if null_count:
            raise QualityError(
                f"Column {name} is null in {null_count} rows", name, null_count
            )
    log.info("No nulls in %s", ", ".join(columns))


def _count_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row with the null count of each column, computed in a single pass.

    The filter lets Parquet use column statistics to skip row groups without nulls, so checking a
    valid table reads little more than the file footers.
    """
    is_null = {name: named(name).isNull() for name in columns}
    if not is_null:
        raise ValueError("Name at least one column to check")
    null_counts = [
        count_if(condition).alias(name) for name, condition in is_null.items()
    ]
    return df.where(reduce(or_, is_null.values())).agg(*null_counts)


def id_column_of(table: str) -> str:
    """Derive the ID column from a plural table name, e.g. arrival_id for [database.]arrivals."""
    return table.rpartition(".")[2][:-1] + "_id"


def template_report(
    spark: SparkSession, templates: Mapping[str, str], tables: Sequence[str]
) -> DataFrame:
    """Run each named SQL template against the given tables or views in the session catalog.

    A template takes {column} and {table} placeholders, or two positional ones in that order. It
    must return the violation count in the first column of its first row.
    """
    results = []
    for check_name, template in templates.items():
        for position, table in enumerate(tables):
            id_column = id_column_of(table)
            result_df = spark.sql(
                template.format(id_column, table, column=id_column, table=table)
            ).limit(1)
            results.append(
                result_df.agg(
                    lit(check_name).alias("check_name"),
                    lit(table).alias("table_name"),
                    lit(id_column).alias("id_column"),
                    ceil(F.max(result_df[0])).cast("long").alias("bad_count"),
                    lit(position).alias("position"),
                )
            )
    if not results:
        raise ValueError("Name at least one template and one table")
    failed = coalesce(col("bad_count") > 0, lit(False))
    cumulative_failures = count_if(failed).over(
        Window.partitionBy("check_name").orderBy("position")
    )
    status_columns = {
        "passed": ~failed,
        "first_failure": failed & (cumulative_failures == 1),
    }
    return (
        reduce(DataFrame.unionByName, results)
        .withColumns(status_columns)
        .drop("position")
    )


def require_tables_pass(
    spark: SparkSession, template: str, tables: Sequence[str]
) -> None:
    """Check the tables in order, logging each pass and raising on the first failure."""
    for table in tables:
        result = template_report(spark, {"gate": template}, [table]).first()
        if not result.passed:
            message = (
                f"Table {table} fails its check with a count of {result.bad_count}"
            )
            raise QualityError(message, table, result.bad_count)
        log.info("Table %s passed its check on %s", table, result.id_column)
