"""Test helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.dates import date_to_day_number

NAN, INF = float("nan"), float("inf")


def to_sas_date(iso_date: str) -> float:
    """Convert a yyyy-MM-dd string to a SAS date value."""
    return float(date_to_day_number(date.fromisoformat(iso_date)))


def create_arrow_table(
    schema: StructType, records: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in records
    ]
    assert all(record.keys() <= set(schema.names) for record in dicts)
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = zip(*[column.to_pylist() for column in result.toArrow().columns])
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats may differ by 1e-9; NaN equals NaN."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries executed in the block, including writes.

    The yielded list is populated when the block exits.
    """

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    plans, executions_before = [], get_executions()
    last_id = (
        executions_before.next().executionId() if executions_before.hasNext() else -1
    )
    yield plans
    executions_after = get_executions()
    while (
        executions_after.hasNext()
        and (execution := executions_after.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all queries."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()
    finally:
        connection.close()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    try:
        assert_same_rows(result_df, expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Sort by non-numeric values first, so floating-point error rarely affects the order."""
    numbers = [value for value in row if isinstance(value, (int, float))]
    non_numeric = [
        "" if isinstance(value, (int, float)) else repr(value) for value in row
    ]
    return [non_numeric, [(n != n, round(n, 7) if n == n else 0) for n in numbers]]
