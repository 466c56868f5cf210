"""Tests for data quality gates that fail a load and validation that quarantines invalid rows."""

import logging

import pytest

from landfall.quality import gates
from landfall.quality.validation import quarantine_invalid_rows
from landfall.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    with_read_counter,
    create_df,
    collect_rows,
)


@pytest.fixture
def rows(spark):
    records = [(NAN, None, ""), (1.0, None, None), (1.0, 2, " ")]
    return create_df(spark, "a double, b int, c string", records)


@pytest.fixture
def named_tables(spark):
    ids_by_table = {"ports": [1, 2], "visits": [1, 1, None], "states": [None, None]}
    for name, ids in ids_by_table.items():
        df = create_df(spark, f"{name[:-1]}_id int", [(value,) for value in ids])
        df.createOrReplaceTempView(name)
    yield list(ids_by_table)
    for name in ids_by_table:
        spark.catalog.dropTempView(name)


def test_null_report_does_not_count_nan_or_empty_strings(rows):
    assert collect_rows(gates.null_report(rows, {"mine": ["a", "c", "b"]})) == [
        ("mine", "a", 1, 0, False),
        ("mine", "c", 2, 1, True),
        ("mine", "b", 3, 2, False),
    ]


@pytest.mark.parametrize("columns, failure", [("abc", ("b", 2)), ("acb", ("c", 1))])
def test_null_gate_reports_first_failing_column(rows, columns, failure):
    with pytest.raises(gates.QualityError) as exc_info:
        gates.require_no_nulls(rows, list(columns))
    assert (exc_info.value.subject, exc_info.value.count) == failure


def test_null_gate_passes_valid_and_empty_tables(rows):
    gates.require_no_nulls(rows, ["a"])
    gates.require_no_nulls(rows.limit(0), rows.columns)


def test_table_gate_logs_passed_checks_until_first_failure(spark, named_tables, caplog):
    with caplog.at_level(logging.INFO, "landfall"), pytest.raises(
        gates.QualityError
    ) as exc_info:
        gates.require_tables_pass(spark, gates.TEMPLATES["null_ids"], named_tables)
    assert (exc_info.value.subject, exc_info.value.count) == ("visits", 1)
    assert caplog.messages == ["Table ports passed its check on port_id"]


def test_template_supports_positional_placeholders(spark, named_tables):
    templates = {"x": "SELECT count_if({} IS NULL) FROM {}"}
    assert collect_rows(gates.template_report(spark, templates, named_tables)) == [
        ("x", "ports", "port_id", 0, True, False),
        ("x", "visits", "visit_id", 1, False, True),
        ("x", "states", "state_id", 2, False, False),
    ]


def test_validation_routes_each_row_to_exactly_one_table(spark, odd_dir, tmp_path):
    arrivals_df = read_table(spark, odd_dir, "arrivals")
    instrumented_df, read_counter = with_read_counter(arrivals_df)
    valid_df, quarantine_df = quarantine_invalid_rows(
        instrumented_df, str(tmp_path / "validated")
    )
    assert read_counter.value == arrivals_df.count()
    assert not valid_df.isEmpty() and quarantine_df.where("size(faults) = 0").isEmpty()
    assert_same_rows(valid_df.unionByName(quarantine_df.drop("faults")), arrivals_df)
