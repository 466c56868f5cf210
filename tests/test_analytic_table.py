"""Tests for building the analytic table from source files and running its standard queries."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall import schemas
from landfall.enrichment.analytic import (
    ANALYTIC_COLUMNS,
    COLUMN_DESCRIPTIONS,
    enrich_arrivals,
)
from landfall.enrichment.day_numbers import InvalidDayNumberError, convert_day_numbers
from landfall.enrichment.lookups import average_numeric_columns
from landfall.functions.arrivals import get_season_bounds
from landfall.plans import full_load
from landfall.plans.full_load import build_analytic_table, run_yearly_load
from landfall.quality.gates import QualityError
from landfall.quality.profile import build_data_dictionary
from landfall.reports import exploration
from landfall.sources.arrival_files import ArrivalFiles
from landfall.sources.lookup_files import LookupFiles
from tests import worked_example
from tests.support import (
    INF,
    NAN,
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def deliveries(spark, example_dir):
    return ArrivalFiles(spark, f"{example_dir}/arrivals_")


@pytest.fixture(scope="module")
def stored(deliveries, example_lookups, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("stored") / "analytic")
    build_analytic_table(deliveries.read(), example_lookups, table_path)
    return table_path


def test_analytic_table_matches_worked_example(spark, stored):
    df = spark.read.parquet(stored)
    assert tuple(df.columns) == ANALYTIC_COLUMNS
    assert_same_rows(df, worked_example.ANALYTIC_ROWS)


def test_standard_queries(spark, stored):
    exploration.open_analytic_table(spark, stored)
    april_df = exploration.countries_with_temperature(
        spark, date(2016, 4, 1), date(2016, 4, 30)
    )
    assert collect_rows(april_df) == [(4, "Chile", 12.0)]
    states_df = exploration.states_with_foreign_born(spark)
    assert collect_rows(states_df) == [
        (5, "CA", 40.0),
        (5, "NY", 80.0),
        (2, "DC", 8.0),
        (2, "ZZ", None),
    ]
    for visa, season in ((schemas.TOURIST, "winter"), (schemas.STUDENT, "summer")):
        countries_df = exploration.countries_by_visa(
            spark, visa, *get_season_bounds(season, 2016)
        )
        assert collect_rows(countries_df) == [(1, "Chile")]


def test_preview_returns_five_rows_from_table(spark, stored):
    exploration.open_analytic_table(spark, stored)
    preview_rows = collect_rows(exploration.preview(spark))
    assert len(set(preview_rows)) == 5 and set(preview_rows) <= set(
        worked_example.ANALYTIC_ROWS
    )


def test_data_dictionary(spark, stored):
    dictionary = collect_rows(
        build_data_dictionary(spark.read.parquet(stored), COLUMN_DESCRIPTIONS)
    )
    assert [(row[1], row[3]) for row in dictionary] == list(COLUMN_DESCRIPTIONS.items())
    column_stats = {
        name: (position, dtype, *rest) for position, name, dtype, _, *rest in dictionary
    }
    assert column_stats["departure_date"] == (2, "date", 2, "2016-01-17", "2016-07-05")
    assert column_stats["stay_state"] == (6, "string", 0, "CA", "ZZ")
    assert column_stats["origin_avg_temperature"] == (13, "double", 0, "9.5", "21.0")


def test_arrivals_are_scanned_once_and_never_shuffled(deliveries, example_lookups):
    plan = get_physical_plan(enrich_arrivals(deliveries.read(), example_lookups))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert "IsNotNull(i94addr)" in plan and "gender" not in plan


def test_climate_year_is_configurable(spark, deliveries, example_dir):
    enriched_df = enrich_arrivals(
        deliveries.read(), worked_example.lookups(spark, example_dir, 2013)
    )
    assert collect_rows(enriched_df.select("origin_avg_temperature")) == [(99.0,)] * 4


def test_build_fails_without_overwriting_existing_output(
    spark, deliveries, example_lookups, stored
):
    with pytest.raises(FileExistsError):
        build_analytic_table(deliveries.read(), example_lookups, stored)
    assert spark.read.parquet(stored).count() == len(worked_example.ANALYTIC_ROWS)


@pytest.mark.parametrize("number", [NAN, INF, -1e12, 2936550.0])
def test_strict_build_fails_on_invalid_date_in_filtered_out_row(
    spark, example_lookups, tmp_path, number
):
    records = [
        worked_example.build_arrival_record(1, "2016-04-01"),
        {"arrival_id": 2, "depdate": number},
    ]
    pq.write_table(
        create_arrow_table(schemas.ARRIVALS, records), tmp_path / "arrivals.parquet"
    )
    arrival_files = ArrivalFiles(spark, f"{tmp_path}/arrivals")
    output_path = tmp_path / "output"
    with pytest.raises(InvalidDayNumberError):
        build_analytic_table(
            arrival_files.read(), example_lookups, str(output_path), strict=True
        )
    assert not output_path.exists()


def test_strict_conversion_allows_null_but_rejects_nan(spark):
    converted_df = convert_day_numbers(
        create_df(spark, schemas.ARRIVALS, [{"arrival_id": 1}]), strict=True
    )
    assert collect_rows(converted_df) == [(1, None, None, False)]
    with pytest.raises(InvalidDayNumberError):
        convert_day_numbers(
            create_df(spark, schemas.ARRIVALS, [{"arrdate": NAN}]), strict=True
        )


def test_numeric_columns_are_detected_from_schema(spark):
    schema = "`State Code` string, note string, `Foreign-born` int, `No. (est.)` double"
    df = create_df(
        spark, schema, [("A", "x", 1, NAN), ("A", "y", 2, 1.0), (None, "z", None, 3.0)]
    )
    averages_df = average_numeric_columns(df, ["State Code"])
    assert averages_df.columns == ["State Code", "avg_Foreign-born", "avg_No. (est.)"]
    assert_same_rows(averages_df, [("A", 1.5, NAN), (None, None, 3.0)])


def test_yearly_load_refreshes_lookups_in_landing_zone(deliveries, tmp_path):
    lookup_files = LookupFiles.in_folder(worked_example.deliver(tmp_path))
    landing_dir = str(tmp_path / "landing")
    first_df = run_yearly_load(
        deliveries, lookup_files, landing_dir, str(tmp_path / "first")
    )
    assert_same_rows(first_df, worked_example.ANALYTIC_ROWS)

    Path(lookup_files.temperatures).write_text(
        worked_example.TEMPERATURES_CSV.replace("Chile", "Tonga")
    )
    second_df = run_yearly_load(
        deliveries, lookup_files, landing_dir, str(tmp_path / "second")
    )
    assert_same_rows(
        second_df.select("origin_country").distinct(), [("Tonga",), ("United States",)]
    )


def test_missing_lookup_file_aborts_yearly_load(deliveries, example_dir, tmp_path):
    lookup_files = LookupFiles.in_folder(example_dir)._replace(
        airports=str(tmp_path / "absent.csv")
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run_yearly_load(
            deliveries,
            lookup_files,
            str(tmp_path / "landing"),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()


def test_yearly_load_fails_on_nulls(deliveries, example_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(full_load, "REQUIRED_COLUMNS", ("stay_state", "departure_date"))
    paths = str(tmp_path / "landing"), str(tmp_path / "output")
    with pytest.raises(QualityError, match="departure_date is null in 2 rows"):
        run_yearly_load(deliveries, LookupFiles.in_folder(example_dir), *paths)
