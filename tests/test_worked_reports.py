"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import UTC, date, datetime
from pathlib import Path

from landfall.enrichment.lookups import Lookups
from landfall.quality.queries import repair_arrival_codes
from landfall.reports import queries as reports
from landfall.sources.lookup_files import LINE_TABLES, LookupFiles
from tests import worked_example
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, to_sas_date
from tests.worked_example import build_arrival_record


def test_late_filing_counts_as_current_but_not_as_reported(spark, tmp_path):
    def build_amendment(amendment_id, issued_at_iso, **fields):
        issued_at = datetime.fromisoformat(issued_at_iso).replace(tzinfo=UTC)
        return {"amendment_id": amendment_id, "issued_at": issued_at, **fields}

    tables = {
        "arrivals": [
            *[build_arrival_record(1, "2016-12-20", dtadfile="20170105")] * 2,
            build_arrival_record(2, "2016-11-20", dtadfile="20161231"),
            build_arrival_record(3, "2016-10-20"),
            build_arrival_record(4, "2016-09-20", dtadfile="20160920"),
        ],
        "amendments": [
            build_amendment(
                1,
                "2017-02-01",
                **build_arrival_record(
                    2, "2016-11-20", depdate=to_sas_date("2016-11-25")
                ),
            ),
            build_amendment(2, "2017-02-01", arrival_id=3, change_kind="D"),
            build_amendment(
                3, "2016-10-01", **build_arrival_record(4, "2016-09-20", i94addr="NY")
            ),
        ],
    }
    assert_same_rows(
        reports.restated_monthly_counts(spark, write_tables(tmp_path, tables)),
        [
            (date(2016, 12, 1), "CA", 0, 1, 0, 1),
            (date(2016, 11, 1), "CA", 1, 1, 1, 0),
            (date(2016, 10, 1), "CA", 1, 0, 1, 0),
            (date(2016, 9, 1), "NY", 1, 1, 1, 1),
        ],
    )


def test_reentry_matching_either_identifier_closes_open_stay(spark, tmp_path):
    arrivals = [
        build_arrival_record(1, "2016-01-10", admnum=5, dtaddto="04102016"),
        build_arrival_record(2, "2016-03-01", admnum=5, insnum="A", dtaddto="04102016"),
        build_arrival_record(3, "2016-06-01", insnum="A"),
        build_arrival_record(4, "2016-01-01", admnum=0, insnum=""),
        build_arrival_record(5, "2016-02-01", admnum=0, insnum=""),
    ]
    assert_same_rows(
        reports.implied_departures(
            spark, write_tables(tmp_path, {"arrivals": arrivals})
        ),
        [
            (1, date(2016, 1, 10), date(2016, 3, 1), True),
            (2, date(2016, 3, 1), date(2016, 6, 1), False),
        ],
    )


def test_airline_concentration_is_sum_of_squared_shares(spark, tmp_path):
    airlines = ["BB", "BB", "AA", "AA", "CC", "", None]
    arrivals = [
        build_arrival_record(n, "2016-01-01", airline=airline)
        for n, airline in enumerate(airlines)
    ]
    data_dir = write_tables(tmp_path, {"arrivals": arrivals})
    actual_df = reports.port_airline_concentration(spark, data_dir)
    assert_same_rows(actual_df, [("LOS", 5, 3, "AA", 0.4, 0.16 + 0.16 + 0.04)])


def test_market_peaking_in_home_winter_has_negative_correlation(spark, tmp_path):
    tourist_counts = {1.0: [3, 2, 1], 2.0: [1, 2, 3]}
    tables = {
        "arrivals": [
            build_arrival_record(
                int(100 * code + 10 * month + n),
                f"2016-0{month}-15",
                i94res=code,
                i94visa=2.0,
            )
            for code, counts in tourist_counts.items()
            for month, count in enumerate(counts, 1)
            for n in range(count)
        ],
        "code_labels": [("country", "1", "CHILE"), ("country", "2", "PERU")],
        "temperatures": [
            {
                "dt": date(2012, month, 1),
                "country": country,
                "average_temperature": 5.0 * month,
            }
            for country in ("Chile", "Peru")
            for month in (1, 2, 3, 4)
        ],
    }
    actual_df = reports.home_climate_demand(spark, write_tables(tmp_path, tables))
    assert_same_rows(actual_df, [(1.0, "CHILE", 3, 6, -1.0), (2.0, "PERU", 3, 6, 1.0)])


def test_codes_are_repaired_only_if_normalized_value_matches_lookup(spark, tmp_path):
    codes = [(1, " los ", "CA"), (2, "LOS", "ca"), (3, "xyz", None)]
    tables = {
        "arrivals": [
            build_arrival_record(n, "2016-01-01", i94port=port, i94addr=state)
            for n, port, state in codes
        ],
        "airports": [{"ident": "K1", "iata_code": "LOS"}],
        "demographics": [{"state_code": "CA"}],
    }
    repaired_df = repair_arrival_codes(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        repaired_df.select("i94port", "i94addr", "port_repaired", "state_repaired"),
        [
            ("LOS", "CA", True, False),
            ("LOS", "CA", False, True),
            ("xyz", None, False, False),
        ],
    )


def test_csv_files_and_line_tables_handle_crlf_consistently(spark, tmp_path):
    airports_csv = "K1,large,West,1,NA,US,US-CA,Los Angeles,,LOS\r\n"
    csv_texts = (
        airports_csv,
        worked_example.DEMOGRAPHICS_CSV,
        worked_example.TEMPERATURES_CSV,
    )
    lookup_files = LookupFiles.in_folder(str(tmp_path))
    for path, text in zip(lookup_files, csv_texts):
        Path(path).write_text(text, newline="")
    line_tables = {
        table: list(enumerate(text.split("\n")))
        for table, text in zip(LINE_TABLES, csv_texts)
    }

    def get_airport_codes(lookups):
        return lookups.climate.rows.select("origin_airport_code").distinct()

    data_dir = write_tables(tmp_path, line_tables)
    assert_same_rows(
        get_airport_codes(Lookups.from_edition(spark, data_dir)), [("LOS\r",)]
    )
    assert_same_rows(
        get_airport_codes(Lookups.from_csv(spark, lookup_files)), [("LOS\r",)]
    )
    assert_same_rows(
        get_airport_codes(Lookups.from_csv(spark, lookup_files, crlf=True)), [("LOS",)]
    )
