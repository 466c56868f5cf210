"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from landfall.functions import arrivals, dates, delimited, values
from tests.brute_force import parse_csv_line
from tests.support import INF, NAN, create_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Check a single-column expression against {input: expected} in a time zone far from UTC."""
    configure("spark.sql.ansi.enabled", request.param)
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")

    def assert_cases(data_type, expression, cases):
        input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [
            row[0] for row in collect_rows(input_df.select(expression(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_day_number_to_date(check):
    cases = {
        0.0: date(1960, 1, 1),
        20545.9: date(2016, 4, 1),
        -0.5: date(1959, 12, 31),
        -1.5: date(1959, 12, 30),
        -715509.0: date.min,
        2936549.99: date.max,
    }
    invalid_inputs = [None, NAN, INF, -INF, 1e12, -715509.01, 2936550.0]
    check("double", dates.day_number_to_date, cases | dict.fromkeys(invalid_inputs))


def test_parse_compact_date(check):
    invalid_cases = dict.fromkeys(
        [None, "", "D/S", "00000000", "2016022", "201602290", "20160229\n"]
    )
    ymd_cases = {
        "20160229": date(2016, 2, 29),
        "20150229": None,
        "15821010": date(1582, 10, 10),
    }
    check(
        "string",
        lambda col: dates.parse_compact_date(col, "yyyyMMdd"),
        ymd_cases | invalid_cases,
    )
    mdy_cases = {
        "12312016": date(2016, 12, 31),
        "13012016": None,
        "+1012016": None,
        "1 1 2016": None,
    }
    check(
        "string",
        lambda col: dates.parse_compact_date(col, "MMddyyyy"),
        mdy_cases | invalid_cases,
    )


def test_parse_iso_date(check):
    invalid_inputs = [
        None,
        "2012",
        "2012-1-01",
        "2012-02-30",
        "0000-01-01",
        " 2012-01-01",
        "2012-01-01T",
    ]
    leap_day = {"2012-02-29": date(2012, 2, 29)}
    check("string", dates.parse_iso_date, leap_day | dict.fromkeys(invalid_inputs))


def test_utc_date(check):
    cases = {
        datetime(2016, 3, 1, 23, 59, tzinfo=UTC): date(2016, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): date(1969, 12, 31),
    }
    check("timestamp", dates.utc_date, cases)


def test_season_bounds_are_inclusive(check):
    cases = {
        bound: name
        for name in arrivals.SEASONS
        for bound in arrivals.get_season_bounds(name, 2016)
    }
    check("date", arrivals.season, cases | {None: None})


def test_parse_numeric_strings(check):
    invalid_inputs = [
        None,
        "",
        "-",
        "+1",
        " 1",
        "1 ",
        "1e3",
        "1.",
        ".5",
        "1d",
        "0x1",
        "NaN",
        "١",
        "1\n",
    ]
    double_cases = {"-12.50": -12.5, "007": 7.0}
    check("string", values.parse_double, double_cases | dict.fromkeys(invalid_inputs))
    integer_cases = {"-2147483648": -(2**31), "2147483648": None, "007": 7, "1.0": None}
    check("string", values.parse_integer, integer_cases | dict.fromkeys(invalid_inputs))


def field_texts(line):
    return transform(delimited.split_fields(line, ","), delimited.field_text)


def test_parse_csv_fields(check):
    cases = {
        "a,,c": ["a", None, "c"],
        ' a ,"",': [" a ", None, None],
        '"a,b","say ""hi""",""""': ["a,b", 'say "hi"', '"'],
        '"' + 'x,""' * 50_000 + '",y': ['x,"' * 50_000, "y"],
    }
    # Synthetic lines with malformed quoting.
    malformed_lines = ['a"b,c', '"a"b,c', '"a,b', 'a, "b"', '"""']
    check("string", field_texts, cases | dict.fromkeys(malformed_lines))


def test_all_short_csv_lines_match_reference_parser(check):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\r', repeat=length)
    ]
    check("string", field_texts, {line: parse_csv_line(line) for line in lines})
