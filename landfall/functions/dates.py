"""Parse dates from the SAS day numbers and date strings in arrival records.

Values that are not valid dates in the years 1 to 9999 become null. All results are independent of
the session time zone and ANSI mode.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    trunc,
    unix_micros,
    when,
)

from landfall.functions.values import as_column, is_full_match

# Day 0 of SAS day numbers.
SAS_EPOCH = date(1960, 1, 1)

_MICROSECONDS_PER_DAY = 86_400_000_000


def date_to_day_number(day: date) -> int:
    return (day - SAS_EPOCH).days


def day_number_between(number: Column | str, start: date, end: date) -> Column:
    """Check whether a day number is in an inclusive date range. Supports predicate pushdown."""
    number = as_column(number)
    return (number >= float(date_to_day_number(start))) & (
        number < float(date_to_day_number(end) + 1)
    )


def day_number_to_date(number: Column | str) -> Column:
    """Convert a day number to a date. Fractions are floored, even if negative; NaN becomes null."""
    days = floor(number).try_cast("int")
    is_valid = day_number_between(number, date.min, date.max)
    return when(is_valid, date_add(lit(SAS_EPOCH), days))


def is_invalid_day_number(number: Column | str) -> Column:
    """Check whether a day number is non-null but cannot be converted to a date."""
    return as_column(number).isNotNull() & day_number_to_date(number).isNull()


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    is_well_formed = is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_well_formed, as_column(text).try_cast("date"))


def parse_compact_date(text: Column | str, date_format: str) -> Column:
    """Parse an eight-digit date in a format such as yyyyMMdd or MMddyyyy."""
    parts = [
        substring(text, date_format.index(unit) + 1, len(unit))
        for unit in ("yyyy", "MM", "dd")
    ]
    is_well_formed = is_full_match(text, "[0-9]{8}") & (parts[0] != "0000")
    return when(is_well_formed, concat_ws("-", *parts).try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(_MICROSECONDS_PER_DAY)
    days = call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)
    return date_from_unix_date(days.cast("int"))


def get_year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last dates of a year."""
    return date(year, 1, 1), date(year, 12, 31)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def format_year_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    year = F.year(day).cast("string")
    month = F.month(day).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))
