"""Column expressions derived from the raw fields of arrival records and amendments."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, dayofmonth, floor, when

from landfall.functions.dates import (
    day_number_between,
    day_number_to_date,
    parse_compact_date,
    get_year_bounds,
)
from landfall.functions.values import null_if_empty

MAX_AGE = 119

# First and last (month, day) of each travel season.
SEASONS = {
    "winter": ((1, 1), (3, 20)),
    "spring": ((3, 21), (6, 20)),
    "summer": ((6, 21), (9, 22)),
    "autumn": ((9, 23), (12, 31)),
}


def arrival_date() -> Column:
    return day_number_to_date("arrdate")


def arrives_in(year: int) -> Column:
    """Check whether the arrival date falls in `year`. Supports predicate pushdown."""
    return day_number_between("arrdate", *get_year_bounds(year))


def departure_date() -> Column:
    return day_number_to_date("depdate")


def filing_date() -> Column:
    return parse_compact_date("dtadfile", "yyyyMMdd")


def admitted_until_date() -> Column:
    """Return the date by which the visitor must leave, or null for open-ended admissions."""
    return parse_compact_date("dtaddto", "MMddyyyy")


def stay_days() -> Column:
    """Return the length of stay in days, or null if it is negative or either date is missing."""
    days = datediff(departure_date(), arrival_date())
    return when(days >= 0, days)


def age() -> Column:
    """Return arrival year minus birth year, or null if outside the range 0 to MAX_AGE."""
    arrival_year = F.year(arrival_date())
    birth_year = col("biryear")
    is_valid = (birth_year >= arrival_year - MAX_AGE) & (birth_year < arrival_year + 1)
    return when(is_valid, arrival_year - floor(birth_year).try_cast("int"))


def age_band() -> Column:
    """Bucket age by decade: 0, 10, 20 and so on."""
    return (floor(age() / 10) * 10).cast("int")


def admission_number() -> Column:
    """Return admnum, replacing the placeholder 0 with null."""
    return when(col("admnum") != 0, col("admnum"))


def traveller_number() -> Column:
    """Return insnum, replacing empty strings with null."""
    return null_if_empty("insnum")


def is_withdrawal() -> Column:
    """Check whether an amendment is a delete. Any other change_kind, even null, is an upsert."""
    return col("change_kind").eqNullSafe("D")


def get_season_bounds(season_name: str, year: int) -> tuple[date, date]:
    """Return the first and last dates of a season."""
    start, end = SEASONS[season_name]
    return date(year, *start), date(year, *end)


def season(day: Column | str) -> Column:
    """Return the season name for a date."""
    month_and_day = F.month(day) * 100 + dayofmonth(day)
    season_ends = {
        name: month * 100 + end_day for name, (_, (month, end_day)) in SEASONS.items()
    }
    return coalesce(
        *[when(month_and_day <= end, name) for name, end in season_ends.items()]
    )
