"""Convert SAS day numbers in arrival records to dates, with optional strict validation."""

from pyspark.sql import Column, DataFrame

from landfall.functions.arrivals import arrival_date, departure_date
from landfall.functions.dates import is_invalid_day_number


class InvalidDayNumberError(ValueError):
    """Raised when a day number is NaN, infinite, or outside the years 1 to 9999."""


def convert_day_numbers(arrivals: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's arrival_id and dates, flagging invalid day numbers as `unusable`."""
    if strict:
        validate_day_numbers(arrivals)
    return arrivals.select(
        "arrival_id",
        arrival_date().alias("arrival_date"),
        departure_date().alias("departure_date"),
        _has_invalid_day_number().alias("unusable"),
    )


def validate_day_numbers(arrivals: DataFrame) -> None:
    """Raise on the first invalid day number found, even in a row that a later join would drop."""
    for row in (
        arrivals.where(_has_invalid_day_number()).select("arrdate", "depdate").take(1)
    ):
        raise InvalidDayNumberError(
            f"Unusable day number in a record with arrdate {row.arrdate} and depdate {row.depdate}"
        )


def _has_invalid_day_number() -> Column:
    return is_invalid_day_number("arrdate") | is_invalid_day_number("depdate")
