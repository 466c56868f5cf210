"""Predicates, conversions and aggregates for numeric and string columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when

UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Relative tolerance: smaller differences between means are rounding error from summation order.
_CONSTANT_TOLERANCE = 1e-13


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow names like `No. of Veterans`."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(as_column(column).cast("double")) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Check whether all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, as_column(column)).otherwise(0))


def safe_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation. In each row, x and y must be both null or both non-null.

    Return null if either column is constant, where `corr` would fail or amplify rounding error.
    """
    non_constant_checks = [
        F.max(col) - F.min(col) > _CONSTANT_TOLERANCE * F.max(F.abs(col))
        for col in (x, y)
    ]
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(and_(*non_constant_checks), pearson)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return when(as_column(text) != "", as_column(text))


def is_decimal(text: Column | str) -> Column:
    """Check for a plain decimal such as -12.5, with no plus sign, exponent, whitespace or NaN."""
    return is_full_match(text, f"-?{UNSIGNED_DECIMAL_PATTERN}")


def parse_double(text: Column | str) -> Column:
    """Parse a plain decimal as a double. Return null for any other string."""
    return when(is_decimal(text), as_column(text).try_cast("double"))


def parse_integer(text: Column | str, type_name: str = "int") -> Column:
    """Parse digits with an optional minus sign. Return null on invalid input or overflow."""
    return when(is_full_match(text, "-?[0-9]+"), as_column(text).try_cast(type_name))
