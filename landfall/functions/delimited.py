"""Split CSV lines using strict quoting rules.

A field must either contain no double quotes or be fully quoted. In a quoted field, the separator
is literal and quotes are escaped by doubling. Spark's CSV reader silently accepts malformed
quoting, but loads must flag such lines, so these expressions are used instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from landfall.functions.values import is_full_match


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed."""
    sep_pattern = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted = '[^"]*+(?:""[^"]*+)*+'
    unquoted = f'[^"{sep_pattern}]*+'
    field_pattern = f'(?:"{quoted}"|{unquoted})'
    has_valid_quoting = is_full_match(
        line, f"{field_pattern}(?:{sep_pattern}{field_pattern})*+"
    )
    value_pattern = f'"?+((?<="){quoted}|{unquoted})"?+{sep_pattern}'
    values = regexp_extract_all(concat(line, lit(separator)), lit(value_pattern))
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        has_valid_quoting, values
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_fields`. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def first_field_is(line: Column, separator: str, expected: str) -> Column:
    """Check whether a line has valid quoting and its first field equals `expected`.

    A prefix check avoids splitting most lines.
    """
    has_prefix = line.startswith(expected) | line.startswith(f'"{expected}"')
    return has_prefix & get(split_fields(line, separator), 0).eqNullSafe(expected)
