r"""The chat template, implemented as column expressions.

    <s><|user|>
    Hello</s>
    <|assistant|>
    Hi</s>

Control strings in a role or text are escaped with a backslash after their first character: `</s>`
becomes `<\/s>`. Strings that already look escaped get another one, so every text round-trips.
`[INST]` and `[/INST]` are also escaped, since tokenizers that use `</s>` often reserve them.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    instr,
    lit,
    position,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")

# Matches the first character of a control string, whether escaped or not.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_turn_header(role: Column) -> Column:
    return concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation, or one of its parts, into an array of (role, text)."""

    def parse_turn(turn: Column) -> Column:
        role_start = instr(turn, ROLE_OPEN) + len(ROLE_OPEN)
        role_end = position(lit(ROLE_CLOSE), turn, role_start)
        return struct(
            unescape(substr(turn, role_start, role_end - role_start)).alias("role"),
            unescape(substr(turn, role_end + len(ROLE_CLOSE))).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(spans, extract_span), "")
