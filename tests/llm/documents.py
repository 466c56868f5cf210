"""Small document datasets for tests. All text is synthetic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "document",
        "digest",
        "winner",
        "kept",
        "repeat",
        "node",
        "size",
        "values",
        "row",
    ),
    *(
        "ids",
        "length",
        "offset",
        "score",
        "label",
        "held_out",
        "spans",
        "word",
        "_salt",
        "a.b",
    ),
)

LONG_TEXT = " ".join(f"word{n * n % 1009} and{n % 97}" for n in range(30_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "The same row twice, with some more words after it."),
    (5, "The same row twice, with some more words after it."),
    (6, "One id with a first text"),
    (6, "and the same id with another text."),
    (None, "A text without an id."),
    (None, "A  text without an id."),
    (None, None),
    (7, "naïve café 😀 中文 x  y é \x00 ▁ it's  <|endoftext|> </s>\n\n end "),
    (8, LONG_TEXT),
    (9, "x" * 30_000),
    (-(2**62), "12345 !!! ..."),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for column name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return create_df(spark, "doc_id long, text string", rows).select(
        "*", *extra_columns
    )
