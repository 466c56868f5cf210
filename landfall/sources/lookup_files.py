"""Read the three lookup files: airports, city demographics and temperatures.

The files are CSV with one record per line. Parsing is permissive, so malformed lines neither fail
the load nor get dropped. Values that don't match the declared schema become null, and the row is
flagged and keeps its raw text for inspection.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructType

from landfall import schemas
from landfall.functions.dates import parse_iso_date
from landfall.functions.delimited import field_text, first_field_is, split_fields
from landfall.functions.values import parse_double, parse_integer
from landfall.sources.landing import resolve_current_copy
from landfall.storage import files


@dataclass(frozen=True)
class CsvLayout:
    """The CSV format of a lookup file: its name, separator, header line and schema."""

    file_name: str
    separator: str
    header: str
    schema: StructType

    @property
    def headings(self) -> list[str]:
        return self.header.split(self.separator)

    @property
    def first_heading(self) -> str:
        return self.headings[0]

    def is_header(self, line: Column) -> Column:
        return first_field_is(line, self.separator, self.first_heading)


# The three lookup files, with their original upstream headers.
AIRPORTS_CSV = CsvLayout(
    "airports.csv",
    ",",
    "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,"
    "gps_code,iata_code,local_code,coordinates",
    schemas.AIRPORTS,
)
DEMOGRAPHICS_CSV = CsvLayout(
    "demographics.csv",
    ";",
    "City;State;Median Age;Male Population;Female Population;Total Population;"
    "Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count",
    schemas.DEMOGRAPHICS,
)
TEMPERATURES_CSV = CsvLayout(
    "temperatures.csv",
    ",",
    "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude",
    schemas.TEMPERATURES,
)

LAYOUTS = {
    "airports": AIRPORTS_CSV,
    "demographics": DEMOGRAPHICS_CSV,
    "temperatures": TEMPERATURES_CSV,
}

# Tables in the data folder that hold an updated version of each file, one line per row.
LINE_TABLES = {
    "airport_lines": AIRPORTS_CSV,
    "demographic_lines": DEMOGRAPHICS_CSV,
    "temperature_lines": TEMPERATURES_CSV,
}

_PARSERS = {
    IntegerType(): parse_integer,
    DoubleType(): parse_double,
    DateType(): parse_iso_date,
}


class LookupFiles(NamedTuple):
    """The locations of the three lookup files."""

    airports: str
    demographics: str
    temperatures: str

    @classmethod
    def in_folder(cls, folder: str) -> "LookupFiles":
        """Build the paths under `folder` using the standard landing zone file names."""
        return cls(
            **{
                name: files.join_path(folder, layout.file_name)
                for name, layout in LAYOUTS.items()
            }
        )


def read_lines(spark: SparkSession, location: str, crlf: bool = False) -> DataFrame:
    """Read a file or landing path as (line_no, line_text) rows.

    Lines are split on LF. A trailing CR is kept unless `crlf` is set. Sequential numbering would
    need an extra pass, so line_no is a sort key that preserves line order.
    """
    text_df = spark.read.text(
        files.escape_glob(resolve_current_copy(spark, location)), lineSep="\n"
    )
    line = regexp_replace("value", r"\r\z", "") if crlf else col("value")
    row_id = monotonically_increasing_id().alias("row")
    sort_key = struct("_metadata.file_name", "_metadata.file_block_start", row_id)
    return text_df.select(sort_key.alias("line_no"), line.alias("line_text"))


def split_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Drop empty lines and headers, and split the rest into `fields` (see `split_fields`)."""
    line = col("line_text")
    # Wrap the split in a generator (explode) so it is evaluated once. With a plain column,
    # predicate pushdown would inline the split into every downstream filter.
    fields = explode(array(split_fields(line, layout.separator)))
    return lines_df.where((line != "") & ~layout.is_header(line)).withColumn(
        "fields", fields
    )


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each record in line_text into typed columns, placed after the other input columns.

    `malformed` flags invalid quoting, a wrong field count, or a value that can't be parsed as its
    declared type. For those rows, `malformed_text` holds the raw line.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    raw_values = {
        name: field_text(get("fields", i)) for i, name in enumerate(layout.schema.names)
    }
    typed_values = {
        column.name: _PARSERS[column.dataType](column.name)
        for column in layout.schema
        if column.dataType in _PARSERS
    }
    is_malformed = ~array_size("fields").eqNullSafe(len(raw_values))
    for name in typed_values:
        is_malformed |= col(name).isNotNull() & col(f"typed_{name}").isNull()
    return (
        split_records(lines_df, layout)
        .withColumns(raw_values)
        .withColumns({f"typed_{name}": value for name, value in typed_values.items()})
        .withColumn("malformed", is_malformed)
        .select(
            *passthrough_columns,
            *[
                col(f"typed_{name}" if name in typed_values else name).alias(name)
                for name in raw_values
            ],
            "malformed",
            when(col("malformed"), col("line_text")).alias("malformed_text"),
        )
    )
