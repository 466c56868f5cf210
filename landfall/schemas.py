"""Input table schemas and domain constants."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The reporting year, the last complete year of temperature readings, and the country treated
# as domestic. Used as default arguments.
TRAVEL_YEAR = 2016
CLIMATE_YEAR = 2012
HOME_COUNTRY = "United States"

# Values of i94visa.
BUSINESS, TOURIST, STUDENT = 1, 2, 3
VISA_CLASSES = {"business": BUSINESS, "tourist": TOURIST, "student": STUDENT}

# Fields that are required in every arrival file and replaced by an amendment.
CORE_FIELDS = (
    "arrdate",
    "depdate",
    "i94mon",
    "i94visa",
    "i94port",
    "i94addr",
    "biryear",
    "gender",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset_schema(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


ARRIVALS = _schema(
    arrival_id=_LONG,
    file_month=_INT,
    i94yr=_DOUBLE,
    i94mon=_DOUBLE,
    i94cit=_DOUBLE,
    i94res=_DOUBLE,
    i94port=_TEXT,
    arrdate=_DOUBLE,
    i94mode=_DOUBLE,
    i94addr=_TEXT,
    depdate=_DOUBLE,
    i94bir=_DOUBLE,
    i94visa=_DOUBLE,
    dtadfile=_TEXT,
    occup=_TEXT,
    biryear=_DOUBLE,
    dtaddto=_TEXT,
    gender=_TEXT,
    insnum=_TEXT,
    airline=_TEXT,
    admnum=_LONG,
    fltno=_TEXT,
    visatype=_TEXT,
)

ARRIVAL_CORE = subset_schema(ARRIVALS, CORE_FIELDS)

AMENDMENTS = _schema(
    amendment_id=_LONG,
    arrival_id=_LONG,
    issued_at=TimestampType(),
    change_kind=_TEXT,
    **{field.name: field.dataType for field in ARRIVAL_CORE},
    remark=_TEXT,
)

TEMPERATURES = _schema(
    dt=DateType(),
    average_temperature=_DOUBLE,
    average_temperature_uncertainty=_DOUBLE,
    city=_TEXT,
    country=_TEXT,
    latitude=_TEXT,
    longitude=_TEXT,
)

AIRPORTS = _schema(
    ident=_TEXT,
    airport_type=_TEXT,
    airport_name=_TEXT,
    elevation_ft=_INT,
    continent=_TEXT,
    iso_country=_TEXT,
    iso_region=_TEXT,
    municipality=_TEXT,
    gps_code=_TEXT,
    iata_code=_TEXT,
    local_code=_TEXT,
    coordinates=_TEXT,
)

DEMOGRAPHICS = _schema(
    city=_TEXT,
    state_name=_TEXT,
    median_age=_DOUBLE,
    male_population=_INT,
    female_population=_INT,
    total_population=_INT,
    number_of_veterans=_INT,
    foreign_born=_INT,
    average_household_size=_DOUBLE,
    state_code=_TEXT,
    race=_TEXT,
    race_count=_INT,
)

CODE_LABELS = _schema(code_kind=_TEXT, code=_TEXT, meaning=_TEXT)

LINES = _schema(line_no=_LONG, line_text=_TEXT)

SAS_FILES = _schema(file_id=_LONG, file_name=_TEXT, content=BinaryType())

TABLES = {
    "arrivals": ARRIVALS,
    "amendments": AMENDMENTS,
    "temperatures": TEMPERATURES,
    "airports": AIRPORTS,
    "demographics": DEMOGRAPHICS,
    "code_labels": CODE_LABELS,
    "temperature_lines": LINES,
    "airport_lines": LINES,
    "demographic_lines": LINES,
    "sas_files": SAS_FILES,
}
