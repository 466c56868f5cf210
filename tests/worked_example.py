"""Synthetic input data and the expected analytic rows, computed by hand."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from landfall import schemas
from landfall.enrichment.lookups import Lookups
from landfall.sources.lookup_files import LookupFiles
from tests.support import create_arrow_table, to_sas_date

ARRIVALS = {
    "arrivals_1": [
        (20545.0, 20552.0, 4.0, 2.0, "LOS", "CA", 1980.0, "F"),
        (20545.0, 20560.0, 4.0, 2.0, "LOS", "CA", 1985.0, "M"),
        (
            20545.0,
            None,
            4.0,
            3.0,
            "LOS",
            "ZZ",
            1990.0,
            "M",
        ),  # kept with null demographics
        (20545.0, 20552.0, 4.0, 2.0, "LOS", None, 1990.0, "M"),  # dropped: null state
        (
            None,
            20552.0,
            4.0,
            2.0,
            "LOS",
            "CA",
            1990.0,
            "M",
        ),  # dropped: null arrival date
        (
            20574.0,
            20580.0,
            4.0,
            1.0,
            "LOS",
            "NY",
            1975.0,
            "F",
        ),  # month boundary: April 30
        (20463.0, 20470.0, 1.0, 2.0, "LOS", "CA", 1975.0, "F"),
    ],
    "arrivals_2": [
        (20576.0, 20580.0, 5.0, 2.0, "NYC", "NY", 1970.0, "F"),
        (20630.0, 20640.0, 6.0, 3.0, "LOS", "NY", 1970.0, "F"),
        (
            20576.0,
            20580.0,
            5.0,
            1.0,
            "NOC",
            "CA",
            1970.0,
            "F",
        ),  # dropped: null airport city
        (
            20576.0,
            20580.0,
            5.0,
            1.0,
            "XXX",
            "CA",
            1970.0,
            "F",
        ),  # dropped: no matching airport
        (
            20606.0,
            20610.0,
            6.0,
            1.0,
            "NYC",
            "CA",
            1970.0,
            "F",
        ),  # dropped: null temperature
        (
            20576.5,
            20580.0,
            5.0,
            2.0,
            "NYC",
            "DC",
            1960.0,
            "M",
        ),  # join fan-out: DC has two names
    ],
}

DEMOGRAPHICS_CSV = """\
City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;\
Foreign-born;Average Household Size;State Code;Race;Count
Los A;California;34.0;10;90;100;1;40;2.5;CA;White;50
Los A;California;34.0;10;90;100;1;40;2.5;CA;Asian;20
Fresno;California;31.0;;;40;;;3.25;CA;White;10
New Y;New York;36.0;20;180;200;2;80;2.0;NY;White;90
Nowhere;Nullstate;50.0;1;0;1;0;1;1.0;;White;1
Wash;District of Columbia;33.0;5;55;60;3;8;2.25;DC;White;4
Wash;D.C.;33.0;5;57;62;3;8;2.25;DC;Asian;2
"""

AIRPORTS_CSV = """\
ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,\
local_code,coordinates
K1,large,West Field,125,NA,US,US-CA,Los Angeles,,LOS,,"-118.4, 33.9"
K2,large,East Field,13,NA,US,US-NY,New York,,NYC,,"-73.8, 40.6"
K3,small,No City,,NA,US,US-CA,,,NOC,,
K4,small,No Code,,NA,US,US-MA,Boston,,,,
K5,heli,West Pad,,NA,US,US-CA,Los Angeles,,LOS,,
K6,small,River Field,,NA,US,US-NJ,Newark,,NYC,,
"""

TEMPERATURES_CSV = """\
dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude
2011-12-01,9.0,0.1,Los Angeles,United States,34N,118W
2012-01-01,18.0,0.1,Los Angeles,Chile,37S,72W
2012-04-01,15.5,0.1,Los Angeles,United States,34N,118W
2012-04-01,12.0,0.1,Los Angeles,Chile,37S,72W
2012-06-01,21.0,0.1,Los Angeles,United States,34N,118W
2012-06-01,9.5,0.1,Los Angeles,Chile,37S,72W
2012-05-01,17.25,0.1,New York,United States,41N,74W
2012-06-01,,0.1,New York,United States,41N,74W
2013-01-01,1.0,0.1,New York,United States,41N,74W
2013-04-01,99.0,0.1,Los Angeles,United States,34N,118W
"""

_CITY_BY_PORT = {"LOS": "Los Angeles", "NYC": "New York"}
_CA = (80.0, 40.0, 2.75, 33.0)
_NY = (200.0, 80.0, 2.0, 36.0)
_NONE = (None,) * 4
_HOME_COUNTRY = "United States"


def _build_analytic_row(
    arrival, departure, port, visa, state, country, demographics, temperature
) -> tuple:
    dates = [
        month_day and date.fromisoformat(f"2016-{month_day}")
        for month_day in (arrival, departure)
    ]
    month = float(dates[0].month)
    return (
        *dates,
        month,
        port,
        visa,
        state,
        _CITY_BY_PORT[port],
        country,
        *demographics,
        temperature,
    )


ANALYTIC_ROWS = [
    _build_analytic_row("01-10", "01-17", "LOS", 2.0, "CA", "Chile", _CA, 18.0),
    _build_analytic_row("04-01", "04-08", "LOS", 2.0, "CA", "Chile", _CA, 12.0),
    _build_analytic_row("04-01", "04-08", "LOS", 2.0, "CA", _HOME_COUNTRY, _CA, 15.5),
    _build_analytic_row("04-01", "04-16", "LOS", 2.0, "CA", "Chile", _CA, 12.0),
    _build_analytic_row("04-01", "04-16", "LOS", 2.0, "CA", _HOME_COUNTRY, _CA, 15.5),
    _build_analytic_row("04-01", None, "LOS", 3.0, "ZZ", "Chile", _NONE, 12.0),
    _build_analytic_row("04-01", None, "LOS", 3.0, "ZZ", _HOME_COUNTRY, _NONE, 15.5),
    _build_analytic_row("04-30", "05-06", "LOS", 1.0, "NY", "Chile", _NY, 12.0),
    _build_analytic_row("04-30", "05-06", "LOS", 1.0, "NY", _HOME_COUNTRY, _NY, 15.5),
    _build_analytic_row(
        "05-02",
        "05-06",
        "NYC",
        2.0,
        "DC",
        _HOME_COUNTRY,
        (60.0, 8.0, 2.25, 33.0),
        17.25,
    ),
    _build_analytic_row(
        "05-02",
        "05-06",
        "NYC",
        2.0,
        "DC",
        _HOME_COUNTRY,
        (62.0, 8.0, 2.25, 33.0),
        17.25,
    ),
    _build_analytic_row("05-02", "05-06", "NYC", 2.0, "NY", _HOME_COUNTRY, _NY, 17.25),
    _build_analytic_row("06-25", "07-05", "LOS", 3.0, "NY", "Chile", _NY, 9.5),
    _build_analytic_row("06-25", "07-05", "LOS", 3.0, "NY", _HOME_COUNTRY, _NY, 21.0),
]


def deliver(folder: Path) -> str:
    """Write the two arrival Parquet files and the three lookup CSV files to a folder."""
    for name, records in ARRIVALS.items():
        pq.write_table(
            create_arrow_table(schemas.ARRIVAL_CORE, records),
            folder / f"{name}.parquet",
        )
    csv_contents = AIRPORTS_CSV, DEMOGRAPHICS_CSV, TEMPERATURES_CSV
    for path, content in zip(LookupFiles.in_folder(str(folder)), csv_contents):
        Path(path).write_text(content)
    return str(folder)


def lookups(
    spark: SparkSession, folder: str, year: int = schemas.CLIMATE_YEAR
) -> Lookups:
    return Lookups.from_csv(spark, LookupFiles.in_folder(folder), year)


def build_arrival_record(arrival_id: int, arrival_date: str, **overrides) -> dict:
    """Build an arrival matching the lookups: one analytic row in January, two in April or June."""
    defaults = {"arrdate": to_sas_date(arrival_date), "i94port": "LOS", "i94addr": "CA"}
    return {"arrival_id": arrival_id, **defaults, **overrides}
