"""Generate a small dataset of edge cases. All data, including the malformed CSV, is synthetic.

Only the tables' guaranteed invariants hold: IDs are non-null, and rows sharing an ID are identical.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from landfall import schemas
from landfall.sources.lookup_files import LINE_TABLES
from tests.support import INF, NAN, create_arrow_table, to_sas_date

_NOT_FINITE = [None, NAN, INF, -INF]
_EDGE_CASE_DAYS = _NOT_FINITE + [
    0.0,
    -0.5,
    -1.5,
    1e12,
    -1e300,
    to_sas_date("1582-10-10"),
    to_sas_date("2012-04-10"),
]
_EDGE_CASE_DAYS += [
    to_sas_date("0001-01-01"),
    to_sas_date("0001-01-01") - 0.5,
    to_sas_date("9999-12-31") + 0.9,
    2936550.0,
]
_BOUNDARY_DAYS = [
    to_sas_date(text)
    for text in """2015-12-31 2016-01-01 2016-01-29 2016-02-29 2016-03-20 2016-03-21 2016-04-01
    2016-04-30 2016-06-20 2016-06-21 2016-06-30 2016-07-01 2016-09-22 2016-09-23 2016-09-30
    2016-10-01 2016-10-31 2016-11-01 2016-11-28 2016-12-31 2017-01-01""".split()
]
_FILING_DATES = ["20160401", "20161229", "20161230", "20161231", "20170101"]
_EDGE_CASE_DATES = [
    None,
    "",
    "0",
    "D/S",
    "00000000",
    "00000101",
    "01010000",
    "2016 1 1",
    "20160231",
]
_EDGE_CASE_BIRTH_YEARS = _NOT_FINITE + [1896.9, 2017.0]
_PORTS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
_EDGE_CASE_PORTS = [
    None,
    "",
    " ",
    "aaa",
    " BBB ",
    "AAA\n",
    "ZZZ",
    "0",
    "ÄÄÄ",
    "ßß",
    "GGG",
    "HHH",
]
_EDGE_CASE_AIRPORT_CODES = _EDGE_CASE_PORTS[:2] + _EDGE_CASE_PORTS[7:]
_EDGE_CASE_NAMES = ["", '"' * 9000, "x," * 9000]
_EDGE_CASE_REGIONS = [None, "US-", "us-CA", "CL-01"]
_DC_NAME_VARIANTS = [None, "D.C.", "Columbia"]
_STATES = ["CA", "NY", "DC", "TX", "WA", "OR"]
_EDGE_CASE_STATES = [None, "", "ca", "NY ", "ZZ", "～", "\U0001f600", "a/b=c", "CA\n"]
_CITIES = ["Alton", "Brook", "Carré", "Dale, Upper", 'El "Paso"']
_EDGE_CASE_CITIES = [None, "", " alton", "BROOK", "Altn", "Brooks!", "Nowhere"]
_COUNTRIES = ["United States", "Chile", "Île Verte", "united states", "Peru"]
_NUMERIC_CODES = [101.0, 102.0, 103.0, 104.0, 105.0, 106.0, 107.0]
_EDGE_CASE_NUMERIC_CODES = _NOT_FINITE + [0.0, -0.0, -7.0, 101.5, 1e15]
_COORDINATES = [
    "10.5, 20.25",
    "-179.9,0",
    "179.9,  -0.1",
    "0, 90",
    "-100.75, 43.25",
    "180, -90",
]
_EDGE_CASE_COORDINATES = [
    None,
    "",
    "12.5",
    "181, 0",
    "0, 90.01",
    "1e1, 2",
    " 1, 2",
    "1, 2\n",
    "+1, 2",
]
_LATITUDES = ["43.25N", "0.00S", "0N", "20.25N", "90S", "33.5S"]
_LONGITUDES = ["100.75W", "179.75E", "180W", "10.5E", "10.50E"]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    generator = _TestDataGenerator(seed)
    arrivals = generator.with_repeats(
        [generator.arrival(arrival_id) for arrival_id in generator.ids(900)]
    )
    tables = {
        "arrivals": arrivals + [arrivals[0]] * 300,
        "amendments": generator.with_repeats(
            [generator.amendment(n, arrivals) for n in generator.ids(400)]
        ),
        "temperatures": generator.with_repeats(generator.temperatures()),
        "airports": [
            generator.airport(f"{generator.choice('KkÅ')}{number}")
            for number in range(40)
        ],
        "demographics": generator.with_repeats(
            [generator.city_figures() for _ in range(60)]
        ),
        "code_labels": generator.with_repeats(generator.labels()),
    }
    updated_lookups = {
        "airport_lines": tables["airports"][5:]
        + [generator.airport(f"K{n}") for n in range(30, 45)],
        "demographic_lines": [generator.city_figures() for _ in range(60)],
        "temperature_lines": tables["temperatures"][::2]
        + generator.temperatures()[::3],
    }
    return tables | {
        name: generator.lines(name, records)
        for name, records in updated_lookups.items()
    }


class _TestDataGenerator(random.Random):
    def mostly(self, typical_values: Sequence, edge_cases: Sequence):
        return self.choice(edge_cases if self.random() < 0.2 else typical_values)

    def ids(self, count: int) -> list[int]:
        return [*range(-5, count), 2**53 + 1, 2**63 - 1, -(2**63)]

    def with_repeats(self, records: list) -> list:
        records = records + self.choices(records, k=len(records) // 8)
        self.shuffle(records)
        return records

    def core_fields(self) -> dict:
        random_day = (
            to_sas_date("2016-01-01") + self.randrange(366) + self.choice([0, 0, 0.9])
        )
        arrival_day = self.choice([random_day, self.choice(_BOUNDARY_DAYS)])
        stay_days = self.choice([-1, 0, 1, 3, 8, 20, 90, 365, 366])
        return {
            "arrdate": self.mostly([arrival_day], _EDGE_CASE_DAYS),
            "depdate": self.mostly(
                [arrival_day + stay_days], _EDGE_CASE_DAYS + [None] * 10
            ),
            "i94mon": self.mostly([1.0, 4.0, 6.0, 12.0], _NOT_FINITE + [4.5]),
            "i94visa": self.mostly([1.0, 2.0, 3.0], _NOT_FINITE + [2.5]),
            "i94port": self.mostly(_PORTS, _EDGE_CASE_PORTS),
            "i94addr": self.mostly(_STATES, _EDGE_CASE_STATES),
            "biryear": self.mostly(
                [1897.0, 1950.5, 1990.0, 2016.9], _EDGE_CASE_BIRTH_YEARS
            ),
            "gender": self.mostly("FM", [None, "", " "]),
        }

    def arrival(self, arrival_id: int) -> dict:
        return self.core_fields() | {
            "arrival_id": arrival_id,
            "file_month": self.choice([1, 2, 6, 10, 12]),
            "i94cit": self.mostly(_NUMERIC_CODES, _EDGE_CASE_NUMERIC_CODES),
            "i94res": self.mostly(_NUMERIC_CODES, _EDGE_CASE_NUMERIC_CODES),
            "i94mode": self.mostly([1.0, 2.0], _EDGE_CASE_NUMERIC_CODES),
            "dtadfile": self.mostly(_FILING_DATES, _EDGE_CASE_DATES),
            "dtaddto": self.mostly(
                ["01012016", "02292016", "12312016", "01012017"], _EDGE_CASE_DATES
            ),
            "occup": self.choice([None, "STU", "stu"]),
            "admnum": self.mostly(range(1, 700), [None, 0, -1, 2**63 - 1]),
            "insnum": self.mostly(
                [None, str(self.randrange(250))], ["", " ", "1", "01"]
            ),
            "visatype": self.choice(["B1", "B2", "F1", None]),
            "airline": self.mostly(["XA", "XB", "XC"], [None, "", "xa"]),
            "fltno": self.mostly(["00001", "00002"], [None, "", "LAND"]),
        }

    def amendment(self, amendment_id: int, arrivals: list[dict]) -> dict:
        arrival = self.choice(arrivals[: self.choice([1, 60, len(arrivals)])])
        issued_at = datetime(2016, 1, 1, tzinfo=UTC) + timedelta(
            days=self.randrange(0, 540, 10)
        )
        return self.core_fields() | {
            "amendment_id": amendment_id,
            "arrival_id": self.mostly([arrival["arrival_id"]], range(5000, 5020)),
            "issued_at": issued_at - timedelta(microseconds=self.randrange(2)),
            "change_kind": self.mostly("UUUD", [None, "d", "D ", ""]),
            "remark": self.choice([None, "two\nlines"]),
        }

    def temperatures(self) -> list[dict]:
        records = []
        for _ in range(16):
            station = {
                "city": self.mostly(_CITIES, _EDGE_CASE_CITIES[:3]),
                "country": self.mostly(_COUNTRIES, [None, ""]),
                "latitude": self.mostly(_LATITUDES, [None, "91N", "-5N", "5n", "N"]),
                "longitude": self.mostly(_LONGITUDES, [None, "181E", "10.E"]),
            }
            years = [
                2012,
                *self.sample([1959, 2008, 2010, 2011, 2013, 2016], self.randrange(4)),
            ]
            has_gaps = self.random() < 0.5
            for year, month in (
                (year, month) for year in years for month in range(1, 13)
            ):
                for day_of_month in self.mostly(
                    [[1]], [[1, 15], [1, 1], [] if has_gaps else [28]]
                ):
                    temperature = self.randrange(-40, 120) / 4
                    temperature = self.mostly(
                        [temperature], _NOT_FINITE if has_gaps else [0.0]
                    )
                    reading = {
                        "dt": date(year, month, day_of_month),
                        "average_temperature": temperature,
                        "average_temperature_uncertainty": self.choice([None, 0.25]),
                    }
                    records.append(station | reading)
        return records + [records[0] | {"dt": None}]

    def airport(self, ident: str) -> dict:
        return {
            "ident": ident,
            "airport_type": self.choice(["heliport", "closed", None]),
            "airport_name": self.mostly(
                ["Field", 'The "Big", Field'], _EDGE_CASE_NAMES
            ),
            "elevation_ft": self.choice([None, -40, 2**31 - 1]),
            "continent": "NA",
            "iso_region": self.mostly([f"US-{s}" for s in _STATES], _EDGE_CASE_REGIONS),
            "municipality": self.mostly(_CITIES, _EDGE_CASE_CITIES),
            "iata_code": self.choice(
                [self.choice(_PORTS), self.choice(_EDGE_CASE_AIRPORT_CODES)]
            ),
            "coordinates": self.mostly(_COORDINATES, _EDGE_CASE_COORDINATES),
        }

    def city_figures(self) -> dict:
        state_code = self.mostly(_STATES[:5], _EDGE_CASE_STATES[:2])
        return {
            "city": self.mostly(_CITIES, _EDGE_CASE_CITIES),
            "state_code": state_code,
            "state_name": (
                self.choice(_DC_NAME_VARIANTS)
                if state_code == "DC"
                else f"State; {state_code}"
            ),
            "median_age": self.mostly([30.5, 33.0, 41.25], _NOT_FINITE[:3]),
            "total_population": self.mostly(
                range(1000, 90000), [None, 0, -5, 2**31 - 1]
            ),
            "foreign_born": (
                None if state_code == "TX" else self.mostly(range(900), [None])
            ),
            "average_household_size": self.mostly([2.5], [None]),
            "race_count": self.randrange(100),
        }

    def labels(self) -> list[tuple]:
        codes_by_kind = {
            "country": "101 102 103 104.0 0105 106 0 -0 -7 NaN 1E15".split(),
            "port": ["AAA", "BBB", ""],
            "state": ["CA", "ca"],
            "mode": ["1", " 2"],
            "visa": ["1", "2", "3", "2.5"],
            "occupation": ["STU"],
            "Country": ["107"],
        }
        labels = ["CHILE", " PERU ", "ÎLE VERTE", "United States", "\tChile"]
        return [
            (kind, code, self.mostly(labels, [None, "", "  "]))
            for kind, codes in codes_by_kind.items()
            for code in codes
            for _ in range(self.randint(1, 2))
        ]

    def lines(self, table_name: str, records: list[dict]) -> list[tuple]:
        layout = LINE_TABLES[table_name]
        header = [layout.first_heading, *layout.schema.names[1:]]
        invalid_values = [
            "n/a",
            "1e3",
            "+1",
            " 1",
            "1.",
            ".5",
            "2147483648",
            "2012-02-30",
            "2012-1-01",
        ]
        malformed_quotes = ['a"b', '"a"b', '"a', ' "a"', '"""']
        quoted_header = layout.separator.join(f'"{name}"' for name in header)
        lines = ["", quoted_header, '""', layout.first_heading]
        for record in self.with_repeats(records):
            values = [record.get(name) for name in layout.schema.names]
            fields = [self.csv_field(value, layout.separator) for value in values]
            if self.random() < 0.1:
                fields[self.randrange(len(fields))] = self.choice(
                    invalid_values + malformed_quotes
                )
            if self.random() < 0.05:
                fields = self.choice(
                    [fields[:-1], fields[:2], fields + ["more"], fields + [""]]
                )
            lines.append(layout.separator.join(fields))
        self.shuffle(lines)
        numbered_lines = list(
            zip(range(-3, 10**6, 2), [layout.separator.join(header), *lines])
        )
        self.shuffle(numbered_lines)
        return numbered_lines

    def csv_field(self, value: object, separator: str) -> str:
        text = "" if value is None else str(value)
        should_quote = '"' in text or separator in text or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text
