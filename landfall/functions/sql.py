"""DuckDB reference expressions for the arrival fields.

Each package has a module like this one that defines its expected results as plain SQL over the
input tables, without optimizing for scale. The tests compare the Spark jobs against these queries.
"""


def _day_number_to_date(number: str) -> str:
    """Build SQL to convert day numbers -715509 (0001-01-01) to 2936549 (9999-12-31) into dates."""
    return f"""(CASE WHEN isfinite({number}) AND floor({number}) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + CAST(floor({number}) AS INTEGER) END)"""


def _parse_compact_date(text: str, date_format: str) -> str:
    parsed = f"try_strptime({text}, '{date_format}')"
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND year({parsed}) >= 1
        THEN CAST({parsed} AS DATE) END)"""


ARRIVAL_DATE = _day_number_to_date("arrdate")
DEPARTURE_DATE = _day_number_to_date("depdate")
FILING_DATE = _parse_compact_date("dtadfile", "%Y%m%d")
ADMITTED_UNTIL_DATE = _parse_compact_date("dtaddto", "%m%d%Y")

CORE_COLUMNS = "arrdate, depdate, i94mon, i94visa, i94port, i94addr, biryear, gender"

DATED_ARRIVALS = f"""(
    SELECT *, {ARRIVAL_DATE} AS arrival_date, {DEPARTURE_DATE} AS departure_date FROM arrivals)"""
