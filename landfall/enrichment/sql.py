"""The enrichment's results in DuckDB SQL."""

from landfall.climate.sql import NEAREST_STATIONS
from landfall.functions.sql import ARRIVAL_DATE, DATED_ARRIVALS, DEPARTURE_DATE
from landfall.sources.sql import (
    TYPED_AIRPORT_LINES,
    TYPED_DEMOGRAPHIC_LINES,
    TYPED_TEMPERATURE_LINES,
)

_STATE_METRICS = """avg(total_population) AS avg_population, avg(foreign_born) AS avg_foreign_born,
    avg(average_household_size) AS avg_household_size, avg(median_age) AS avg_median_age"""


def build_analytic_query(
    keep: str = "",
    arrivals: str = "arrivals",
    airports: str = "airports",
    demographics: str = "demographics",
    temperatures: str = "temperatures",
) -> str:
    """The analytic rows of the given relations, with the arrival column `keep` in front.

    Unlike the job, which joins the lookups with each other, this finds the climate of every port
    and day on which somebody arrived, and joins that back to the arrivals.
    """
    return f"""
    WITH visits AS (
        SELECT *, {ARRIVAL_DATE} AS arrival_date, {DEPARTURE_DATE} AS departure_date
        FROM {arrivals} WHERE i94addr IS NOT NULL),
    port_days AS (
        SELECT DISTINCT i94port, arrival_date, city, country, average_temperature
        FROM (SELECT DISTINCT i94port, arrival_date FROM visits)
        JOIN {airports} ON iata_code = i94port
        JOIN {temperatures} ON city = municipality AND month(dt) = month(arrival_date)
        WHERE year(dt) = 2012 AND country IS NOT NULL AND NOT isnan(average_temperature)),
    states AS (
        SELECT state_code, {_STATE_METRICS} FROM {demographics} GROUP BY state_name, state_code)
    SELECT {keep and f"{keep},"} arrival_date, departure_date, i94mon AS arrival_month,
        i94port AS origin_airport_code, i94visa AS visa_code, i94addr AS stay_state,
        city AS origin_city, country AS origin_country, avg_population, avg_foreign_born,
        avg_household_size, avg_median_age, average_temperature AS origin_avg_temperature
    FROM visits JOIN port_days USING (i94port, arrival_date)
    LEFT JOIN states ON state_code = i94addr"""


ANALYTIC_ROWS = build_analytic_query()

LATER_VERSION_ANALYTIC_ROWS = build_analytic_query(
    airports=f"({TYPED_AIRPORT_LINES})",
    demographics=f"({TYPED_DEMOGRAPHIC_LINES})",
    temperatures=f"({TYPED_TEMPERATURE_LINES})",
)

CONVERTED_DAY_NUMBERS = f"""
SELECT arrival_id, arrival_date, departure_date, (arrdate IS NOT NULL AND arrival_date IS NULL)
    OR (depdate IS NOT NULL AND departure_date IS NULL) AS unusable
FROM {DATED_ARRIVALS}"""

STATE_AVERAGES = """
SELECT state_name, state_code, avg(median_age) AS avg_median_age,
    avg(male_population) AS avg_male_population, avg(female_population) AS avg_female_population,
    avg(total_population) AS avg_total_population,
    avg(number_of_veterans) AS avg_number_of_veterans, avg(foreign_born) AS avg_foreign_born,
    avg(average_household_size) AS avg_average_household_size, avg(race_count) AS avg_race_count
FROM demographics GROUP BY state_name, state_code"""

PORT_MONTH_CLIMATE = """
SELECT DISTINCT iata_code, CAST(month(dt) AS INTEGER) AS month_no, city, country,
    average_temperature
FROM airports JOIN temperatures ON city = municipality
WHERE iata_code IS NOT NULL AND year(dt) = 2012 AND country IS NOT NULL
    AND NOT isnan(average_temperature)"""


def _label(kind: str, code: str) -> str:
    return f"""(SELECT min(nullif(trim(meaning, ' '), '')) FROM code_labels
        WHERE code_kind = '{kind}' AND code = {code})"""


def _cast_to_code(number: str) -> str:
    return f"if({number} = floor({number}), CAST(TRY_CAST({number} AS HUGEINT) AS VARCHAR), NULL)"


DECODED_ARRIVALS = f"""
SELECT arrival_id, {_label("country", _cast_to_code("i94cit"))} AS citizenship,
    {_label("country", _cast_to_code("i94res"))} AS residence, {_label("port", "i94port")} AS port_name,
    {_label("state", "i94addr")} AS state_name,
    {_label("mode", _cast_to_code("i94mode"))} AS travel_mode,
    {_label("visa", _cast_to_code("i94visa"))} AS visa_class,
    {_label("occupation", "occup")} AS occupation
FROM arrivals"""

HOME_TEMPERATURES = f"""
SELECT *, (
    SELECT avg(average_temperature) FROM temperatures
    WHERE isfinite(average_temperature) AND year(dt) = 2012 AND month(dt) = month(arrival_date)
        AND upper(country) = upper(residence)) AS home_temperature
FROM (
    SELECT arrival_id, arrival_date, {_label("country", _cast_to_code("i94res"))} AS residence
    FROM {DATED_ARRIVALS})"""

MONTHLY_HOME_TEMPERATURES = f"""(
    SELECT i94res, residence, month(dt) AS month_no, avg(average_temperature) AS home_temperature
    FROM (
        SELECT DISTINCT i94res, {_label("country", _cast_to_code("i94res"))} AS residence FROM arrivals)
    JOIN temperatures ON upper(country) = upper(residence)
    WHERE isfinite(average_temperature) AND year(dt) = 2012 GROUP BY ALL)"""

ENRICHED_WITHOUT_FANOUT = f"""
WITH port_stations AS (
    SELECT iata_code AS i94port, n.* FROM ({NEAREST_STATIONS}) n JOIN airports USING (ident)
    WHERE city IS NOT NULL QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY ident) = 1),
readings AS (
    SELECT city, country, latitude, longitude, month(dt) AS month_no,
        avg(average_temperature) AS port_temperature
    FROM temperatures WHERE year(dt) = 2012 AND isfinite(average_temperature) GROUP BY ALL),
states AS (SELECT state_code AS i94addr, {_STATE_METRICS} FROM demographics GROUP BY state_code)
SELECT arrival_id, arrival_date, ident, city AS station_city, country AS station_country,
    port_temperature, avg_population, avg_foreign_born, avg_household_size, avg_median_age
FROM (SELECT *, month(arrival_date) AS month_no FROM {DATED_ARRIVALS})
LEFT JOIN port_stations USING (i94port)
LEFT JOIN readings USING (city, country, latitude, longitude, month_no)
LEFT JOIN states USING (i94addr)"""

LATEST_KNOWN_TEMPERATURES = f"""
WITH port_days AS (
    SELECT i94port, arrival_date, count(*) AS arrival_rows FROM {DATED_ARRIVALS}
    WHERE i94port IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL),
latest AS (
    SELECT i94port, arrival_date, city, country, dt, average_temperature
    FROM port_days JOIN airports ON iata_code = i94port
    JOIN temperatures ON city = municipality AND month(dt) = month(arrival_date)
    WHERE dt <= arrival_date AND isfinite(average_temperature) AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY i94port, arrival_date, city, country
        ORDER BY dt DESC, average_temperature) = 1)
SELECT i94port, arrival_date, city, country, arrival_rows, dt AS reading_date,
    average_temperature AS temperature
FROM port_days LEFT JOIN latest USING (i94port, arrival_date)"""
