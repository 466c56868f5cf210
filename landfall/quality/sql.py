"""DuckDB SQL implementations of the data quality reports."""

from string import ascii_lowercase, ascii_uppercase

from landfall.enrichment.analytic import ANALYTIC_COLUMNS, REQUIRED_COLUMNS
from landfall.enrichment.sql import (
    ANALYTIC_ROWS,
    LATER_VERSION_ANALYTIC_ROWS,
    build_analytic_query,
)
from landfall.functions.sql import CORE_COLUMNS, DATED_ARRIVALS, FILING_DATE
from landfall.schemas import AIRPORTS, TABLES
from landfall.sources.sql import TYPED_AIRPORT_LINES

_union_all = " UNION ALL ".join

_NULL_COUNTS = _union_all(
    f"""SELECT '{check_list}' AS check_list, '{column}' AS column_name, {position} AS list_position,
        count(*) - count({column}) AS null_rows FROM analytic"""
    for check_list, columns in (
        ("required", REQUIRED_COLUMNS),
        ("all", ANALYTIC_COLUMNS),
    )
    for position, column in enumerate(columns, start=1)
)

ANALYTIC_NULL_REPORT = f"""
WITH analytic AS ({ANALYTIC_ROWS})
SELECT *, null_rows > 0 AND null_rows = sum(null_rows) OVER (
    PARTITION BY check_list ORDER BY list_position) AS first_failure
FROM ({_NULL_COUNTS})"""

ID_CHECKS = """
WITH counts (check_name, table_name, id_column, bad_count, turn) AS (
    SELECT 'null_ids', 'arrivals', 'arrival_id', count(*) - count(arrival_id), 1 FROM arrivals
    UNION ALL
    SELECT 'null_ids', 'amendments', 'amendment_id', count(*) - count(amendment_id), 2
    FROM amendments
    UNION ALL
    SELECT 'repeated_ids', 'arrivals', 'arrival_id',
        count(arrival_id) - count(DISTINCT arrival_id), 1 FROM arrivals
    UNION ALL
    SELECT 'repeated_ids', 'amendments', 'amendment_id',
        count(amendment_id) - count(DISTINCT amendment_id), 2 FROM amendments)
SELECT * EXCLUDE (turn), bad_count = 0 AS passed, bad_count > 0
    AND bad_count = sum(bad_count) OVER (PARTITION BY check_name ORDER BY turn) AS first_failure
FROM counts"""

_IS_NAN = {"double": "isnan({})"}
_IS_BLANK = {"string": "trim({}, ' ') = ''"}

MISSING_VALUES = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) FILTER ({_IS_NAN.get(dtype, "false").format(column)}) AS nan_rows,
        count(*) FILTER ({_IS_BLANK.get(dtype, "false").format(column)}) AS blank_rows
    FROM {table}"""
    for table in ("arrivals", "airports", "demographics", "temperatures")
    for column, dtype in (
        (field.name, field.dataType.simpleString()) for field in TABLES[table]
    )
)

RECORD_FAULTS = f"""
SELECT arrival_id, fault, count(*) AS copies FROM (
    SELECT arrival_id, unnest([
        if(arrival_date IS NULL, 'no_arrival_date', NULL),
        if(year(arrival_date) <> 2016, 'outside_year', NULL),
        if(arrival_date IS NOT NULL AND i94mon IS DISTINCT FROM month(arrival_date),
            'wrong_month', NULL),
        if(depdate IS NOT NULL AND departure_date IS NULL, 'unusable_departure', NULL),
        if(departure_date < arrival_date, 'leaves_before_arrival', NULL),
        if(i94visa IN (1, 2, 3), NULL, 'bad_visa'),
        if(regexp_full_match(i94port, '[A-Z][A-Z][A-Z]'), NULL, 'bad_port'),
        if(regexp_full_match(i94addr, '[A-Z][A-Z]'), NULL, 'bad_state')]) AS fault
    FROM {DATED_ARRIVALS})
WHERE fault IS NOT NULL GROUP BY ALL"""

REJECTED_ARRIVALS = f"""
SELECT arrival_id, i94port, CASE
    WHEN i94addr IS NULL THEN 'no_state'
    WHEN arrival_date IS NULL THEN 'no_arrival_date'
    WHEN NOT EXISTS (SELECT 1 FROM airports WHERE iata_code = i94port) THEN 'unknown_port'
    WHEN NOT EXISTS (SELECT 1 FROM airports WHERE iata_code = i94port AND municipality IS NOT NULL)
        THEN 'no_city'
    WHEN NOT EXISTS (
        SELECT 1 FROM airports JOIN temperatures ON city = municipality WHERE iata_code = i94port)
        THEN 'unknown_city'
    ELSE 'no_temperature' END AS reason
FROM {DATED_ARRIVALS}
WHERE arrival_id NOT IN (SELECT arrival_id FROM ({build_analytic_query("arrival_id")}))"""

PORT_RECONCILIATION = f"""
WITH records AS (
    SELECT i94port, copies, coalesce(made, 0) AS made
    FROM (SELECT arrival_id, i94port, count(*) AS copies FROM arrivals GROUP BY ALL)
    LEFT JOIN (
        SELECT arrival_id, count(*) AS made FROM ({build_analytic_query("arrival_id")}) GROUP BY ALL)
    USING (arrival_id))
SELECT i94port, CAST(sum(copies) AS BIGINT) AS input_rows,
    CAST(sum(if(made = 0, copies, 0)) AS BIGINT) AS dropped_rows,
    CAST(sum(if(made = copies, copies, 0)) AS BIGINT) AS single_rows,
    CAST(sum(if(made > copies, copies, 0)) AS BIGINT) AS multiplied_rows,
    CAST(sum(made) AS BIGINT) AS output_rows
FROM records GROUP BY i94port"""

EDITION_IMPACT = f"""
WITH multiplicities AS (
    SELECT origin_airport_code, count(*) FILTER (is_old) AS o, count(*) FILTER (NOT is_old) AS n
    FROM (
        SELECT *, true AS is_old FROM ({ANALYTIC_ROWS})
        UNION ALL SELECT *, false FROM ({LATER_VERSION_ANALYTIC_ROWS}))
    GROUP BY arrival_date, departure_date, arrival_month, origin_airport_code, visa_code,
        stay_state, origin_city, origin_country, origin_avg_temperature)
SELECT origin_airport_code, CAST(sum(o) AS BIGINT) AS old_rows, CAST(sum(n) AS BIGINT) AS new_rows,
    CAST(sum(least(o, n)) AS BIGINT) AS common_rows,
    old_rows - common_rows AS lost_rows, new_rows - common_rows AS gained_rows
FROM multiplicities GROUP BY origin_airport_code"""

UNMATCHED_CODES = _union_all(
    f"""SELECT '{kind}' AS code_kind, code, arrival_rows, (
        SELECT min({key}) FROM {lookup}
        WHERE {key} = translate(trim(code, ' '), '{ascii_lowercase}', '{ascii_uppercase}')
        ) AS repaired_code
    FROM (SELECT {field} AS code, count(*) AS arrival_rows FROM arrivals GROUP BY ALL)
    WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {lookup} WHERE {key} = code)"""
    for kind, field, lookup, key in (
        ("port", "i94port", "airports", "iata_code"),
        ("state", "i94addr", "demographics", "state_code"),
    )
)

REPAIRED_ARRIVALS = f"""
WITH repairs AS ({UNMATCHED_CODES})
SELECT a.* REPLACE (
        coalesce(p.repaired_code, i94port) AS i94port,
        coalesce(s.repaired_code, i94addr) AS i94addr),
    p.repaired_code IS NOT NULL AS port_repaired, s.repaired_code IS NOT NULL AS state_repaired
FROM (SELECT arrival_id, {CORE_COLUMNS} FROM arrivals) a
LEFT JOIN repairs p ON p.code_kind = 'port' AND p.code = i94port
LEFT JOIN repairs s ON s.code_kind = 'state' AND s.code = i94addr"""

AMBIGUOUS_KEYS = """
SELECT * FROM (
    SELECT 'state' AS key_kind, state_code AS key_value, count(*) AS meanings,
        (SELECT count(*) FROM arrivals WHERE i94addr = state_code) AS arrival_rows
    FROM (SELECT DISTINCT state_code, state_name FROM demographics) GROUP BY state_code
    UNION ALL
    SELECT 'port', iata_code, count(DISTINCT municipality),
        (SELECT count(*) FROM arrivals WHERE i94port = iata_code)
    FROM airports GROUP BY iata_code
    UNION ALL
    SELECT 'city', city, count(DISTINCT (country, latitude, longitude)), (
        SELECT count(*) FROM arrivals
        JOIN (SELECT DISTINCT iata_code, municipality FROM airports) ON iata_code = i94port
        WHERE municipality = city)
    FROM temperatures WHERE year(dt) = 2012 AND (country || latitude || longitude) IS NOT NULL
    GROUP BY city)
WHERE key_value IS NOT NULL AND meanings > 1"""

_CHANGED_COLUMNS = ", ".join(
    f"""if(coalesce(CAST(o.{column} AS VARCHAR), '') <> coalesce(CAST(n.{column} AS VARCHAR), ''),
        '{column}', NULL)"""
    for column in AIRPORTS.names[1:]
)

AIRPORT_CHANGES = f"""
WITH edition AS (
    SELECT * FROM ({TYPED_AIRPORT_LINES}) WHERE NOT malformed AND ident IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY line_no DESC) = 1),
compared AS (
    SELECT coalesce(o.ident, n.ident) AS ident, o.iata_code AS old_code, n.iata_code AS new_code,
        CASE WHEN o.ident IS NULL THEN 'added' WHEN n.ident IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        if(o.ident = n.ident, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
    FROM airports o FULL JOIN edition n ON o.ident = n.ident),
ports AS (SELECT i94port, count(*) AS n FROM arrivals WHERE i94port <> '' GROUP BY i94port)
SELECT ident, change_kind, changed_columns, (
    SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM ports WHERE i94port IN (old_code, new_code)
    ) AS arrival_rows
FROM compared WHERE changed_columns IS DISTINCT FROM ''"""

LATEST_TRIP_RECORDS = f"""
SELECT arrival_id, admnum, {CORE_COLUMNS}, count(*) OVER trip AS merged_rows FROM {DATED_ARRIVALS}
WINDOW trip AS (PARTITION BY admnum, arrival_date, i94port,
    if(admnum <> 0 AND arrival_date IS NOT NULL AND i94port IS NOT NULL, NULL, arrival_id))
QUALIFY row_number() OVER (trip ORDER BY {FILING_DATE} DESC NULLS LAST, arrival_id DESC) = 1"""

FILING_DELAYS = f"""
SELECT i94port, CAST(date_trunc('month', arrival_date) AS DATE) AS month_start,
    count(*) AS filed_rows, count(*) FILTER (delay > 0) AS late_rows, avg(delay) AS mean_delay,
    max(delay) AS max_delay, list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99
FROM (SELECT *, CAST({FILING_DATE} - arrival_date AS INTEGER) AS delay FROM {DATED_ARRIVALS})
WHERE delay IS NOT NULL GROUP BY 1, 2"""

DISTRIBUTION_DRIFT = _union_all(
    f"""SELECT '{column}' AS field_name, this AS file_month, previous_file,
        sum(abs(here / here_total - there / there_total)) / 2 AS distance,
        count(*) FILTER (there = 0) AS new_values, count(*) FILTER (here = 0) AS gone_values
    FROM (
        SELECT this, previous_file, count(*) FILTER (file_month = this) AS here,
            count(*) FILTER (file_month = previous_file) AS there,
            sum(here) OVER (PARTITION BY this) AS here_total,
            sum(there) OVER (PARTITION BY this) AS there_total
        FROM (
            SELECT file_month AS this, lag(file_month) OVER (ORDER BY file_month) AS previous_file
            FROM arrivals GROUP BY file_month)
        JOIN arrivals ON file_month IN (this, previous_file)
        WHERE previous_file IS NOT NULL GROUP BY this, previous_file, {column})
    GROUP BY this, previous_file"""
    for column in ("i94port", "i94addr", "i94res", "visatype")
)
