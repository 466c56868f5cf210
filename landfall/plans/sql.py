"""DuckDB SQL equivalents of the tables produced by the load plans."""

from landfall.enrichment.sql import (
    ANALYTIC_ROWS,
    LATER_VERSION_ANALYTIC_ROWS,
    build_analytic_query,
)
from landfall.functions.sql import CORE_COLUMNS, FILING_DATE
from landfall.sources.sql import TYPED_TEMPERATURE_LINES

LATEST_AMENDMENTS = """(
    SELECT *, change_kind IS NOT DISTINCT FROM 'D' AS withdrawn FROM amendments
    QUALIFY row_number() OVER (
        PARTITION BY arrival_id ORDER BY issued_at DESC, amendment_id DESC) = 1)"""

_UNAMENDED = "arrivals WHERE arrival_id NOT IN (SELECT arrival_id FROM amendments)"

DAILY_LOAD_COUNTS = f"""
SELECT CASE WHEN filed IS NULL OR filed < DATE '2016-12-30' THEN 'initial'
        WHEN filed > DATE '2016-12-31' THEN 'catch_up' ELSE CAST(filed AS VARCHAR) END AS load_name,
    arrival_date, count(*) AS stored_rows
FROM (SELECT arrival_date, {FILING_DATE} AS filed FROM ({build_analytic_query("dtadfile")}))
GROUP BY ALL"""

MERGED_RECORDS = f"""
SELECT DISTINCT arrival_id, {CORE_COLUMNS}, 'original' AS status FROM {_UNAMENDED}
UNION ALL
SELECT arrival_id, {CORE_COLUMNS},
    if(arrival_id IN (SELECT arrival_id FROM arrivals), 'replaced', 'inserted')
FROM {LATEST_AMENDMENTS} WHERE NOT withdrawn"""

VERSION_HISTORY = f"""
WITH versions AS (
    SELECT arrival_id,
        row_number() OVER (PARTITION BY arrival_id ORDER BY issued_at, amendment_id) AS n,
        amendment_id, make_timestamp(epoch_us(issued_at)) AS valid_from,
        change_kind IS NOT DISTINCT FROM 'D' AS withdrawn, {CORE_COLUMNS}
    FROM (SELECT DISTINCT * FROM amendments)
    UNION ALL
    SELECT DISTINCT arrival_id, 0, NULL, NULL, false, {CORE_COLUMNS} FROM arrivals)
SELECT arrival_id, CAST(n AS INTEGER) AS version_no, amendment_id, valid_from,
    lead(valid_from) OVER (PARTITION BY arrival_id ORDER BY n) AS valid_to, withdrawn, {CORE_COLUMNS}
FROM versions"""

AMENDED_ANALYTIC_ROWS = build_analytic_query(
    keep="arrival_id",
    arrivals=f"""(
        SELECT arrival_id, {CORE_COLUMNS} FROM {_UNAMENDED}
        UNION ALL SELECT arrival_id, {CORE_COLUMNS} FROM {LATEST_AMENDMENTS} WHERE NOT withdrawn)""",
)

RELOADED_ANALYTIC_ROWS = f"""
SELECT * FROM ({ANALYTIC_ROWS}) WHERE arrival_date NOT BETWEEN '2016-07-01' AND '2016-12-31'
UNION ALL
SELECT * FROM ({LATER_VERSION_ANALYTIC_ROWS})
WHERE arrival_date BETWEEN '2016-07-01' AND '2016-12-31'"""

MERGED_TEMPERATURES = f"""
WITH edition AS (
    SELECT * EXCLUDE (line_no, malformed) FROM ({TYPED_TEMPERATURE_LINES})
    WHERE NOT malformed AND dt IS NOT NULL
        AND (city || country || latitude || longitude) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, city, country, latitude, longitude ORDER BY line_no DESC) = 1)
SELECT *, 'kept' AS status
FROM temperatures ANTI JOIN edition USING (dt, city, country, latitude, longitude)
UNION ALL
SELECT *, 'replaced'
FROM edition SEMI JOIN temperatures USING (dt, city, country, latitude, longitude)
UNION ALL
SELECT *, 'inserted'
FROM edition ANTI JOIN temperatures USING (dt, city, country, latitude, longitude)
"""

_FILED_EARLY = f"""
SELECT * FROM ({build_analytic_query("dtadfile")}) WHERE coalesce({FILING_DATE} < '2016-12-30', true)"""

PUBLISHED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{stage}' AS stage,
        CAST(date_trunc('month', arrival_date) AS DATE) AS month_start, stay_state,
        count(*) AS analytic_rows, count(*) - count(departure_date) AS open_rows
    FROM ({query}) GROUP BY month_start, stay_state"""
    for table, stage, query in [
        ("daily", "before", _FILED_EARLY),
        ("daily", "after", ANALYTIC_ROWS),
        ("monthly", "before", ANALYTIC_ROWS),
        ("monthly", "after", AMENDED_ANALYTIC_ROWS),
    ]
)
