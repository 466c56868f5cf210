"""DuckDB SQL equivalents of the reports."""

from landfall.enrichment.sql import ANALYTIC_ROWS, MONTHLY_HOME_TEMPERATURES
from landfall.functions.sql import (
    ARRIVAL_DATE,
    DATED_ARRIVALS,
    DEPARTURE_DATE,
    FILING_DATE,
    ADMITTED_UNTIL_DATE,
)

_FOREIGN_ROWS = (
    f"(SELECT * FROM ({ANALYTIC_ROWS}) WHERE origin_country <> 'United States')"
)
_RECORDS = f"(SELECT DISTINCT * FROM {DATED_ARRIVALS})"
_STAY_DAYS = "if(departure_date >= arrival_date, CAST(departure_date - arrival_date AS INTEGER), NULL)"
_CALENDAR_DAYS = "(SELECT DATE '2016-01-01' + CAST(range AS INTEGER) AS calendar_date FROM range(366))"

_PORT_DAYS = f"""(
    WITH counts AS (
        SELECT i94port, arrival_date AS calendar_date, count(*) AS n FROM {DATED_ARRIVALS}
        WHERE year(arrival_date) = 2016 AND i94port IS NOT NULL GROUP BY ALL)
    SELECT i94port, calendar_date AS arrival_date, coalesce(n, 0) AS arrival_rows
    FROM (SELECT DISTINCT i94port FROM counts) CROSS JOIN {_CALENDAR_DAYS}
    LEFT JOIN counts USING (i94port, calendar_date))"""

APRIL_TOP_COUNTRIES = f"""
SELECT count(*) AS count_country, origin_country, origin_avg_temperature FROM {_FOREIGN_ROWS}
WHERE year(arrival_date) = 2016 AND month(arrival_date) = 4
GROUP BY ALL ORDER BY 1 DESC, 2, 3 LIMIT 5"""

TOP_STATES = f"""
SELECT count(*) AS count_state, stay_state, avg_foreign_born FROM ({ANALYTIC_ROWS})
GROUP BY ALL ORDER BY 1 DESC, 2, 3 NULLS LAST LIMIT 5"""

WINTER_TOURIST_COUNTRIES = f"""
SELECT count(*) AS count_country, origin_country FROM {_FOREIGN_ROWS}
WHERE visa_code = 2 AND arrival_date BETWEEN '2016-01-01' AND '2016-03-20'
GROUP BY ALL ORDER BY 1 DESC, 2 LIMIT 5"""

SUMMER_STUDENT_COUNTRIES = f"""
SELECT count(*) AS count_country, origin_country FROM {_FOREIGN_ROWS}
WHERE visa_code = 3 AND arrival_date BETWEEN '2016-06-21' AND '2016-09-22'
GROUP BY ALL ORDER BY 1 DESC, 2 LIMIT 5"""

COUNTRY_SEASON_VISA_CUBE = f"""
SELECT CAST(grouping(origin_country, season, visa_code) AS INTEGER) AS rolled_up, origin_country,
    season, visa_code, count(*) AS arrival_rows
FROM (
    SELECT *, CASE WHEN arrival_date <= '2016-03-20' THEN 'winter'
        WHEN arrival_date <= '2016-06-20' THEN 'spring'
        WHEN arrival_date <= '2016-09-22' THEN 'summer' ELSE 'autumn' END AS season
    FROM {_FOREIGN_ROWS} WHERE year(arrival_date) = 2016)
GROUP BY CUBE (origin_country, season, visa_code) HAVING count(*) > 0"""

_MONTH_COUNTS = {
    f"m{month:02d}": f"count(*) FILTER (month(arrival_date) = {month})"
    for month in range(1, 13)
}

STATE_MONTH_PIVOT = f"""
SELECT *, list_position([{", ".join(_MONTH_COUNTS)}], greatest({", ".join(_MONTH_COUNTS)}))
    AS peak_month
FROM (
    SELECT stay_state, {", ".join(f"{count} AS {name}" for name, count in _MONTH_COUNTS.items())},
        count(*) AS year_total
    FROM ({ANALYTIC_ROWS}) WHERE year(arrival_date) = 2016 GROUP BY stay_state)"""

PORT_DAILY_TREND = f"""
SELECT *, avg(arrival_rows) OVER (series ROWS 6 PRECEDING) AS mean_7_days,
    arrival_rows - lag(arrival_rows, 7) OVER series AS week_change,
    CAST(sum(arrival_rows) OVER series AS BIGINT) AS year_to_date
FROM {_PORT_DAYS} WINDOW series AS (PARTITION BY i94port ORDER BY arrival_date)"""

PORT_DAY_SPIKES = f"""
SELECT * FROM (
    SELECT *, avg(arrival_rows) OVER base AS base_mean,
        stddev_pop(arrival_rows) OVER base AS base_deviation
    FROM {_PORT_DAYS}
    WINDOW base AS (
        PARTITION BY i94port ORDER BY arrival_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE arrival_date >= '2016-01-29'
    AND arrival_rows - base_mean > 4 * greatest(base_deviation, 1) + 1e-9"""

TOP_COUNTRIES_PER_STATE = """
SELECT i94addr,
    CAST(row_number() OVER (PARTITION BY i94addr ORDER BY count(*) DESC, i94res) AS INTEGER)
        AS place,
    i94res, count(*) AS arrival_rows, count(*) / sum(count(*)) OVER (PARTITION BY i94addr) AS share
FROM arrivals WHERE i94addr IS NOT NULL AND isfinite(i94res)
GROUP BY i94addr, i94res QUALIFY place <= 5"""

PORT_STATE_FLOWS = """
SELECT i94port, i94addr, n AS arrival_rows, n / of_port AS share_of_port,
    n / of_state AS share_of_state, n * total / (of_port * of_state) AS lift
FROM (
    SELECT i94port, i94addr, count(*) AS n, sum(n) OVER (PARTITION BY i94port) AS of_port,
        sum(n) OVER (PARTITION BY i94addr) AS of_state, sum(n) OVER () AS total
    FROM arrivals WHERE i94port IS NOT NULL AND i94addr IS NOT NULL GROUP BY i94port, i94addr)"""

FREQUENT_ROUTES = """
SELECT i94res, i94port, i94addr, count(*) AS estimated_rows
FROM arrivals WHERE isfinite(i94res) AND i94port IS NOT NULL AND i94addr IS NOT NULL
GROUP BY i94res, i94port, i94addr QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()"""

WEIGHTED_DEMOGRAPHICS = """
SELECT state_code, count(*) AS cities, CAST(sum(people) AS BIGINT) AS population,
    sum(age * people) / sum(people) FILTER (age IS NOT NULL) AS median_age,
    sum(household * people) / sum(people) FILTER (household IS NOT NULL) AS household_size,
    sum(foreigners) / sum(people) FILTER (foreigners IS NOT NULL) AS foreign_born_share,
    1000 * (SELECT count(DISTINCT arrival_id) FROM arrivals WHERE i94addr = state_code)
        / sum(people) AS arrivals_per_1000
FROM (
    SELECT state_code, max(total_population) AS people, max(foreign_born) AS foreigners,
        max(median_age) FILTER (isfinite(median_age)) AS age,
        max(average_household_size) FILTER (isfinite(average_household_size)) AS household
    FROM demographics WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY state_code, city)
WHERE people > 0 GROUP BY state_code"""

DEMAND_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT {visa} AS visa_code, '{metric}' AS figure, count(*) AS states,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (
        SELECT avg({metric}) AS x,
            (SELECT count(*) FROM arrivals WHERE i94addr = state_code AND i94visa = {visa}) AS y
        FROM demographics WHERE state_code IS NOT NULL AND isfinite(CAST({metric} AS DOUBLE))
        GROUP BY state_code)"""
    for visa in (1, 2, 3)
    for metric in (
        "total_population",
        "foreign_born",
        "average_household_size",
        "median_age",
    )
)

CLIMATE_AND_DEMAND = f"""
WITH tourists AS (
    SELECT i94res, month(arrival_date) AS month_no, count(*) AS n FROM {DATED_ARRIVALS}
    WHERE year(arrival_date) = 2016 AND i94visa = 2 GROUP BY ALL)
SELECT i94res, residence, count(*) AS months, CAST(sum(n) AS BIGINT) AS tourist_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT *, home_temperature AS x, coalesce(n, 0) / total AS y FROM {MONTHLY_HOME_TEMPERATURES}
    JOIN (SELECT month_no, sum(n) AS total FROM tourists GROUP BY ALL) USING (month_no)
    LEFT JOIN tourists USING (i94res, month_no))
GROUP BY i94res, residence HAVING sum(n) > 0"""

STAY_SUMMARY = f"""
SELECT i94res, i94visa, count(*) AS records, count(stay) AS stays, avg(stay) AS mean_days,
    quantile_cont(stay, 0.5) AS median_days, quantile_cont(stay, 0.9) AS p90_days
FROM (SELECT *, {_STAY_DAYS} AS stay FROM {_RECORDS}) GROUP BY i94res, i94visa"""

STAY_QUANTILES = f"""
SELECT i94addr, len(sorted) AS stays, sorted[(50 * stays + 99) // 100] AS p50_days,
    sorted[(90 * stays + 99) // 100] AS p90_days, sorted[(99 * stays + 99) // 100] AS p99_days
FROM (
    SELECT i94addr, list(stay ORDER BY stay) AS sorted
    FROM (SELECT i94addr, {_STAY_DAYS} AS stay FROM {DATED_ARRIVALS})
    WHERE i94addr IS NOT NULL AND stay IS NOT NULL GROUP BY i94addr)"""

VISITORS_PRESENT = f"""
SELECT i94addr, calendar_date, count(*) FILTER (arrival_date = calendar_date) AS arrived,
    count(*) FILTER (departure_date = calendar_date) AS departed,
    count(*) FILTER (arrival_date <= calendar_date
        AND (departure_date IS NULL OR departure_date > calendar_date)) AS visitors
FROM {_RECORDS} CROSS JOIN {_CALENDAR_DAYS}
WHERE i94addr IS NOT NULL AND arrival_date <= coalesce(departure_date, arrival_date)
GROUP BY i94addr, calendar_date"""

OVERSTAY_RATES = f"""
SELECT i94cit, i94visa, count(*) AS due, count(*) FILTER (departure_date > allowed) AS left_late,
    count(*) - count(departure_date) AS no_departure,
    left_late / nullif(count(departure_date), 0) AS late_rate
FROM (SELECT *, {ADMITTED_UNTIL_DATE} AS allowed FROM {_RECORDS})
WHERE year(allowed) = 2016 GROUP BY i94cit, i94visa"""

AGE_GENDER_PROFILE = f"""
SELECT i94visa, if(age BETWEEN 0 AND 119, TRY_CAST(age AS INTEGER) // 10 * 10, NULL) AS age_band,
    gender, count(*) AS arrival_rows, count(*) / sum(count(*)) OVER (PARTITION BY i94visa) AS share
FROM (SELECT *, year(arrival_date) - floor(biryear) AS age FROM {DATED_ARRIVALS})
GROUP BY 1, 2, 3"""

RETURN_COHORTS = f"""
WITH visits AS (
    SELECT insnum, arrival_date,
        CAST(date_trunc('month', min(arrival_date) OVER (PARTITION BY insnum)) AS DATE)
            AS cohort_month
    FROM {DATED_ARRIVALS} WHERE insnum <> '' AND arrival_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT insnum) AS size FROM visits GROUP BY cohort_month)
SELECT cohort_month,
    CAST(date_diff('month', cohort_month, arrival_date) AS INTEGER) AS months_later,
    count(DISTINCT insnum) AS travellers, count(DISTINCT insnum) / min(size) AS share
FROM visits JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

AIRLINE_CONCENTRATION = """
SELECT i94port, CAST(sum(n) AS BIGINT) AS arrival_rows, count(*) AS airlines,
    first(airline ORDER BY n DESC, airline) AS leading_airline, max(share) AS leading_share,
    sum(share * share) AS concentration
FROM (
    SELECT i94port, airline, count(*) AS n, n / sum(n) OVER (PARTITION BY i94port) AS share
    FROM arrivals WHERE i94port IS NOT NULL AND airline <> '' GROUP BY i94port, airline)
GROUP BY i94port"""

IMPLIED_DEPARTURES = f"""
WITH RECURSIVE numbers AS (
    SELECT arrival_id, 'admission ' || admnum AS number FROM arrivals WHERE admnum <> 0
    UNION SELECT arrival_id, 'traveller ' || insnum FROM arrivals WHERE insnum <> ''),
open_stays AS (FROM {DATED_ARRIVALS} WHERE departure_date IS NULL),
aliases AS (
    SELECT DISTINCT a.number, b.number AS alias FROM numbers a JOIN numbers b USING (arrival_id)),
reached AS (
    SELECT arrival_id, number FROM numbers SEMI JOIN open_stays USING (arrival_id)
    UNION SELECT arrival_id, alias FROM reached JOIN aliases USING (number)),
visits AS (
    SELECT DISTINCT number, arrival_date AS again
    FROM numbers JOIN {DATED_ARRIVALS} USING (arrival_id))
SELECT arrival_id, arrival_date, min(again) AS left_by,
    coalesce(min(again) <= min({ADMITTED_UNTIL_DATE}), false) AS surely_in_time
FROM open_stays JOIN reached USING (arrival_id) JOIN visits USING (number)
WHERE again > arrival_date
GROUP BY arrival_id, arrival_date"""


def _amended_records_sql(arrivals: str, amendments: str) -> str:
    fields = "arrival_id, arrdate, depdate, i94addr"
    return f"""(
    SELECT DISTINCT {fields} FROM {arrivals} ANTI JOIN {amendments} USING (arrival_id)
    UNION ALL
    SELECT {fields} FROM {amendments} QUALIFY change_kind IS DISTINCT FROM 'D' AND row_number()
        OVER (PARTITION BY arrival_id ORDER BY issued_at DESC, amendment_id DESC) = 1)"""


_FILED_BY_CUTOFF = f"(FROM arrivals WHERE coalesce({FILING_DATE} < '2017-01-01', true))"
_ISSUED_BY_CUTOFF = (
    "(FROM amendments WHERE epoch_us(issued_at) <= epoch_us(TIMESTAMP '2017-01-01'))"
)

RESTATED_COUNTS = f"""
SELECT CAST(date_trunc('month', {ARRIVAL_DATE}) AS DATE) AS month_start, i94addr,
    count(*) FILTER (reported) AS reported_records,
    count(*) FILTER (NOT reported) AS current_records,
    count(*) FILTER (reported AND {DEPARTURE_DATE} IS NULL) AS reported_open_stays,
    count(*) FILTER (NOT reported AND {DEPARTURE_DATE} IS NULL) AS current_open_stays
FROM (
    SELECT *, true AS reported FROM {_amended_records_sql(_FILED_BY_CUTOFF, _ISSUED_BY_CUTOFF)}
    UNION ALL SELECT *, false FROM {_amended_records_sql("arrivals", "amendments")})
GROUP BY 1, 2"""
