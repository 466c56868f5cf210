"""DuckDB SQL equivalents of the temperature station reports."""

_STATION_KEY = "city, country, latitude, longitude"
_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"

STATION_MONTHS = f"""(
    SELECT {_STATION_KEY}, CAST(date_trunc('month', dt) AS DATE) AS month_start,
        avg(average_temperature) FILTER (isfinite(average_temperature)) AS temperature
    FROM temperatures
    WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
        AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL)"""

NEAREST_STATIONS = f"""
WITH ports AS (
    SELECT ident, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lat,
        TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon
    FROM airports WHERE regexp_full_match(coordinates, '-?{_DECIMAL_PATTERN} *, *-?{_DECIMAL_PATTERN}')),
stations AS (
    SELECT DISTINCT {_STATION_KEY},
        TRY_CAST(latitude[:-2] AS DOUBLE) * if(latitude[-1] = 'S', -1, 1) AS lat,
        TRY_CAST(longitude[:-2] AS DOUBLE) * if(longitude[-1] = 'W', -1, 1) AS lon
    FROM temperatures
    WHERE city IS NOT NULL AND country IS NOT NULL
        AND regexp_full_match(latitude, '{_DECIMAL_PATTERN}[NS]')
        AND regexp_full_match(longitude, '{_DECIMAL_PATTERN}[EW]')),
distances AS (
    SELECT ident, {_STATION_KEY}, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2))))
        AS distance_km
    FROM ports p, stations s
    WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND abs(s.lat) <= 90 AND abs(s.lon) <= 180),
nearest AS (
    SELECT d.* FROM distances d
    JOIN (SELECT ident, min(distance_km) AS smallest FROM distances GROUP BY ident) USING (ident)
    WHERE distance_km <= smallest + 0.000001
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY {_STATION_KEY}) = 1)
SELECT ident, {_STATION_KEY}, distance_km FROM airports LEFT JOIN nearest USING (ident)"""

ANOMALIES = f"""
SELECT *, avg(temperature) OVER same_month AS normal,
    CAST(count(*) OVER same_month AS INTEGER) AS year_count,
    temperature - avg(temperature) OVER same_month AS anomaly
FROM {STATION_MONTHS} WHERE temperature IS NOT NULL
WINDOW same_month AS (PARTITION BY {_STATION_KEY}, month(month_start))"""

FILLED_SERIES = f"""
WITH months AS {STATION_MONTHS},
calendar AS (
    SELECT {_STATION_KEY},
        CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
            AS month_start
    FROM months GROUP BY {_STATION_KEY}),
series AS (
    SELECT *, year(month_start) AS y, if(temperature IS NULL, NULL, year(month_start)) AS measured_y
    FROM calendar LEFT JOIN months USING ({_STATION_KEY}, month_start)),
neighbours AS (
    SELECT *, max(measured_y) OVER earlier AS y0,
        arg_max(temperature, measured_y) OVER earlier AS t0,
        min(measured_y) OVER later AS y1, arg_min(temperature, measured_y) OVER later AS t1
    FROM series
    WINDOW earlier AS (PARTITION BY {_STATION_KEY}, month(month_start) ORDER BY y),
        later AS (PARTITION BY {_STATION_KEY}, month(month_start) ORDER BY y DESC))
SELECT {_STATION_KEY}, month_start,
    coalesce(temperature, t0 + (t1 - t0) * (y - y0) / (y1 - y0), t0, t1) AS temperature,
    CASE WHEN measured_y IS NOT NULL THEN 'measured' WHEN y0 + y1 IS NOT NULL THEN 'interpolated'
        WHEN coalesce(y0, y1) IS NOT NULL THEN 'copied' ELSE 'missing' END AS basis
FROM neighbours"""

WARMING_TRENDS = f"""
SELECT {_STATION_KEY}, CAST(count(*) AS INTEGER) AS complete_years, min(y) AS first_year,
    max(y) AS last_year, avg(t) AS mean_temperature,
    CASE WHEN count(*) > 1 THEN 10 * regr_slope(t, y) END AS degrees_per_decade
FROM (
    SELECT {_STATION_KEY}, CAST(year(month_start) AS INTEGER) AS y, avg(temperature) AS t
    FROM {STATION_MONTHS} GROUP BY ALL HAVING count(temperature) = 12)
GROUP BY {_STATION_KEY}"""
