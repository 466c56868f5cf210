"""Parse airport and temperature station coordinates, and find each airport's nearest station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    left,
    length,
    regexp_extract,
    struct,
    when,
)

from landfall.functions.values import (
    UNSIGNED_DECIMAL_PATTERN,
    all_not_null,
    is_full_match,
)
from landfall.operators.nearest import nearest_site

# Composite key that identifies a station in `temperatures`.
STATION_KEY = ("city", "country", "latitude", "longitude")

# Distances within one millimetre of each other are treated as ties.
TIE_TOLERANCE_KM = 1e-6

_COORDINATES_PATTERN = (
    rf"\A(-?{UNSIGNED_DECIMAL_PATTERN}) *, *(-?{UNSIGNED_DECIMAL_PATTERN})\z"
)


def parse_airport_coordinates() -> dict[str, Column]:
    """Parse an airport's "longitude, latitude" string into `lat` and `lon` columns."""
    lon, lat = (
        regexp_extract("coordinates", _COORDINATES_PATTERN, n).try_cast("double")
        for n in (1, 2)
    )
    return {"lat": lat, "lon": lon}


def has_valid_airport_coordinates() -> Column:
    """Check whether an airport's coordinates are parseable and within range."""
    return _is_valid_lat_lon(**parse_airport_coordinates())


def get_station_coordinates(temperatures: DataFrame) -> DataFrame:
    """Return stations with valid coordinates (e.g. 43.25N, 100.75W), parsed as `lat` and `lon`."""
    stations = (
        temperatures.where(all_not_null(STATION_KEY)).select(*STATION_KEY).distinct()
    )
    coordinates = struct(
        _parse_degrees("latitude", "N", "S").alias("lat"),
        _parse_degrees("longitude", "E", "W").alias("lon"),
    )
    # The generator blocks pushdown past distinct(), so the filter runs per station, not per reading.
    parsed_df = stations.select(*STATION_KEY, inline(array(coordinates)))
    return parsed_df.where(_is_valid_lat_lon(col("lat"), col("lon")))


def find_nearest_stations(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Replace each airport's coordinates with its nearest station's STATION_KEY and `distance_km`.

    These columns are null for airports without valid coordinates. Ties are broken by station key.
    """
    points = airports.where(has_valid_airport_coordinates()).withColumns(
        parse_airport_coordinates()
    )
    sites = get_station_coordinates(temperatures).withColumn(
        "site", struct(*STATION_KEY)
    )
    nearest_df = nearest_site(points, "ident", sites, TIE_TOLERANCE_KM).select(
        "ident", "site.*", "distance_km"
    )
    return airports.drop("coordinates").join(nearest_df, "ident", "left")


def _parse_degrees(column: str, positive_suffix: str, negative_suffix: str) -> Column:
    text = col(column)
    magnitude = left(text, length(text) - 1).try_cast("double")
    signed_degrees = when(text.endswith(negative_suffix), -magnitude).otherwise(
        magnitude
    )
    return when(
        is_full_match(
            text, f"{UNSIGNED_DECIMAL_PATTERN}[{positive_suffix}{negative_suffix}]"
        ),
        signed_degrees,
    )


def _is_valid_lat_lon(lat: Column, lon: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
