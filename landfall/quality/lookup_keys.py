"""Lookup join key checks: unmatched, ambiguous, misspelled and changed keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    max_by,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from landfall.climate.positions import STATION_KEY
from landfall.enrichment.lookups import is_in_year, get_port_cities
from landfall.functions.values import all_not_null, null_if_empty
from landfall.operators.joins import join_lookup, measure
from landfall.operators.similar_text import find_similar_pairs
from landfall.schemas import AIRPORTS, CLIMATE_YEAR
from landfall.storage.workspace import checkpoint

# Maps each kind of lookup code to its column in the arrivals table.
CODE_FIELDS = {"port": "i94port", "state": "i94addr"}


def count_code_usage(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per code_kind ("port" or "state") and non-null code in a single pass."""
    codes = arrivals.select(*CODE_FIELDS.values()).toDF(*CODE_FIELDS)
    return (
        codes.unpivot([], codes.columns, "code_kind", "code")
        .where(col("code").isNotNull())
        .groupBy("code_kind", "code")
        .agg(count("*").alias("arrival_rows"))
    )


def find_unmatched_codes(
    arrivals: DataFrame, airports: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Find port and state codes missing from the lookups, with any trimmed, uppercased match."""
    join_keys = ["code_kind", "code"]
    known_codes = (
        airports.select(lit("port"), "iata_code")
        .union(demographics.select(lit("state"), "state_code"))
        .toDF(*join_keys)
        .distinct()
    )
    repairs = known_codes.select(*join_keys, "code").toDF(
        "code_kind", "cleaned", "repaired_code"
    )
    return (
        count_code_usage(arrivals)
        .join(known_codes, join_keys, "anti")
        .withColumn(
            "cleaned", translate(trim("code"), ascii_lowercase, ascii_uppercase)
        )
        .join(repairs, ["code_kind", "cleaned"], "left")
        .select(*join_keys, "arrival_rows", "repaired_code")
    )


def repair_codes(
    arrivals: DataFrame, airports: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Apply the repairs from `find_unmatched_codes` to the arrivals ahead of enrichment.

    port_repaired and state_repaired flag the codes that were changed.
    """
    unmatched = find_unmatched_codes(arrivals, airports, demographics)
    repairs = measure(unmatched.where(col("repaired_code").isNotNull()))
    repaired = arrivals
    for kind, field in CODE_FIELDS.items():
        field_repairs = repairs.rows.where(col("code_kind") == kind)
        repair_lookup = repairs.derived(
            field_repairs.select(col("code").alias(field), "repaired_code")
        )
        repaired = (
            join_lookup(repaired, repair_lookup, [field], "left")
            .withColumn(field, coalesce("repaired_code", field))
            .select(
                *repaired.columns,
                col("repaired_code").isNotNull().alias(f"{kind}_repaired"),
            )
        )
    return repaired


def find_ambiguous_keys(
    arrivals: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
) -> DataFrame:
    """Find non-unique lookup keys that cause join fan-out, and count the affected arrivals.

    These are state codes with multiple names, port codes with multiple cities, and city names
    with multiple stations in `year`.
    """
    ports = get_port_cities(airports)
    states = demographics.where(col("state_code").isNotNull()).select(
        "state_code", "state_name"
    )
    stations = temperatures.where(is_in_year(year) & all_not_null(STATION_KEY)).select(
        *STATION_KEY
    )
    join_keys = ["key_kind", "key_value"]
    ambiguous = (
        states.distinct()
        .select(lit("state"), "state_code")
        .union(ports.select(lit("port"), "iata_code"))
        .union(stations.distinct().select(lit("city"), "city"))
        .toDF(*join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("meanings"))
        .where(col("meanings") > 1)
    )
    code_usage = checkpoint(count_code_usage(arrivals))
    city_usage = (
        code_usage.where(col("code_kind") == "port")
        .join(ports, col("code") == col("iata_code"))
        .groupBy(lit("city").alias("code_kind"), "city")
        .agg(F.sum("arrival_rows"))
    )
    arrival_counts = code_usage.union(city_usage).toDF(*join_keys, "arrival_rows")
    return ambiguous.join(arrival_counts, join_keys, "left").fillna({"arrival_rows": 0})


def suggest_cities(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched port municipality to the closest city in the temperature table.

    Names are trimmed and lowercased, the maximum edit distance is 2, and city name breaks ties.
    """
    cities = checkpoint(
        temperatures.select("city").where(col("city").isNotNull()).distinct()
    )
    unmatched = checkpoint(
        get_port_cities(airports)
        .select("city")
        .distinct()
        .join(cities, "city", "anti")
        .select(
            col("city").alias("municipality"), _normalize_name("city").alias("wanted")
        )
    )
    candidates = cities.withColumn("candidate", _normalize_name("city"))
    pairs = find_similar_pairs(
        unmatched.select("wanted").distinct(), candidates.select("candidate").distinct()
    )
    best_matches = (
        pairs.join(candidates, "candidate")
        .groupBy("wanted")
        .agg(F.min(struct("edit_distance", "city")).alias("closest"))
    )
    return unmatched.join(best_matches, "wanted", "left").select(
        "municipality",
        col("closest.city").alias("suggested_city"),
        "closest.edit_distance",
    )


def detect_airport_changes(
    airports: DataFrame, updated_airports: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Find airports added, removed or changed in a parsed update, and count affected arrivals.

    Malformed lines are dropped, and the rest are deduplicated by ident, keeping the last line.
    Empty strings are treated as null, since CSV cannot distinguish the two.
    """
    compared_fields = [field for field in AIRPORTS if field.name != "ident"]
    attributes = struct(*map(_empty_string_to_null, compared_fields))
    latest_records = (
        updated_airports.where(~col("malformed") & col("ident").isNotNull())
        .groupBy("ident")
        .agg(max_by(attributes, "line_no").alias("new"))
    )
    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[f.name].eqNullSafe(new[f.name]), f.name) for f in compared_fields
    ]
    changes = (
        airports.select("ident", attributes.alias("old"))
        .join(latest_records, "ident", "full")
        .where(~old.eqNullSafe(new))
        .select(
            "ident",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            when(all_not_null([old, new]), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            explode(array_distinct(array(old.iata_code, new.iata_code))).alias(
                "i94port"
            ),
        )
    )
    return (
        changes.join(arrivals.groupBy("i94port").count(), "i94port", "left")
        .groupBy("ident", "change_kind", "changed_columns")
        .agg(coalesce(F.sum("count"), lit(0)).alias("arrival_rows"))
    )


def _empty_string_to_null(field: StructField) -> Column:
    is_string = field.dataType == StringType()
    return null_if_empty(field.name).alias(field.name) if is_string else col(field.name)


def _normalize_name(column_name: str) -> Column:
    return lower(trim(column_name))
