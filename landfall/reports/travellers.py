"""Traveller demographics, return cohorts and record linkage."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    months_between,
)

from landfall.functions.arrivals import (
    admission_number,
    age_band,
    arrival_date,
    traveller_number,
)
from landfall.functions.dates import month_start
from landfall.functions.values import all_not_null
from landfall.operators.components import connected_components
from landfall.operators.joins import Lookup, join_lookup, measure
from landfall.session import run_concurrently
from landfall.storage.workspace import materialize


def age_gender_profile(arrivals: DataFrame) -> DataFrame:
    """Count rows per visa class, ten-year age band and gender, with their share of the class."""
    counts = arrivals.groupBy("i94visa", age_band().alias("age_band"), "gender").agg(
        count("*").alias("arrival_rows")
    )
    visa_class_total = F.sum("arrival_rows").over(Window.partitionBy("i94visa"))
    return counts.withColumn("share", col("arrival_rows") / visa_class_total)


def return_cohorts(arrivals: DataFrame) -> DataFrame:
    """Count travellers (by insnum) per monthly cohort and months since their first visit."""
    visits = arrivals.select(
        traveller_number().alias("traveller"),
        month_start(arrival_date()).alias("month"),
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_size = F.max("travellers").over(Window.partitionBy("cohort_month"))
    return (
        visits.where(all_not_null(visits.columns))
        .groupBy("traveller")
        # The set holds one entry per calendar month, so it stays small even for skewed keys.
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_later)
        .agg(count("*").alias("travellers"))
        .withColumn("share", col("travellers") / cohort_size)
    )


def link_travellers(arrivals: DataFrame) -> DataFrame:
    """Return each record's traveller_id and that traveller's record count.

    Records that share an admission or traveller number are linked transitively. The traveller_id
    is the minimum arrival_id of the linked records.

    Each shared number is represented by its minimum arrival_id, which avoids a pairwise self-join.
    Only a record whose two numbers have different representatives adds an edge to the graph.
    """
    link_keys = {"traveller": traveller_number(), "admission": admission_number()}
    identifiers = materialize(
        arrivals.withColumns(link_keys).select("arrival_id", *link_keys), "numbers"
    )
    steps = [partial(_min_arrival_id_per_key, identifiers, key) for key in link_keys]
    traveller_lookup, admission_lookup = run_concurrently(
        identifiers.sparkSession, steps
    )
    joined = join_lookup(
        identifiers, traveller_lookup, ["traveller"], "left", many_nulls=True
    )
    joined = join_lookup(
        joined, admission_lookup, ["admission"], "left", like=identifiers
    )
    node = coalesce("first_of_traveller", "first_of_admission").alias("node")
    links = materialize(
        joined.select("arrival_id", node, "first_of_admission").distinct(), "links"
    )
    return join_lookup(
        links, _resolve_travellers(links), ["node"], "left", many_nulls=True
    ).select(
        "arrival_id",
        coalesce("traveller_id", "arrival_id").alias("traveller_id"),
        coalesce("records", lit(1)).alias("records"),
    )


def _resolve_travellers(links: DataFrame) -> Lookup:
    """Map each `node` to the traveller_id and record count of its connected component."""
    components = connected_components(
        links.select("node", "first_of_admission").toDF("a", "b")
    )
    nodes = measure(
        links.where(col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("arrival_id").alias("lowest"), count("*").alias("size"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    travellers = nodes.rows.groupBy("component").agg(
        F.min("lowest").alias("traveller_id"), F.sum("size").alias("records")
    )
    resolved_nodes = join_lookup(nodes.rows, nodes.derived(travellers), ["component"])
    return nodes.derived(resolved_nodes.select("node", "traveller_id", "records"))


def _min_arrival_id_per_key(rows: DataFrame, number: str) -> Lookup:
    """Return the minimum arrival_id for each value of `number` shared by multiple records."""
    min_id_column = f"first_of_{number}"
    id_ranges = (
        rows.where(col(number).isNotNull())
        .groupBy(number)
        .agg(
            F.min("arrival_id").alias(min_id_column), F.max("arrival_id").alias("last")
        )
    )
    return measure(id_ranges.where(col(min_id_column) < col("last")).drop("last"))
