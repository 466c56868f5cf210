"""Visitor flows between country of residence, port of entry and destination state.

Arrivals are pre-aggregated by code combination, so windows and joins run only on the counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, min_by, row_number

from landfall.functions.values import all_not_null, is_finite
from landfall.operators.pagerank import page_rank
from landfall.storage.workspace import checkpoint_with_metrics

_HOME_REGION_PREFIX = "US-"


def top_countries_per_state(arrivals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's top countries of residence, with their share of its visitors."""
    state_window = Window.partitionBy("i94addr")
    rank = row_number().over(state_window.orderBy(desc("arrival_rows"), "i94res"))
    share = col("arrival_rows") / F.sum("arrival_rows").over(state_window)
    return (
        _count_arrivals_by(arrivals.where(is_finite("i94res")), "i94addr", "i94res")
        .select(
            "i94addr",
            rank.alias("place"),
            "i94res",
            "arrival_rows",
            share.alias("share"),
        )
        .where(col("place") <= top_n)
    )


def port_state_flows(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per port and state. `lift` > 1 means more than expected under independence."""
    arrival_count = col("arrival_rows")
    flows, metrics = checkpoint_with_metrics(
        _count_arrivals_by(arrivals, "i94port", "i94addr"), rows=F.sum(arrival_count)
    )
    port_total, state_total = (
        F.sum(arrival_count).over(Window.partitionBy(c)) for c in ("i94port", "i94addr")
    )
    return flows.select(
        "*",
        (arrival_count / port_total).alias("share_of_port"),
        (arrival_count / state_total).alias("share_of_state"),
        ((arrival_count / port_total) * (lit(metrics["rows"]) / state_total)).alias(
            "lift"
        ),
    )


def find_frequent_routes(arrivals: DataFrame, support_divisor: int = 500) -> DataFrame:
    """Find routes (residence, port, state) with at least 1 / `support_divisor` of routed arrivals.

    The counts are exact. Routes combine low-cardinality codes, so counting all of them costs no
    more than a sketch would.
    """
    counts = _count_arrivals_by(
        arrivals.where(is_finite("i94res")), "i94res", "i94port", "i94addr"
    )
    total = counts.agg(F.sum("arrival_rows")).scalar()
    frequent_routes = counts.where(col("arrival_rows") * support_divisor >= total)
    return frequent_routes.withColumnRenamed("arrival_rows", "estimated_rows")


def get_entry_states(airports: DataFrame) -> DataFrame:
    """Map each i94port to an `entry_state`, taken from its US airport with the lowest ident."""
    region = col("iso_region")
    state = region.substr(lit(len(_HOME_REGION_PREFIX) + 1), length(region))
    return (
        airports.where(
            col("iata_code").isNotNull() & region.startswith(_HOME_REGION_PREFIX)
        )
        .groupBy(col("iata_code").alias("i94port"))
        .agg(min_by(state, "ident").alias("entry_state"))
    )


def state_flow_rank(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Run PageRank on arrival-weighted entry-to-destination state edges, excluding self-loops."""
    edges = (
        _count_arrivals_by(arrivals, "i94port", "i94addr")
        .join(get_entry_states(airports), "i94port")
        .where(col("entry_state") != col("i94addr"))
        .groupBy(col("entry_state").alias("source"), col("i94addr").alias("target"))
        .agg(F.sum("arrival_rows").alias("weight"))
    )
    return page_rank(edges).toDF("state_code", "inbound_rows", "score")


def _count_arrivals_by(arrivals: DataFrame, *group_keys: str) -> DataFrame:
    valid_arrivals = arrivals.where(all_not_null(group_keys))
    return valid_arrivals.groupBy(*group_keys).agg(count("*").alias("arrival_rows"))
