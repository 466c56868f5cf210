"""State-of-stay prediction for records with a missing or invalid state.

The model is a table of rules such as "visitors from this country, entering at this port, mostly
stay in that state". A rule's confidence is the lower bound of the Wilson interval for its hit rate,
so a specific rule outranks a general one only when it has enough support. Each record is scored
with the highest-confidence matching rule.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    greatest,
    grouping,
    sqrt,
    struct,
    when,
)

from landfall.functions.arrivals import arrival_date
from landfall.operators.joins import join_lookup, measure
from landfall.storage.keyed import read_current_snapshot
from landfall.storage.workspace import persist_parquet

_FEATURES = ("i94port", "i94res")
# Feature sets that rules match on. The empty set has a single fallback rule that always applies.
_CONTEXTS = (("i94port", "i94res"), ("i94port",), ("i94res",), ())
_WILSON_Z = 2.0


def fit_stay_state(
    arrivals: DataFrame, demographics: DataFrame, cutoff: date, model_location: str
) -> None:
    """Train on records with a known state that arrived before `cutoff` and save the rules."""
    counts = (
        _label_records(arrivals, demographics, cutoff)
        .where("is_training")
        .groupBy(*_FEATURES, "known_state")
        .agg(count_distinct("arrival_id").alias("records"))
    )
    context = concat_ws(",", *[when(grouping(name) == 0, name) for name in _FEATURES])
    top_state = F.max(struct("records", "known_state"))
    grouping_sets = [[*columns, "known_state"] for columns in _CONTEXTS]
    rules = (
        counts.groupingSets(grouping_sets, *_FEATURES, "known_state")
        .agg(context.alias("context"), F.sum("records").alias("records"))
        .groupBy("context", *_FEATURES)
        .agg(
            top_state["known_state"].alias("state"),
            _wilson_lower_bound(top_state["records"], F.sum("records")).alias(
                "confidence"
            ),
        )
    )
    persist_parquet(rules, model_location)


def score_stay_state(
    arrivals: DataFrame, demographics: DataFrame, cutoff: date, model_location: str
) -> DataFrame:
    """Return predicted_state and confidence for each record not used by `fit_stay_state`."""
    rules = measure(read_current_snapshot(arrivals.sparkSession, model_location))
    records = (
        _label_records(arrivals, demographics, cutoff)
        .where("NOT is_training")
        .distinct()
    )
    *specific_contexts, fallback_context = _CONTEXTS
    candidates = [
        _select_context_rules(rules.rows, fallback_context, "answer").scalar()
    ]
    for i, context in enumerate(specific_contexts):
        output_col = f"answer_{i}"
        context_rules = rules.derived(
            _select_context_rules(rules.rows, context, output_col)
        )
        records = join_lookup(records, context_rules, context, "left")
        candidates.append(col(output_col))
    return records.withColumn("answer", greatest(*candidates)).select(
        "arrival_id",
        "known_state",
        col("answer.state").alias("predicted_state"),
        "answer.confidence",
    )


def _label_records(
    arrivals: DataFrame, demographics: DataFrame, cutoff: date
) -> DataFrame:
    states = demographics.select("state_code", "state_code").toDF(
        "i94addr", "known_state"
    )
    is_training = col("known_state").isNotNull() & (arrival_date() < cutoff).eqNullSafe(
        True
    )
    return join_lookup(arrivals, states.distinct(), ["i94addr"], "left").select(
        "arrival_id", *_FEATURES, "known_state", is_training.alias("is_training")
    )


def _select_context_rules(
    rules: DataFrame, context: tuple[str, ...], output_col: str
) -> DataFrame:
    prediction = struct("confidence", "state").alias(output_col)
    return rules.where(col("context") == ",".join(context)).select(*context, prediction)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z * sqrt(successes * (1 - successes / trials) + _WILSON_Z**2 / 4)
    return (successes + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)
