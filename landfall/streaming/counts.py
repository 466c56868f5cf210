"""Streaming arrival counts. Late rows are counted in their event-time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, row_number, trunc, year
from pyspark.sql.streaming import StreamingQuery

from landfall.enrichment.lookups import compute_state_code_metrics
from landfall.functions.arrivals import arrival_date
from landfall.functions.dates import month_start
from landfall.functions.values import all_not_null
from landfall.operators.joins import join_lookup, measure
from landfall.operators.upsert import upsert
from landfall.schemas import VISA_CLASSES
from landfall.storage.versioned import VersionedTable
from landfall.streaming.runtime import Progress


def start_weekly_port_counts(
    arrivals: DataFrame, table: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert arrival counts per port and week (starting Monday), in total and by visa class."""
    key_columns = ["i94port", "week_start"]
    counts = (
        arrivals.withColumn("week_start", trunc(arrival_date(), "week"))
        .where(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("arrival_rows"),
            *[
                count_if(col("i94visa") == code).alias(f"{name}_rows")
                for name, code in VISA_CLASSES.items()
            ],
        )
    )
    return progress.for_each_batch(
        counts,
        "update",
        lambda batch_df: upsert(table, batch_df, key_columns, year("week_start")),
    )


def start_top_states(
    arrivals: DataFrame,
    demographics: DataFrame,
    table: VersionedTable,
    progress: Progress,
    places: int = 5,
) -> StreamingQuery:
    """After every batch, publish each month's most visited states with their avg_foreign_born."""
    state_lookup = measure(
        compute_state_code_metrics(demographics).select(
            col("state_code").alias("stay_state"), "avg_foreign_born"
        )
    )
    visits = arrivals.select(
        month_start(arrival_date()).alias("month_start"),
        col("i94addr").alias("stay_state"),
    )
    counts = (
        visits.where(all_not_null(visits.columns))
        .groupBy(*visits.columns)
        .agg(count("*").alias("arrival_rows"))
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("arrival_rows"), "stay_state"
    )

    def publish_ranking(batch_df: DataFrame) -> None:
        ranked_df = batch_df.withColumn("place", row_number().over(rank_window))
        top_states = ranked_df.where(col("place") <= places)
        ranking = join_lookup(top_states, state_lookup, ["stay_state"], "left").select(
            "month_start", "place", "stay_state", "arrival_rows", "avg_foreign_born"
        )
        table.publish(table.write(ranking, "ranking"))

    return progress.for_each_batch(counts, "complete", publish_ranking)
