"""Exact quantiles of durations in days, at the cost of a count aggregation.

Stays and delays are whole days, so even a large group has few distinct values. Counting them
benefits from map-side aggregation, and only the resulting histogram needs sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def day_histogram(df: DataFrame, keys: Sequence[str], days: Column) -> DataFrame:
    """Build a histogram of the non-null `days` values in each group.

    Each value has a count (`rows`), cumulative count (`rows_up_to`) and group total (`group_rows`).
    """
    group_window = Window.partitionBy(*keys)
    counts_df = df.groupBy(*keys, days.alias("days")).agg(count("*").alias("rows"))
    return counts_df.where(col("days").isNotNull()).withColumns(
        {
            "rows_up_to": F.sum("rows").over(group_window.orderBy("days")),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def percent_quantile(percent: int) -> Column:
    """Aggregate a `day_histogram` to the smallest value whose cumulative share is >= `percent`%."""
    meets_threshold = col("rows_up_to") * 100 >= col("group_rows") * percent
    return F.min(when(meets_threshold, col("days")))
