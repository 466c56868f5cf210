"""Fill date gaps in daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    counts_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per key and day from `start_date` to `end_date`, zero-filling missing days.

    `counts_df` must have at most one row per key and day, all within the date range. Each row
    generates the missing days after it, and a key's first row also generates those before it. The
    result stays partitioned by key, so windows over the series need no further shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = when(lag(date_col).over(window).isNull(), lit(start_date)).otherwise(
        col(date_col)
    )
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(end_date))
    metric_cols = [name for name in counts_df.columns if name not in (*keys, date_col)]
    is_original_row = col("_day") == col(date_col)
    return (
        counts_df.withColumn("_days", sequence(fill_start, fill_end))
        .withColumn("_day", explode("_days"))
        .select(
            *keys,
            col("_day").alias(date_col),
            *[
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )
