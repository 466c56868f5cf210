"""Daily arrival forecasts per port.

A forecast is the product of recent total traffic, the port's share of traffic and the weekday's
share of a week. Most ports have too little data to estimate their own level or weekly seasonality,
so both are pooled across all ports. Port shares weight older days with exponential decay.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
)

from landfall.functions.values import sum_where
from landfall.reports.ports import daily_counts
from landfall.storage.workspace import checkpoint_with_metrics

_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 180


def forecast_ports(
    arrivals: DataFrame, start: date, end: date, horizon_days: int = 28
) -> DataFrame:
    """Train on `start` to `end` and forecast the next `horizon_days` for each port seen in training.

    actual_rows is the observed count in `arrivals`; it is not used to compute forecast_rows.
    """
    history_days = (end - start).days + 1
    if history_days < _LEVEL_DAYS:
        raise ValueError(f"A forecast needs at least {_LEVEL_DAYS} days to learn from")
    row_count = col("arrival_rows")
    age_days = datediff(lit(end), "arrival_date")
    is_training = age_days >= 0
    decayed_count = row_count * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS)
    in_full_weeks = is_training & (age_days < history_days - history_days % 7)
    counts, totals = checkpoint_with_metrics(
        daily_counts(arrivals, start, end + timedelta(horizon_days)),
        faded=sum_where(is_training, decayed_count),
        recent=sum_where(is_training & (age_days < _LEVEL_DAYS), row_count),
        **{
            f"weekday_{day}": sum_where(
                in_full_weeks & (weekday("arrival_date") == day), row_count
            )
            for day in range(7)
        },
    )
    # Add-one smoothing keeps the weekday shares close to uniform when history is sparse.
    weekday_counts = [1 + (totals[f"weekday_{day}"] or 0) for day in range(7)]
    weekly_level = 7 * (totals["recent"] or 0) / _LEVEL_DAYS
    total_forecast = lit(
        [weekly_level * count / sum(weekday_counts) for count in weekday_counts]
    )

    forecast_dates = sequence(
        lit(end + timedelta(1)), lit(end + timedelta(horizon_days))
    )
    actuals = counts.where(~is_training).toDF("i94port", "forecast_date", "actual_rows")
    return (
        counts.where(is_training)
        .groupBy("i94port")
        .agg((F.sum(decayed_count) / totals["faded"]).alias("share"))
        .withColumn("forecast_date", explode(forecast_dates))
        .join(actuals, ["i94port", "forecast_date"], "left")
        .select(
            "i94port",
            "forecast_date",
            coalesce("actual_rows", lit(0)).alias("actual_rows"),
            (col("share") * total_forecast[weekday("forecast_date")]).alias(
                "forecast_rows"
            ),
        )
    )
