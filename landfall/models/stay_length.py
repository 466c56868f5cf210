"""Length-of-stay prediction.

Visa, home country and age have multiplicative effects on the length of stay, so the model is a
ridge regression on its logarithm. Converted back to days, a prediction estimates the typical stay
rather than the mean, which a few long stays would dominate.
"""

from datetime import date, timedelta
from math import log1p

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, least, lit, when

from landfall.functions.arrivals import age_band, stay_days
from landfall.functions.dates import day_number_between
from landfall.storage.workspace import checkpoint_with_metrics

MAX_STAY_DAYS = 365

_FEATURES = ["visatype", "i94visa", "i94res", "age_band"]
# Feature hashing keeps the model size fixed and handles codes not seen in training.
_NUM_HASH_FEATURES = 1024
# Regularization strength: a code with about this many records has its effect shrunk by half.
_SHRINKAGE_RECORDS = 5
# Training includes one synthetic record with null features, so fitting works on empty input.
_DEFAULT_STAY_DAYS = 7


def fit_stay_length(arrivals: DataFrame, cutoff: date, model_location: str) -> None:
    """Train on records that arrived before `cutoff` and save the model to a new location."""
    spark = arrivals.sparkSession
    prior_df = spark.range(1).select(
        lit(log1p(_DEFAULT_STAY_DAYS)).alias("label"), lit(1).alias("records")
    )
    # Weighted least squares on the group means is equivalent to fitting the individual records.
    training_df, totals = checkpoint_with_metrics(
        _prepare_features(arrivals, date.min, cutoff - timedelta(1))
        .where(col("actual_days").isNotNull())
        .groupBy(*_FEATURES)
        .agg(avg(F.log1p("actual_days")).alias("label"), count("*").alias("records"))
        .unionByName(prior_df, allowMissingColumns=True),
        records=F.sum("records"),
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LinearRegression(
        weightCol="records",
        regParam=_SHRINKAGE_RECORDS / totals["records"],
        standardization=False,
    )
    PipelineModel([hasher, regression.fit(hasher.transform(training_df))]).save(
        model_location
    )


def score_stay_length(
    arrivals: DataFrame, cutoff: date, model_location: str
) -> DataFrame:
    """Return predicted_days and actual_days for each record arriving on or after `cutoff`."""
    scored = PipelineModel.load(model_location).transform(
        _prepare_features(arrivals, cutoff, date.max)
    )
    predicted_days = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_STAY_DAYS))
    return scored.select(
        "arrival_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _prepare_features(arrivals: DataFrame, start: date, end: date) -> DataFrame:
    actual_days = when(stay_days() <= MAX_STAY_DAYS, stay_days())
    return (
        arrivals.where(day_number_between("arrdate", start, end))
        .withColumns({"age_band": age_band(), "actual_days": actual_days})
        .select("arrival_id", *_FEATURES, "actual_days")
        .distinct()
    )
