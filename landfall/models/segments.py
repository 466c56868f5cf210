"""Visitor segmentation for marketing.

Each record is described by the visitor's age, visa class, season, length of stay, home climate and
destination. Similar records are binned into grid cells, and k-means runs on the cells, weighted by
record count. Every record contributes, but the cost of an iteration does not grow with the input.
The centres are saved with the scaling parameters, so each record can be assigned independently.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from landfall.enrichment.lookups import compute_state_code_metrics
from landfall.enrichment.temperatures import with_home_temperature
from landfall.functions.arrivals import SEASONS, age, season, stay_days
from landfall.operators.clustering import fit_centres, nearest_centre
from landfall.operators.joins import join_lookup
from landfall.reports.flows import get_entry_states
from landfall.schemas import VISA_CLASSES
from landfall.storage import files
from landfall.storage.workspace import checkpoint_with_metrics

# Grid cell width for each numeric trait, in the units returned by `_scale_trait`.
_CELL_WIDTHS = {
    "age": 15,
    "stay_days": 1,
    "home_temperature": 8,
    "foreign_born_share": 0.05,
}
_CATEGORIES = {"visa_class": tuple(VISA_CLASSES), "season": tuple(SEASONS)}
# Distance between two categories, in standard deviations of a numeric trait.
_CATEGORY_DISTANCES = {"visa_class": 3.0, "season": 1.0}
_MIN_VARIANCE = 1e-12
# travels_on (a stay outside the state of entry) is reported but not used for clustering.
_AVERAGED_TRAITS = (*_CELL_WIDTHS, "travels_on")

# Input tables of `build_visitor_traits`, in argument order.
TRAIT_TABLES = ("arrivals", "airports", "demographics", "temperatures", "code_labels")


def build_visitor_traits(
    arrivals: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    code_labels: DataFrame,
) -> DataFrame:
    """Return one row of visitor traits per record, with nulls for unknown traits."""
    destinations = compute_state_code_metrics(demographics).select(
        col("state_code").alias("i94addr"),
        try_divide("avg_foreign_born", "avg_population").alias("foreign_born_share"),
    )
    enriched = with_home_temperature(arrivals, code_labels, temperatures)
    enriched = join_lookup(enriched, destinations, ["i94addr"], "left")
    enriched = join_lookup(enriched, get_entry_states(airports), ["i94port"], "left")
    visa_names = [
        when(col("i94visa") == code, name) for name, code in VISA_CLASSES.items()
    ]
    return enriched.select(
        "arrival_id",
        age().alias("age"),
        coalesce(*visa_names).alias("visa_class"),
        season("arrival_date").alias("season"),
        stay_days().alias("stay_days"),
        "home_temperature",
        "foreign_born_share",
        (col("entry_state") != col("i94addr")).cast("int").alias("travels_on"),
    ).distinct()


def fit_segments(traits: DataFrame, model_location: str, segments: int = 8) -> None:
    """Cluster the output of `build_visitor_traits` and save the model to a new file.

    Numeric traits are standardised, and missing values are imputed with the mean.
    """
    cells = traits.groupBy(_grid_cell().alias("cell"), *_CATEGORIES).agg(
        F.count("*").alias("records"),
        *[avg(_scale_trait(name)).alias(name) for name in _CELL_WIDTHS],
        *[F.count(name).alias(f"{name}_known") for name in _CELL_WIDTHS],
    )
    stats = {name: _weighted_mean_and_stddev(name) for name in _CELL_WIDTHS}
    cells, stats = checkpoint_with_metrics(cells, **stats)
    features_df = cells.withColumn("features", _build_feature_vector(stats, col))
    centres = fit_centres(features_df, ["cell"], "features", segments, weight="records")
    model_json = json.dumps({"spreads": stats, "centres": centres})
    files.create_text_atomically(traits.sparkSession, model_location, model_json)


def segment_members(traits: DataFrame, model_location: str) -> DataFrame:
    """Return each record's traits and the `segment` assigned by a saved model."""
    model = json.loads(files.read_text(traits.sparkSession, model_location))
    features_df = traits.withColumn(
        "features", _build_feature_vector(model["spreads"], _scale_trait)
    )
    segment = nearest_centre("features", model["centres"]).alias("segment")
    return features_df.select("arrival_id", segment, *traits.columns[1:])


def summarize_segments(members: DataFrame) -> DataFrame:
    """Return each segment's size, most frequent visa class and season, and mean traits."""
    count, aggregates = F.count("*"), []
    for name in _CATEGORIES:
        mode = _most_frequent_category(name)
        aggregates += [
            mode["value"].alias(name),
            (mode["size"] / count).alias(f"{name}_share"),
        ]
    aggregates += [avg(name).alias(f"mean_{name}") for name in _AVERAGED_TRAITS]
    profiles, totals = checkpoint_with_metrics(
        members.groupBy("segment").agg(count.alias("records"), *aggregates),
        records=F.sum("records"),
    )
    share = (col("records") / lit(totals["records"])).alias("share")
    return profiles.select("segment", "records", share, *profiles.columns[2:])


def _weighted_mean_and_stddev(name: str) -> Column:
    """Aggregate a trait's mean and standard deviation over cells, weighted by non-null count."""
    value = col(name)
    weight = col(f"{name}_known")
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    mean_square = try_divide(F.sum(weight * value**2), F.sum(weight))
    return struct(mean, F.sqrt(greatest(mean_square - mean**2, lit(_MIN_VARIANCE))))


def _build_feature_vector(
    stats: Mapping[str, Sequence[float]], get_trait: Callable[[str], Column]
) -> Column:
    """Build an array of standardised numeric traits and weighted one-hot encoded categories."""
    features = []
    for name in _CELL_WIDTHS:
        mean, stddev = stats[name]
        features.append((get_trait(name) - mean) / stddev)
    for name, values in _CATEGORIES.items():
        weight = _CATEGORY_DISTANCES[name] / sqrt(2)
        features += [when(col(name) == value, weight) for value in values]
    return array(*[coalesce(feature, lit(0.0)) for feature in features])


def _most_frequent_category(name: str) -> Column:
    """Aggregate a categorical column to its most frequent `value` and that value's count, `size`."""

    def count_category(value: str) -> Column:
        count = count_if(col(name) == value)
        return struct(count.alias("size"), lit(value).alias("value"))

    return greatest(*map(count_category, _CATEGORIES[name]))


def _scale_trait(name: str) -> Column:
    """Log-transform stay_days so stays compare by ratio: 2 vs. 4 days is similar to 20 vs. 40."""
    return log1p(name) if name == "stay_days" else col(name)


def _grid_cell() -> Column:
    bins = [
        floor(_scale_trait(name) / width).alias(name)
        for name, width in _CELL_WIDTHS.items()
    ]
    return struct(*bins, *_CATEGORIES)
