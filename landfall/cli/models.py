"""Commands that train and save models, and use them to score new records."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from landfall.cli.options import (
    DATA_OPTION,
    RESULT_OPTIONS,
    Option,
    command,
    date_option,
    deliver,
    location,
)
from landfall.models import segments
from landfall.models.stay_length import fit_stay_length, score_stay_length
from landfall.models.stay_state import fit_stay_state, score_stay_state
from landfall.sources.tables import read_tables
from landfall.storage.workspace import validate_outputs_absent

_MODEL_OPTION = location("--model", "the saved model")
_OPTIONS = (
    Option("target", "what is predicted", choices=("stay-length", "stay-state")),
    DATA_OPTION,
    _MODEL_OPTION,
    date_option(
        "--cutoff", "arrivals before this day are for learning, later ones for scoring"
    ),
)


@command(*_OPTIONS)
def fit(spark: SparkSession, args: Namespace) -> None:
    """Train a stay-length or stay-state model on arrivals before the cutoff and save it."""
    validate_outputs_absent(spark, args.model)
    arrivals, demographics = read_tables(spark, args.data, "arrivals", "demographics")
    if args.target == "stay-length":
        fit_stay_length(arrivals, args.cutoff, args.model)
    else:
        fit_stay_state(arrivals, demographics, args.cutoff, args.model)


@command(*_OPTIONS, *RESULT_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the held-out records with a saved model."""
    arrivals, demographics = read_tables(spark, args.data, "arrivals", "demographics")
    if args.target == "stay-length":
        deliver(score_stay_length(arrivals, args.cutoff, args.model), args)
    else:
        deliver(score_stay_state(arrivals, demographics, args.cutoff, args.model), args)


@command(
    DATA_OPTION,
    _MODEL_OPTION,
    Option("--segments", "how many to find", type=int, default=8),
)
def fit_segments(spark: SparkSession, args: Namespace) -> None:
    """Cluster visitors into segments and save the centroids and feature scaling parameters."""
    validate_outputs_absent(spark, args.model)
    segments.fit_segments(
        _load_visitor_features(spark, args), args.model, args.segments
    )


@command(
    DATA_OPTION,
    _MODEL_OPTION,
    Option("--profiles", "one row per segment", action="store_true"),
    *RESULT_OPTIONS
)
def assign_segments(spark: SparkSession, args: Namespace) -> None:
    """Assign each record to a segment using a saved model."""
    assignments_df = segments.segment_members(
        _load_visitor_features(spark, args), args.model
    )
    deliver(
        (
            segments.summarize_segments(assignments_df)
            if args.profiles
            else assignments_df
        ),
        args,
    )


def _load_visitor_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return segments.build_visitor_traits(
        *read_tables(spark, args.data, *segments.TRAIT_TABLES)
    )


COMMANDS = (fit, score, fit_segments, assign_segments)
