"""k-means on DataFrames, with restarts and a result that does not depend on the partitioning."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, expr

from landfall.session import run_concurrently
from landfall.storage.workspace import checkpoint, checkpoint_with_metrics

_POINTS_PER_TASK = 100_000


def fit_centres(
    rows: DataFrame,
    key: Sequence[str],
    features: str,
    clusters: int,
    weight: str | None = None,
    restarts: int = 3,
) -> list[list[float]]:
    """The centres for the rows' arrays of doubles `features`, ordered by their sums.

    The rows are first laid out by their unique `key`, so that the same ones seed the centres on
    any cluster. Of several runs from different seeds the tightest is kept. There are fewer centres
    if there are fewer distinct rows.
    """
    points, totals = checkpoint_with_metrics(rows, count=count("*"))
    if not totals["count"]:
        return []
    tasks = 1 + totals["count"] // _POINTS_PER_TASK
    points = checkpoint(points.repartition(tasks, *key).sortWithinPartitions(*key))
    points = points.withColumn("_vector", array_to_vector(col(features)))
    settings = {"featuresCol": "_vector", "predictionCol": "_cluster", "k": clusters}
    if weight:
        settings["weightCol"] = weight
    runs = [
        partial(KMeans(seed=seed, **settings).fit, points) for seed in range(restarts)
    ]
    best = min(
        run_concurrently(rows.sparkSession, runs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted((centre.tolist() for centre in best.clusterCenters()), key=sum)


def nearest_centre(features: str, centres: Sequence[Sequence[float]]) -> Column:
    """The number of the centre that is nearest to an array column; the first of equal ones."""

    def distance(centre: Sequence[float]) -> Column:
        gaps = [
            f"(`{features}`[{axis}] - ({value!r}D))"
            for axis, value in enumerate(centre)
        ]
        return expr(" + ".join(f"{gap} * {gap}" for gap in gaps))

    distances = array(*map(distance, centres)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
