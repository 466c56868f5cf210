"""Exact geospatial nearest-neighbour search without a cross join of points and sites.

Sites are indexed in a hierarchical grid in which each cell has 4 x 4 children. The search descends
one level at a time. A cell's bounding box gives a lower bound on the distance to its sites, and a
sample site gives an upper bound on the nearest distance; cells that cannot contain the nearest site
are pruned. Bounding boxes are 3D, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
)

from landfall.operators.joins import (
    Lookup,
    join_lookup,
    measure,
    measure_with_aggregates,
)

EARTH_RADIUS_KM = 6371.0

_GRID_BITS = 40
_BITS_PER_LEVEL = 2
_MAX_LEAF_SITES = 32
_FLOAT_TOLERANCE = 1e-12
_AXES = ("x", "y", "z")
_SITE_AXES = ("site_x", "site_y", "site_z")
_CELL_COLUMNS = ("cell_row", "cell_column")


def nearest_site(
    points_df: DataFrame, key: str, sites_df: DataFrame, tie_tolerance_km: float
) -> DataFrame:
    """Return each point's `key`, its nearest `site` and the great-circle `distance_km` to it.

    Both inputs must have `lat` and `lon` in degrees. Sites within `tie_tolerance_km` of the minimum
    distance are tied, and the lowest `site` value is chosen. Returns no rows if there are no sites.
    """
    indexed_sites = measure(
        sites_df.groupBy("lat", "lon")
        .agg(F.min("site").alias("site"))
        .select(
            "site",
            *_unit_vector("site_"),
            _grid_index(col("lat") + 90).alias("grid_row"),
            _grid_index(col("lon") + 180).alias("grid_column"),
        )
    )
    point_window = Window.partitionBy(key)
    pruning_tolerance = tie_tolerance_km / EARTH_RADIUS_KM + _FLOAT_TOLERANCE
    num_partitions = points_df.sparkSession.sparkContext.defaultParallelism
    candidate_cells_df = points_df.repartition(num_partitions, key).select(
        key,
        *_unit_vector(),
        *[lit(0).cast("long").alias(name) for name in _CELL_COLUMNS],
    )
    for shift in range(_GRID_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        occupied_cells, max_sites_per_cell = _find_occupied_cells(
            indexed_sites.rows, shift
        )
        candidate_cells_df = (
            join_lookup(_children(candidate_cells_df), occupied_cells, _CELL_COLUMNS)
            .withColumn(
                "at_worst", F.min(_vector_norm(_offsets("sample."))).over(point_window)
            )
            .where(_chord_to_box() <= col("at_worst") + pruning_tolerance)
            .select(key, *_AXES, *_CELL_COLUMNS)
        )
        if max_sites_per_cell <= _MAX_LEAF_SITES:
            break

    sites_by_cell = indexed_sites.derived(
        indexed_sites.rows.select("site", *_SITE_AXES, *_grid_cell(shift))
    )
    antipodal_chord = _vector_norm([col(axis) + col(f"site_{axis}") for axis in _AXES])
    distance = 2 * EARTH_RADIUS_KM * atan2(_vector_norm(_offsets()), antipodal_chord)
    return (
        join_lookup(candidate_cells_df, sites_by_cell, _CELL_COLUMNS)
        .withColumn("distance_km", distance)
        .withColumn("smallest", F.min("distance_km").over(point_window))
        .where(col("distance_km") <= col("smallest") + tie_tolerance_km)
        .groupBy(key)
        .agg(F.min(struct("site", "distance_km")).alias("winner"))
        .select(key, "winner.*")
    )


def _find_occupied_cells(sites_df: DataFrame, shift: int) -> tuple[Lookup, int]:
    """Return the non-empty cells at one grid level and the maximum site count per cell."""
    cells_df = sites_df.groupBy(*_grid_cell(shift)).agg(
        count("*").alias("sites"),
        F.min(struct(*_SITE_AXES)).alias("sample"),
        *[F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES],
        *[F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES],
    )
    lookup, metrics = measure_with_aggregates(cells_df, fullest=F.max("sites"))
    return lookup, metrics["fullest"] or 0


def _children(cells_df: DataFrame) -> DataFrame:
    for name in _CELL_COLUMNS:
        first_child = shiftleft(name, _BITS_PER_LEVEL)
        last_child = first_child + (2**_BITS_PER_LEVEL - 1)
        cells_df = cells_df.withColumn(name, explode(sequence(first_child, last_child)))
    return cells_df


def _grid_cell(shift: int) -> list[Column]:
    grid_cols = ("grid_row", "grid_column")
    return [
        shiftright(grid_col, shift).alias(name)
        for grid_col, name in zip(grid_cols, _CELL_COLUMNS)
    ]


def _grid_index(degrees: Column) -> Column:
    return least(floor(degrees / 360 * 2**_GRID_BITS), lit(2**_GRID_BITS - 1))


def _unit_vector(prefix: str = "") -> list[Column]:
    lat, lon = radians("lat"), radians("lon")
    components = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [
        component.alias(prefix + axis) for axis, component in zip(_AXES, components)
    ]


def _offsets(prefix: str = "") -> list[Column]:
    return [col(axis) - col(f"{prefix}site_{axis}") for axis in _AXES]


def _chord_to_box() -> Column:
    def axis_distance(axis: str) -> Column:
        coord = col(axis)
        return greatest(col(f"low_{axis}") - coord, coord - col(f"high_{axis}"), lit(0))

    return _vector_norm([axis_distance(axis) for axis in _AXES])


def _vector_norm(vector: list[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)
