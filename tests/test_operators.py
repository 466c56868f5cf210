"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from landfall.operators.components import connected_components
from landfall.operators.joins import BROADCAST_BYTES_SETTING, join_lookup, measure
from landfall.operators.nearest import EARTH_RADIUS_KM, nearest_site
from landfall.operators.pagerank import page_rank, count_required_squarings
from landfall.operators.similar_text import MAX_EDITS, find_similar_pairs
from landfall.operators.windows import number_distinct_rows, with_key_aggregates
from tests.brute_force import (
    edit_distance,
    find_connected_components,
    compute_page_rank,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a sixth are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(3000, numPartitions=16).select("id", key.alias("key"))


@pytest.mark.parametrize("many_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how, many_nulls):
    lookup_df = create_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, many_nulls)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = join_lookup(skewed, spark.range(500).toDF("key"), ["key"])
    key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert max(partition_counts.values()) < 0.6 * partition_counts.total()


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 10_000)
    for length, expect_broadcast in ((10, True), (20_000, False)):
        lookup = measure(create_df(spark, "key long, text string", [(1, "x" * length)]))
        assert (
            "Broadcast" in get_physical_plan(join_lookup(skewed, lookup, ["key"]))
        ) == expect_broadcast


def test_key_projection_fits_broadcast_when_full_rows_are_too_large(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 10_000)
    lookup = measure(create_df(spark, "key long, text string", [(1, "x" * 20_000)]))
    assert lookup.only("key").fits_broadcast and not lookup.only("text").fits_broadcast


def test_key_aggregates_match_window_for_hot_and_null_keys(skewed, as_if_large):
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_key_aggregates(skewed, ["key"], total=F.sum("id")), expected_df
    )


def test_row_numbers_are_consecutive_across_hot_key_slices(spark, as_if_large):
    versions_by_key = {1: [(n // 3, n) for n in range(200)], 2: [(5, 1), (5, 0)], 3: []}
    records = [
        (key, *version)
        for key, versions in versions_by_key.items()
        for version in [(None, None), *versions]
    ]
    expected = []
    for key, versions in versions_by_key.items():
        sorted_versions = [(None, None), *sorted(versions)]
        next_times = [time for time, _ in sorted_versions[1:]] + [None]
        expected += [
            (key, *version, i, next_times[i])
            for i, version in enumerate(sorted_versions)
        ]
    df = create_df(spark, "key long, time int, number int", records * 2)
    assert_same_rows(number_distinct_rows(df, "key", ["time", "number"]), expected)


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_connected_components_match_union_find(spark, configure, monkeypatch, shape):
    monkeypatch.setattr("landfall.operators.components._EDGES_PER_MERGE", 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    edges = {
        "chain": [(n, n + 1) for n in range(3000)],
        "star": [(2**63 - 1, n) for n in range(-500, 500)] + [(7, 7), (900, 900)],
        "random": [(rng.randrange(2000), rng.randrange(2000)) for _ in range(1100)] * 2,
    }[shape]
    actual = collect_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    )
    assert len(actual) == len(dict(actual))
    assert find_connected_components(actual) == find_connected_components(
        (a, b) for a, b in edges if a != b
    )


def test_page_rank_matches_power_iteration_after_eight_squarings(spark):
    rng = random.Random(2)
    weights = {
        (f"n{rng.randrange(6)}", f"n{rng.randrange(9)}"): n + 1 for n in range(20)
    }
    # A closed cycle is a rank sink whose score circulates indefinitely, so it converges slowest.
    weights |= {("n0", "x"): 5, ("x", "y"): 1, ("y", "x"): 1}
    records = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source string, target string, weight long", records)
    ranked_df = page_rank(edges_df)
    assert count_required_squarings(0.85, 1e-12) == 8
    assert_same_rows(
        ranked_df.select("node", "score"), compute_page_rank(weights, 0.85).items()
    )


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(3)

    def generate_strings(count):
        return {
            "".join(rng.choices("abé\U0001f600", k=rng.randrange(10)))
            for _ in range(count)
        }

    long_text = "abc" * 100
    queries = generate_strings(150) | {long_text}
    candidates = generate_strings(300) | {long_text[1:150] + "x" + long_text[150:]}
    pairs_df = find_similar_pairs(
        create_df(spark, "wanted string", zip(queries)),
        create_df(spark, "candidate string", zip(candidates)),
    )
    distances = [(a, b, edit_distance(a, b)) for a in queries for b in candidates]
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= MAX_EDITS])


def test_nearest_site_is_exact_at_poles_date_line_and_in_clusters(spark):
    rng = random.Random(4)

    def generate_points(count, lat, lon, spread):
        return [
            (
                lat + rng.uniform(-spread, spread),
                lon + rng.uniform(-2 * spread, 2 * spread),
            )
            for _ in range(count)
        ]

    edge_cases = [
        (90.0, 0.0),
        (90.0, 120.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (10.0, 179.9),
    ]
    sites = (
        edge_cases
        + generate_points(300, 40, -90, 45)
        + generate_points(300, 48, 11, 0.01)
    )
    points = edge_cases + [(-90.0, 0.0), (10.0, -179.9)]
    points += generate_points(200, 0, 0, 90) + generate_points(50, 48, 11, 0.02)

    lat, lon = np.radians(sites).T
    expected = []
    for key, (point_lat, point_lon) in enumerate(np.radians(points)):
        lon_term = (
            math.cos(point_lat) * np.cos(lat) * np.sin((lon - point_lon) / 2) ** 2
        )
        distances_km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.sqrt(np.sin((lat - point_lat) / 2) ** 2 + lon_term))
        )
        site = int(np.argmax(distances_km <= distances_km.min() + 1e-6))
        expected.append((key, site, float(distances_km[site])))

    def create_points_df(id_column, positions):
        records = [(i, *position) for i, position in enumerate(positions)]
        return create_df(spark, f"{id_column} int, lat double, lon double", records)

    actual_df = nearest_site(
        create_points_df("key", points), "key", create_points_df("site", sites), 1e-6
    )
    assert_same_rows(actual_df, expected)
