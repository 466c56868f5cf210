from collections import defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import lit

from landfall.llm.forest import Forest
from landfall.llm.neighbours import ForestIndex, Shard, _augment_to_equal_norm
from landfall.llm.routing import Cone, Router, to_polar
from tests.support import INF, NAN, assert_same_rows, create_df, collect_rows


def vectors(spark, rows):
    df = create_df(spark, "vec_id long, embedding array<double>", rows)
    return df.withColumns({name: lit("x") for name in ("shard", "score", "dimensions")})


def test_probes_visit_every_leaf_starting_with_query_leaf():
    points = np.random.default_rng(14).standard_normal((700, 6)).astype(np.float32)
    forest = Forest.grow(points, trees=3, least_leaf=5)
    probes = list(forest.probes(points[:9]))
    for query_id in range(9):
        assert query_id in probes[0][query_id]
        assert (
            np.bincount(np.hstack(probes)[query_id], minlength=len(points)).min() >= 3
        )


def build_shard(points, probes):
    unique_vectors, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    forest = Forest.grow(_augment_to_equal_norm(unique_vectors), trees=8, least_leaf=11)
    return Shard(
        np.arange(len(points)), inverse_indices, unique_vectors, probes, forest
    )


@pytest.mark.parametrize("kind", ["distinct", "copies", "ties"])
def test_reranking_returns_top_k_candidates_per_query(kind):
    points = np.random.default_rng(20).standard_normal((1500, 12))
    points = {
        "distinct": points,
        "copies": np.tile(np.round(8 * points[:500]), (3, 1)),
        "ties": np.sign(points),
    }[kind]
    shard = build_shard(points, probes=2)
    queries = points[:150]
    (candidate_mask,) = islice(shard.candidates(queries), 1, 2)
    for query_id, (ids, scores) in enumerate(
        shard.nearest(shard.ids[:150], queries, 10)
    ):
        candidate_ids = np.flatnonzero(
            candidate_mask[query_id][shard.vector_of] & (shard.ids != query_id)
        )
        dot_products = np.einsum("nd,d->n", points, queries[query_id])
        assert sorted(ids) == sorted(
            candidate_ids[np.argsort(-dot_products[candidate_ids], kind="stable")[:10]]
        )
        assert scores == pytest.approx(dot_products[ids], rel=1e-12)


def test_candidate_reads_are_shared_across_queries():
    class ReadCountingArray(np.ndarray):
        def take(self, indices, axis=None):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    points = np.random.default_rng(21).standard_normal((2000, 12))
    read_counts = []
    shard = build_shard(points, probes=4)
    instrumented_shard = shard._replace(vectors=shard.vectors.view(ReadCountingArray))
    assert (
        len(list(instrumented_shard.nearest(shard.ids[:200], points[:200], 10))) == 200
    )
    (candidate_mask,) = islice(shard.candidates(points[:200]), 3, 4)
    assert 0 < sum(read_counts) < candidate_mask.sum() / 10


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(15)
    points = rng.standard_normal((6000, 16)) * rng.uniform(0.3, 2, (6000, 1))
    points[::3] = 3 * points[1]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    index = ForestIndex.build(vectors_df, neighbours=10, trees=8, shard_rows=2500)
    neighbours_by_query = defaultdict(list)
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"), block_rows=100)
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        neighbours_by_query[query_id].append(vec_id)
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(points[query_id] @ points[vec_id], rel=1e-12)

    hits = 0
    for query_id in range(0, len(points), 20):
        dot_products = np.einsum("nd,d->n", points, points[query_id])
        dot_products[query_id] = -np.inf
        hits += len(
            set(neighbours_by_query[query_id])
            & set(np.argsort(-dot_products, kind="stable")[:10])
        )
    assert index.shards.count() > 4 and hits >= 0.9 * 10 * 300


@pytest.mark.parametrize("long_ones", ["clusters", "single vectors"])
def test_recall_across_cells_for_clusters_with_unequal_norms(spark, long_ones):
    rng = np.random.default_rng(18)
    points = np.repeat(rng.standard_normal((40, 24)), 400, axis=0)
    points += 0.1 * rng.standard_normal(points.shape)
    if long_ones == "clusters":
        points *= np.repeat(rng.lognormal(size=(40, 1)), 400, axis=0)
    else:
        points[7::801] *= 50
    vectors_df = vectors(spark, enumerate(points.tolist()))
    index = ForestIndex.build(vectors_df, neighbours=20, shard_rows=1000)
    actual_pairs = set(
        collect_rows(
            index.search(vectors_df.where("vec_id % 50 = 0")).select(
                "query_id", "vec_id"
            )
        )
    )

    expected_pairs = set()
    for query_id in range(0, len(points), 50):
        dot_products = points @ points[query_id]
        dot_products[query_id] = -np.inf
        expected_pairs |= {
            (query_id, vec_id) for vec_id in np.argsort(-dot_products)[:20].tolist()
        }
    recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    assert (
        index.routers[24].visits < index.shards.select("cell").distinct().count() == 16
    )
    assert len(actual_pairs) == len(expected_pairs) and recall >= 0.96


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(16)
    points = np.repeat(rng.standard_normal((100, 24)), 40, axis=0)
    points += 0.1 * rng.standard_normal(points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    shard_row = ForestIndex.build(
        vectors(spark, enumerate(points.tolist())), 10
    ).shards.first()
    shard = Shard.of_bytes(shard_row.content)
    assert shard.probes == 1 and shard_row.recall > 0.95
    assert next(shard.candidates(points[:50])).mean() < 0.05


def test_queries_visit_few_cells_only_for_clustered_vectors():
    rng = np.random.default_rng(17)
    noise = rng.standard_normal((4000, 24))
    clustered = np.repeat(rng.standard_normal((100, 24)), 40, axis=0) + 0.1 * noise
    clustered_router, noise_router = (
        Router.fit(sample, 640_000, 10_000, 10) for sample in (clustered, noise)
    )
    assert (
        clustered_router.tree.leaves.shape[1] == 64
        and clustered_router.visits <= 4 < 16 <= noise_router.visits
    )
    assert np.bincount(clustered_router.cells(clustered)[:, 0]).max() <= 70


def test_cone_upper_bounds_dot_products_and_prunes_opposite_directions():
    rng = np.random.default_rng(19)
    unit_vectors, _ = to_polar(rng.standard_normal((2000, 3)))
    cluster = (1 + 0.1 * rng.standard_normal((50, 3))) * rng.uniform(1, 9, (50, 1))
    for members in (
        cluster,
        unit_vectors[:1],
        np.vstack([unit_vectors[:1], -unit_vectors[:1]]),
    ):
        assert (
            Cone.around(members).ceilings(unit_vectors)
            >= (unit_vectors @ members.T).max(axis=1)
        ).all()
    assert (Cone.around(cluster).ceilings(to_polar(-cluster)[0]) < 0).all()


def test_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2, 5]),
        (3, [-1, 0]),
        (4, [-1, 1]),
    ]
    invalid_embeddings = [None, [], [0, -0.0], [1, None], [1, NAN], [-INF, 1]]
    edge_case_rows = [
        (None, [9, 9]),
        (5, [1, 1, 1]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = vectors(spark, valid_rows + edge_case_rows)
    result_df = ForestIndex.build(vectors_df, neighbours=20).search(
        vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert_same_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_table(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert ForestIndex.build(empty_df, 20).search(single_row_df).isEmpty()
    assert ForestIndex.build(single_row_df, 20).search(empty_df).isEmpty()
