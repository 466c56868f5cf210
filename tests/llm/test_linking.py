"""Tests for linking clusters of sets that share a template. All texts are synthetic."""

import random
from itertools import combinations, count, islice

from landfall.llm import linking
from landfall.llm.near_dedup import NearDedup
from landfall.storage.workspace import materialize
from tests.llm.documents import create_documents_df
from tests.support import create_df, collect_rows


def brute_force_components(sets):
    components = {node: frozenset([node]) for node in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return {component for component in components.values() if len(component) > 1}


def test_unique_values_do_not_cause_missed_links_near_threshold(spark):
    rng = random.Random(5)
    value_counter = count()
    sets = {}
    for cluster_id in range(150):
        template = list(islice(value_counter, 40))
        for member in range(rng.randrange(2, 12)):
            unique_values = islice(
                value_counter, rng.choice([0, 2, 4, 5, 5, 6, 7, 9, 10, 11])
            )
            sets[100 * cluster_id + member] = {
                *template[rng.choice([0, 0, 3, 9]) :],
                *unique_values,
            }
    rows = [
        (
            node // 100,
            node,
            len(values),
            rng.random(),
            sorted(values),
            linking.UNBOUNDED,
        )
        for node, values in sets.items()
    ]
    schema = "group long, node long, size long, typicality double, values array<long>, bound long"
    sets_df = materialize(create_df(spark, schema, rows), "sets")
    members_df = sets_df.drop("values", "bound")
    samples_df = sets_df.select("node", "values", "bound")
    components = {}
    for node, component in collect_rows(
        linking.find_similar_components(members_df, samples_df, 80, 3)
    ):
        components.setdefault(component, set()).add(node)
    assert set(map(frozenset, components.values())) == brute_force_components(sets)


def test_templated_texts_skip_pairwise_comparison(spark, monkeypatch):
    original_tiles, tile_counts = linking._tiles, []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    template = [f"word{i}" for i in range(60)]
    rows = [
        (doc_id, " ".join(template + [f"own{doc_id}x{i}" for i in range(10)]))
        for doc_id in range(200)
    ]
    result_df = NearDedup(block_members=16).find(create_documents_df(spark, rows))
    assert result_df.where("kept").count() == len(rows)
    assert tile_counts == [0, 0]
