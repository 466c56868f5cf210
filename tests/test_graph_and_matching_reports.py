"""Tests comparing reports with no SQL equivalent to brute-force results on edge-case data."""

from collections import Counter

import pytest

from landfall import schemas
from landfall.quality.queries import suggest_city_matches
from landfall.reports import admissions
from landfall.reports import queries as reports
from landfall.reports.travellers import link_travellers
from landfall.sources.tables import read_table
from tests.brute_force import (
    edit_distance,
    find_connected_components,
    compute_page_rank,
)
from tests.support import (
    assert_same_rows,
    with_read_counter,
    create_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_expected_travellers(data_dir: str) -> list[tuple]:
    _, records = run_sql(data_dir, "SELECT arrival_id, admnum, insnum FROM arrivals")
    edges = []
    for arrival_id, admnum, insnum in records:
        edges.append((arrival_id, ("admission", admnum) if admnum else arrival_id))
        edges.append((arrival_id, ("traveller", insnum) if insnum else arrival_id))
    travellers = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_components(edges)
    ]
    return [
        (arrival_id, min(ids), len(ids)) for ids in travellers for arrival_id in ids
    ]


def test_link_travellers_matches_brute_force(spark, data_dir):
    assert_same_rows(
        reports.link_repeat_travellers(spark, data_dir),
        compute_expected_travellers(data_dir),
    )


def test_link_travellers_scans_input_once_without_broadcast_joins(
    spark, odd_dir, as_if_large
):
    arrivals_df = read_table(spark, odd_dir, "arrivals")
    instrumented_df, read_counter = with_read_counter(arrivals_df)
    assert_same_rows(
        link_travellers(instrumented_df), compute_expected_travellers(odd_dir)
    )
    assert read_counter.value == arrivals_df.count()


def test_long_identifier_chain_resolves_to_one_traveller(spark):
    records = [
        {
            "arrival_id": n * 7919 % 5000,
            "admnum": 1 + n // 2,
            "insnum": str((n + 1) // 2),
        }
        for n in range(5000)
    ]
    linked_df = link_travellers(
        create_df(spark, schemas.ARRIVALS, records).repartition(4)
    )
    assert_same_rows(linked_df, [(n, 0, 5000) for n in range(5000)])


def test_state_flow_rank_matches_reference_page_rank(spark, data_dir):
    _, edges = run_sql(
        data_dir,
        """SELECT entry, i94addr, count(*) FROM arrivals JOIN (
            SELECT iata_code, arg_min(iso_region, ident)[4:] AS entry FROM airports
            WHERE iso_region LIKE 'US-%' GROUP BY ALL) ON iata_code = i94port
        WHERE entry <> i94addr GROUP BY ALL""",
    )
    inbound_counts = Counter()
    for _, target, weight in edges:
        inbound_counts[target] += weight
    scores = compute_page_rank(
        {(source, target): n for source, target, n in edges}, 0.85
    )
    expected = [
        (state, inbound_counts[state], score) for state, score in scores.items()
    ]
    assert_same_rows(reports.state_flow_rank(spark, data_dir), expected)


def test_city_suggestions_match_brute_force(spark, data_dir):
    cities = {
        city for (city,) in run_sql(data_dir, "SELECT city FROM temperatures")[1]
    } - {None}
    airport_cities = run_sql(
        data_dir, "SELECT municipality FROM airports WHERE iata_code IS NOT NULL"
    )[1]
    expected = []
    for name in {name for (name,) in airport_cities} - cities - {None}:
        normalized = name.strip(" ").lower()
        distance, city = min(
            (edit_distance(normalized, city.strip(" ").lower()), city)
            for city in cities
        )
        expected.append((name, city, distance) if distance <= 2 else (name, None, None))
    assert_same_rows(suggest_city_matches(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["learning_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_admissions_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact_counts = run_sql(
        data_dir,
        """SELECT i94port, file_month, count(DISTINCT admnum) FROM arrivals
        WHERE i94port IS NOT NULL AND admnum <> 0 GROUP BY CUBE (i94port, file_month)""",
    )
    approx_counts = collect_rows(reports.approx_distinct_admissions(spark, data_dir))
    assert len(approx_counts) == len(exact_counts)
    assert {row[:2]: row[2] for row in approx_counts} == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=1
    )


def test_sketches_of_overlapping_files_merge_without_double_counting(spark, odd_dir):
    sketches_df = admissions.build_admission_sketches(
        read_table(spark, odd_dir, "arrivals")
    )
    merged_estimates_df = admissions.estimate_distinct_admissions(
        sketches_df.union(sketches_df)
    )
    assert_same_rows(
        merged_estimates_df, admissions.estimate_distinct_admissions(sketches_df)
    )
