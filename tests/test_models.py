"""Tests for the models: holdout accuracy, label leakage, and edge-case handling."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from landfall import schemas
from landfall.climate.sql import STATION_MONTHS
from landfall.functions.sql import DATED_ARRIVALS
from landfall.models import queries as models
from landfall.models.forecast import forecast_ports
from landfall.models.segments import fit_segments, segment_members, summarize_segments
from landfall.models.stay_length import fit_stay_length, score_stay_length
from landfall.models.stay_state import fit_stay_state, score_stay_state
from landfall.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    to_sas_date,
    create_df,
    collect_rows,
    run_sql,
)

OCTOBER = date(2016, 10, 1)

RECORDS_SQL = f"""(
    SELECT DISTINCT arrival_id, coalesce(arrival_date < '{OCTOBER}', false) AS early, arrival_date,
        departure_date - arrival_date AS span, if(span BETWEEN 0 AND 365, span, NULL) AS stay,
        if(i94addr IN (SELECT state_code FROM demographics), i94addr, NULL) AS state
    FROM {DATED_ARRIVALS})"""


def query_scalar(data_dir: str, sql: str):
    return run_sql(data_dir, sql)[1][0][0]


def mask_from_october(arrivals: DataFrame, column: str) -> DataFrame:
    return arrivals.withColumn(
        column, when(col("arrdate") < to_sas_date(str(OCTOBER)), col(column))
    )


def test_stay_length_beats_median_baseline(spark, learning_dir):
    median = query_scalar(
        learning_dir, f"SELECT median(stay) FROM {RECORDS_SQL} WHERE early"
    )
    predictions_df = models.predict_stay_length(spark, learning_dir).where(
        "actual_days IS NOT NULL"
    )
    _, actual, predicted = np.array(collect_rows(predictions_df)).T
    assert np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - median).mean()


def test_stay_length_scores_edge_cases_without_label_leakage(spark, odd_dir, tmp_path):
    arrivals = read_table(spark, odd_dir, "arrivals")
    masked_df = mask_from_october(arrivals, "depdate")
    results = []
    for name, df in (("seen", arrivals), ("hidden", masked_df)):
        fit_stay_length(df, OCTOBER, str(tmp_path / name))
        results.append(score_stay_length(df, OCTOBER, str(tmp_path / name)))
    holdout_sql = (
        f"SELECT arrival_id, stay FROM {RECORDS_SQL} WHERE arrival_date >= '{OCTOBER}'"
    )
    assert_same_rows(
        results[0].drop("predicted_days"), run_sql(odd_dir, holdout_sql)[1]
    )
    assert all(0 <= days <= 365 for _, _, days in collect_rows(results[0]))
    assert_same_rows(*[result.drop("actual_days") for result in results])


def test_stay_state_beats_majority_class_baseline(spark, learning_dir):
    majority_state = query_scalar(
        learning_dir, f"SELECT mode(state) FROM {RECORDS_SQL} WHERE early"
    )
    predictions = collect_rows(
        models.predict_stay_state(spark, learning_dir).dropna(subset="known_state")
    )
    error_count = sum(actual != predicted for _, actual, predicted, _ in predictions)
    assert error_count <= 2 / 3 * sum(
        actual != majority_state for _, actual, _, _ in predictions
    )


def test_stay_state_scores_edge_cases_without_label_leakage(spark, odd_dir, tmp_path):
    arrivals, demographics = read_tables(spark, odd_dir, "arrivals", "demographics")
    masked_df = mask_from_october(arrivals, "i94addr")
    results = []
    for name, df in (("seen", arrivals), ("hidden", masked_df)):
        fit_stay_state(df, demographics, OCTOBER, str(tmp_path / name))
        results.append(
            score_stay_state(df, demographics, OCTOBER, str(tmp_path / name))
        )
    holdout_sql = (
        f"SELECT arrival_id, state FROM {RECORDS_SQL} WHERE NOT early OR state IS NULL"
    )
    assert_same_rows(
        results[0].select("arrival_id", "known_state"), run_sql(odd_dir, holdout_sql)[1]
    )
    training_states = set(
        query_scalar(odd_dir, f"SELECT list(state) FROM {RECORDS_SQL} WHERE early")
    ) - {None}
    assert all(
        state in training_states and 0 <= confidence <= 1
        for _, _, state, confidence in collect_rows(results[0])
    )
    assert_same_rows(*[result.drop("known_state") for result in results])


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark):
    def daily_arrivals(day: date, base_count: int) -> int:
        return base_count * (3 if day.weekday() >= 5 else 1)

    train_start = date(2016, 1, 4)
    train_end = date(2016, 3, 27)
    records = [
        {"i94port": port, "arrdate": to_sas_date(str(day))}
        for day in (train_start + timedelta(n) for n in range(12 * 7))
        for port, base_count in (("AAA", 20), ("BBB", 5))
        for _ in range(daily_arrivals(day, base_count))
    ]
    records += [
        {"i94port": port, "arrdate": to_sas_date("2016-03-28")}
        for port in ("AAA", "NEW")
    ] * 500
    forecast = collect_rows(
        forecast_ports(
            create_df(spark, schemas.ARRIVALS, records), train_start, train_end, 14
        )
    )
    assert len(forecast) == 2 * 14
    for port, day, actual, predicted in forecast:
        assert actual == (500 if (port, day) == ("AAA", date(2016, 3, 28)) else 0)
        assert predicted == pytest.approx(
            daily_arrivals(day, {"AAA": 20, "BBB": 5}[port]), rel=0.02
        )


@pytest.mark.parametrize("tables, bound", [("learning_dir", 1.0), ("large_dir", 0.7)])
def test_forecast_beats_per_port_mean_baseline(spark, request, tables, bound):
    data_dir = request.getfixturevalue(tables)
    baseline_sql = f"""SELECT i94port, count(*) / 305 FROM {DATED_ARRIVALS}
        WHERE arrival_date BETWEEN '2016-01-01' AND '2016-10-31' AND i94port NOTNULL GROUP BY ALL"""
    baseline = dict(run_sql(data_dir, baseline_sql)[1])
    forecast = collect_rows(models.forecast_port_arrivals(spark, data_dir))
    assert Counter(row[0] for row in forecast) == dict.fromkeys(baseline, 28)
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error <= bound * sum(
        (actual - baseline[port]) ** 2 for port, _, actual, _ in forecast
    )


def test_climate_clusters_explain_most_of_the_variance(spark, learning_dir):
    _, stations = run_sql(
        learning_dir,
        f"""SELECT city, country, latitude, longitude, list(normal ORDER BY month_no) FROM (
            SELECT city, country, latitude, longitude, month(month_start) AS month_no,
                avg(temperature) AS normal
            FROM {STATION_MONTHS} WHERE temperature IS NOT NULL GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 12""",
    )
    clustered_df = models.cluster_station_climates(spark, learning_dir)
    results_by_station = {row[:4]: row[4:] for row in collect_rows(clustered_df)}
    assert len(results_by_station) == len(stations)
    profiles = np.array([station[4] for station in stations])
    means, labels = np.array(
        [results_by_station[station[:4]] for station in stations]
    ).T
    assert means == pytest.approx(profiles.mean(axis=1))
    clusters = [profiles[labels == label] for label in range(6)]
    inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
    assert inertia <= 0.25 * len(profiles) * profiles.var(axis=0).sum()
    assert [cluster.mean() for cluster in clusters] == sorted(
        cluster.mean() for cluster in clusters
    )


def test_segments_recover_synthetic_clusters(spark, tmp_path):
    true_clusters = [
        (20, "student", "autumn", 200, 5.0, 0.1, 0),
        (45, "business", "spring", 3, 15.0, 0.3, 0),
        (70, "tourist", "winter", 20, 28.0, 0.2, 1),
    ]
    records = [
        (n, true_clusters[n % 3][0] + n % 7, *true_clusters[n % 3][1:])
        for n in range(300)
    ]
    schema = """arrival_id long, age int, visa_class string, season string, stay_days int,
        home_temperature double, foreign_born_share double, travels_on int"""
    features_df = create_df(spark, schema, records)
    model_path = str(tmp_path / "model")
    fit_segments(features_df, model_path, segments=3)
    members_df = segment_members(features_df, model_path)
    visa_segments = collect_rows(members_df.select("visa_class", "segment").distinct())
    assert len(visa_segments) == len({segment for _, segment in visa_segments}) == 3
    profiles_df = summarize_segments(members_df).select(
        "visa_class", "records", "mean_stay_days"
    )
    assert_same_rows(
        profiles_df, [(cluster[1], 100, float(cluster[3])) for cluster in true_clusters]
    )


def test_segments_do_not_depend_on_partitioning(spark, configure, learning_dir):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members_df = models.visitor_segment_members(spark, learning_dir)
    segments = dict(collect_rows(members_df.select("arrival_id", "segment")))
    assert not members_df.where("stay_days > 365").isEmpty()

    configure("spark.sql.shuffle.partitions", 7)
    rerun_df = models.visitor_segment_members(spark, learning_dir)
    assert dict(collect_rows(rerun_df.select("arrival_id", "segment"))) == segments
    sizes_df = models.visitor_segments(spark, learning_dir).select("segment", "records")
    assert_same_rows(sizes_df, Counter(segments.values()).items())


def test_segments_cover_all_edge_case_records(spark, odd_dir):
    _, ids = run_sql(odd_dir, "SELECT DISTINCT arrival_id FROM arrivals")
    assert_same_rows(
        models.visitor_segment_members(spark, odd_dir).select("arrival_id"), ids
    )
    sizes = collect_rows(
        models.visitor_segments(spark, odd_dir).select("records", "share")
    )
    assert sum(record_count for record_count, _ in sizes) == len(ids)
    assert math.isclose(sum(share for _, share in sizes), 1)


@pytest.mark.parametrize(
    "model",
    [
        models.predict_stay_length,
        models.predict_stay_state,
        models.forecast_port_arrivals,
        models.cluster_station_climates,
        models.visitor_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert collect_rows(model(spark, empty_dir)) == []
