"""Tests that estimates stay within their error bounds and models perform well on held-out data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, timestamp_seconds, when

from cabpulse import schemas
from cabpulse.catalog import discover_queries
from cabpulse.models import (
    devices,
    duckdb_sql,
    forecast,
    ping_models,
    queries,
    sketches,
    tracks,
)
from cabpulse.models.classifier import Classifier
from cabpulse.slots import utc
from cabpulse.sources.tables import read_table
from tests.support import (
    SMALL_CHUNK_CONF,
    assert_same_rows,
    frame,
    create_pings_df,
    collect_sorted_rows,
    run_duckdb,
    settings,
)

LAST_TRAINING_SLOT_UTC = utc(queries.LAST_TRAINING_SLOT)
FORECAST_CUTOFF_UTC = utc(queries.FORECAST_CUTOFF)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def pings(spark, sample):
    return read_table(spark, sample, "pings")


def compute_roc_auc(labels, scores):
    labels = labels.astype(bool)
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


@pytest.mark.parametrize("name", discover_queries(queries))
def test_models_handle_adversarial_and_empty_tables(
    spark, hostile_data, empty_data, small_pieces, name
):
    assert collect_sorted_rows(getattr(queries, name)(spark, hostile_data))
    assert not collect_sorted_rows(getattr(queries, name)(spark, empty_data))


def test_approx_taxi_count_is_exact_at_low_cardinality(spark, hostile_data):
    exact_counts = run_duckdb(duckdb_sql.EXACT_ACTIVE_TAXIS, hostile_data)
    assert_same_rows(queries.approx_active_taxis(spark, hostile_data), exact_counts)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    # Three days with 100,000 taxis each, and 150,000 distinct taxis overall.
    facts_df = spark.range(300_000).select(
        (col("id") % 150_000).cast("string").alias("taxi_id"),
        timestamp_seconds(floor(col("id") / 100_000) * 86_400).alias("minute_start"),
        lit("north").alias("operator"),
    )
    daily_sketches_df = sketches.taxi_sketches(facts_df)
    assert daily_sketches_df.where(length("sketch") > 17_000).isEmpty()
    estimates = [
        estimate
        for _, _, estimate in collect_sorted_rows(
            sketches.active_taxis(daily_sketches_df)
        )
    ]
    assert estimates == pytest.approx([150_000, 100_000, 100_000, 100_000], rel=0.03)


def test_gap_quantiles_are_observed_values_within_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    gaps_by_operator = dict(
        list(
            run_duckdb(duckdb_sql.OPERATOR_GAPS, data_dir)
            .to_pandas()
            .groupby("operator")["gap"]
        )
    )
    for operator, count, *estimates in collect_sorted_rows(
        queries.approx_gap_quantiles(spark, data_dir)
    ):
        values = gaps_by_operator.pop(operator)
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1
    assert not gaps_by_operator


def test_dropout_risk_meets_auc_threshold_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.dropout_risk_model(spark, data_dir)
    assert_same_rows(
        scored_df.drop("risk"), run_duckdb(duckdb_sql.DROPOUT_LABELS, data_dir)
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf["risk"].between(0, 1).all()
    assert compute_roc_auc(scored_pdf["dropout"], scored_pdf["risk"]) > 0.7


def test_dropout_risk_has_no_lookahead_leakage(pings):
    cutoff = LAST_TRAINING_SLOT_UTC + timedelta(minutes=45)
    is_future = col("timestamp_utc").between(cutoff, cutoff + timedelta(minutes=5)) & (
        col("slot") > LAST_TRAINING_SLOT_UTC
    )
    before_cutoff_df = pings.where(col("timestamp_utc") < cutoff).select("seq")
    full_risks, filtered_risks = (
        dict(
            collect_sorted_rows(
                ping_models.dropout_risk(df, LAST_TRAINING_SLOT_UTC)
                .join(before_cutoff_df, "seq")
                .select("seq", "risk")
            )
        )
        for df in (pings, pings.where(~is_future))
    )
    assert len(filtered_risks) > 1000
    assert filtered_risks == pytest.approx(
        {seq: full_risks[seq] for seq in filtered_risks}, abs=1e-9
    )


def test_occupancy_model_meets_auc_threshold_without_label_leakage(pings, sample):
    scored_df = ping_models.occupancy_probability(pings, LAST_TRAINING_SLOT_UTC)
    assert_same_rows(
        scored_df.drop("probability"), run_duckdb(duckdb_sql.OCCUPANCY_LABELS, sample)
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf["probability"].between(0, 1).all()
    assert (
        compute_roc_auc(
            scored_pdf.dropna()["occupied"], scored_pdf.dropna()["probability"]
        )
        > 0.9
    )

    relabeled_df = pings.withColumn(
        "status",
        when(col("slot") > LAST_TRAINING_SLOT_UTC, "occupied").otherwise(col("status")),
    )
    assert_same_rows(
        ping_models.occupancy_probability(relabeled_df, LAST_TRAINING_SLOT_UTC).drop(
            "occupied"
        ),
        scored_df.drop("occupied"),
    )


@pytest.mark.parametrize(
    "model", [ping_models.dropout_risk, ping_models.occupancy_probability]
)
def test_training_loss_converges(pings, model):
    with patch.object(
        Classifier, "score", autospec=True, side_effect=Classifier.score
    ) as score_spy:
        model(pings, LAST_TRAINING_SLOT_UTC)
    initial_loss, *_, previous_loss, final_loss = score_spy.call_args.args[0].losses
    assert (
        final_loss < initial_loss and previous_loss - final_loss < 1e-6 * initial_loss
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    hourly_rows = collect_sorted_rows(run_duckdb(duckdb_sql.HOURLY_VOLUMES, sample))
    volumes = Counter(
        {(operator, hour): volume for operator, hour, volume in hourly_rows}
    )
    facts_df = read_table(spark, sample, "table_taxi")
    forecast_df = forecast.forecast_volume(facts_df, FORECAST_CUTOFF_UTC)

    operators = {operator for operator, hour in volumes if hour < FORECAST_CUTOFF_UTC}
    grid = [
        (operator, FORECAST_CUTOFF_UTC + timedelta(hours=step))
        for operator in operators
        for step in range(24)
    ]
    assert_same_rows(
        forecast_df.drop("forecast"), [(*key, volumes[key]) for key in grid]
    )
    squared_error = sum(
        (actual - predicted) ** 2
        for _, _, actual, predicted in collect_sorted_rows(forecast_df)
    )
    naive_squared_error = sum(
        (volumes[operator, hour] - volumes[operator, hour - timedelta(days=1)]) ** 2
        for operator, hour in grid
    )
    assert squared_error < 0.7 * naive_squared_error

    history_only_forecast_df = forecast.forecast_volume(
        facts_df.where(col("minute_start") < FORECAST_CUTOFF_UTC), FORECAST_CUTOFF_UTC
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual"), forecast_df.drop("actual")
    )


def test_forecast_distinguishes_weekends_from_weekdays(spark):
    saturday = utc("2024-03-02")
    days = [saturday - timedelta(days=days_ago) for days_ago in range(1, 15)]
    facts_df = frame(
        spark,
        schemas.FACTS_SCHEMA,
        [("A", day, "free", "north", 10 if day.weekday() >= 5 else 50) for day in days],
    )
    predicted = [
        row[-1]
        for row in collect_sorted_rows(forecast.forecast_volume(facts_df, saturday))
    ]
    assert predicted == pytest.approx([10] + [0] * 23)


def test_forecast_gives_older_history_lower_nonzero_weight(spark):
    def predict(*days_ago):
        rows = [
            ("A", FORECAST_CUTOFF_UTC - timedelta(days=days), "free", "north", 100)
            for days in (700, *days_ago)
        ]
        return collect_sorted_rows(
            forecast.forecast_volume(
                frame(spark, schemas.FACTS_SCHEMA, rows), FORECAST_CUTOFF_UTC
            )
        )[0][-1]

    assert 0 < predict() < predict(70) < predict(35) < predict(7)


@pytest.mark.parametrize("distinct", [1, 2, 3, 4, 5, 200])
def test_few_or_near_identical_profiles_use_as_many_clusters_as_possible(
    spark, distinct
):
    rows = [(f"taxi{i}", 1e-6 * (i % distinct), 0.0, 0.0) for i in range(400)]
    profiles_df = frame(
        spark,
        "taxi string, slow_share double, late_share double, resend_share double",
        rows,
    )
    assignments = collect_sorted_rows(
        devices.cluster_profiles(profiles_df).select("slow_share", "cluster_id")
    )
    cluster_ids = [cluster_id for _, cluster_id in assignments]
    assert len(cluster_ids) == 400 and cluster_ids == sorted(cluster_ids)
    assert set(cluster_ids) == set(range(min(distinct, 4)))


def test_reporting_profiles_match_duckdb(spark, hostile_data, small_pieces):
    profiles_df = devices.build_reporting_profiles(
        read_table(spark, hostile_data, "pings")
    )
    assert_same_rows(
        profiles_df, run_duckdb(duckdb_sql.REPORTING_PROFILES, hostile_data)
    )


def test_clusters_are_compact_and_taxis_are_assigned_to_nearest_centroid(spark, sample):
    clusters_pdf = (
        queries.reporting_profile_clusters(spark, sample).toArrow().to_pandas()
    )
    points = clusters_pdf[list(devices.PROFILE_FEATURES)]
    centroids = points.groupby(clusters_pdf["cluster_id"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (points.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances.argmin(axis=1) == clusters_pdf["cluster_id"]
    ).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_injected_faults_rank_first_with_expected_symptom(spark):
    def make_device_pings(
        name, interval=5, clock_offset=0, copies=1, lat=lambda step: 45.0
    ):
        device_pings = [
            (
                interval * step + 1,
                name,
                interval * step + clock_offset,
                "free",
                "op",
                lat(step),
                0.0,
            )
            for step in range(60)
        ]
        return device_pings * copies

    rows = [row for i in range(60) for row in make_device_pings(f"healthy{i}")]
    rows += (
        make_device_pings("dropout", interval=90)
        + make_device_pings("wrong_clock", clock_offset=3600)
        + make_device_pings("resend", copies=2)
    )
    rows += make_device_pings("unlocated", lat=lambda step: 0.0) + make_device_pings(
        "jump", lat=lambda step: 45.0 + step % 2
    )
    rows += make_device_pings("one bad ping", clock_offset=3600)[:1]
    ranked = collect_sorted_rows(
        devices.compute_fault_scores(create_pings_df(spark, rows)).select(
            "place", "taxi", "main_symptom", "score"
        )
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 67))
    assert all(taxi == symptom for _, taxi, symptom, _ in ranked[:5])
    assert ranked[5][1] == "one bad ping"
    assert {(symptom, score) for _, _, symptom, score in ranked[6:]} == {(None, 0.0)}


def track_merged_fleet(pings_df):
    """Assign one shared ID to all regular taxis and split their pings into tracks.

    Returns the tracked pings with their ground-truth taxi, and the purity and completeness of the tracks.
    """
    labeled_df = pings_df.where(col("taxi") != "0000000")
    tracks_df = tracks.split_tracks(
        labeled_df.withColumn("taxi", lit("shared"))
    ).dropna(subset=["track_id"])
    matched_pdf = (
        tracks_df.join(
            labeled_df.select("seq", "lat", col("taxi").alias("truth")), "seq"
        )
        .toArrow()
        .to_pandas()
    )
    shares = matched_pdf.groupby(["track_id", "truth"]).size() / len(matched_pdf)
    return (
        matched_pdf,
        shares.groupby("track_id").max().sum(),
        shares.groupby("truth").max().sum(),
    )


def test_split_tracks_mostly_separates_dense_fleet_sharing_one_id(spark, data_root):
    _, purity, completeness = track_merged_fleet(
        read_table(spark, str(data_root / "sf0.1"), "pings")
    )
    assert purity > 0.85 and completeness > 0.76


def test_split_tracks_separates_taxis_sharing_one_id(pings):
    matched_pdf, purity, completeness = track_merged_fleet(pings)
    assert purity > 0.93 and completeness > 0.72

    unlocated_pdf = matched_pdf[matched_pdf["lat"].isna()]
    majority_taxi_by_track = matched_pdf.groupby("track_id")["truth"].agg(
        lambda taxis: taxis.mode()[0]
    )
    assert (
        len(unlocated_pdf)
        > pings.where("taxi <> '0000000' AND lat IS NULL").count() / 2
    )
    assert (
        unlocated_pdf["track_id"].map(majority_taxi_by_track) == unlocated_pdf["truth"]
    ).mean() > 0.8


@pytest.fixture
def two_cars(spark):
    """Pings from two identical devices that share an ID and timestamps and cross many grid cells and time buckets."""
    rng = random.Random(6)
    rows = [(3301, "alone", second, "free", "op") for second in (3300, 3300, 3307)]
    for step in range(120):
        for heading, direction in ((0.0, 1), (180.0, -1)):
            lat = 45 + direction * (step - 60) * 0.00045 + rng.gauss(0, 0.00002)
            second, lon = 3300 + 5 * step, 7.1 + direction / 1000
            rows.append(
                (second + 1, "both", second, "free", "op", lat, lon, 36.0, heading)
            )
    return create_pings_df(spark, [*rows, rows[-1], (3400, "both", 3399, "free", "op")])


def test_tracks_span_grid_cell_boundaries(two_cars):
    result_df = (
        tracks.split_tracks(two_cars)
        .groupBy("track_id", "is_shared")
        .agg(F.count("*"), F.max("gap_us"))
    )
    assert collect_sorted_rows(result_df) == [
        (None, True, 1, None),
        ("alone", False, 2, 7_000_000),
        ("both#4", True, 120, 5_000_000),
        ("both#5", True, 120, 5_000_000),
    ]


def test_tracks_at_crowded_taxi_stand_are_independent_of_partitioning(spark, two_cars):
    rng = random.Random(7)
    stationary_rows = [
        (
            3400,
            "both",
            3300 + 5 * step + car / 64,
            "free",
            "op",
            45.3 + rng.gauss(0, 0.00003),
            7.0,
            0.0,
            0.0,
        )
        for car in range(60)
        for step in range(10)
    ]
    pings_df = two_cars.union(
        create_pings_df(spark, stationary_rows).withColumn("seq", col("seq") + 1_000)
    )
    expected = collect_sorted_rows(tracks.split_tracks(pings_df))
    with settings(spark, SMALL_CHUNK_CONF):
        assert (
            collect_sorted_rows(
                tracks.split_tracks(pings_df.repartition(3), cube_reaches=1.0)
            )
            == expected
        )
    assert sum(
        seq > 1_000 and track_id is not None for seq, _, _, _, track_id, _ in expected
    ) == len(stationary_rows)
