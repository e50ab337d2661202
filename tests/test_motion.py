"""Tests that the link search matches brute force while scoring far fewer pairs. The fleets are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cabpulse.models import motion, tracks
from tests.support import SMALL_CHUNK_CONF, collect_sorted_rows, settings


def fleet(num_cars, width_m, seconds, top_speed=30.0):
    """Generate six noisy reports per car.

    About half of the cars are stationary, and some reports have a null device attribute or cadence.
    """
    rng = np.random.default_rng(num_cars)
    car_index, step = np.divmod(np.arange(6 * num_cars), 6)
    cadence = rng.choice([1.0, 5.0, 5.0, 5.0, 10.0, 30.0], num_cars)[car_index]
    start_time = rng.uniform(-seconds / 2, seconds / 2, num_cars)
    start_time[::3] = start_time[::3].round()
    speed = (rng.uniform(0, top_speed, num_cars) * rng.integers(0, 2, num_cars))[
        car_index
    ]
    heading = rng.uniform(0, 2 * np.pi, num_cars)[car_index] + rng.normal(
        0, 0.1, len(car_index)
    )
    velocity = speed * np.array([0 * heading, np.sin(heading), np.cos(heading)])
    origin = np.vstack(
        [
            np.full(num_cars, 6_371_000.0),
            rng.uniform(-width_m / 2, width_m / 2, (2, num_cars)),
        ]
    )
    position = (
        origin[:, car_index]
        + velocity * step * cadence
        + rng.normal(0, 3, velocity.shape)
    )

    def with_nulls(values):
        return pa.array(values, mask=rng.random(len(car_index)) < 0.1)

    columns = {
        "seq": np.arange(len(car_index)),
        "time_us": ((start_time[car_index] + step * cadence) * 1e6).round().astype(int),
    }
    columns |= {"speed": speed, "cadence": with_nulls(cadence)}
    columns |= dict(zip(["x", "y", "z", "vx", "vy", "vz"], [*position, *velocity]))
    return pa.table(
        columns
        | {
            name: with_nulls(rng.integers(0, 2, num_cars)[car_index])
            for name in motion.MISMATCH_COSTS
        }
    )


def match_by_brute_force(reports, seconds, max_cost):
    """Score all pairs and return the forward and backward best matches.

    Forward matches are the lowest-cost pairs for each track end. Backward matches are the lowest-cost
    pairs for each track start that appears in a forward match.
    """
    arrays = motion.to_report_arrays(reports)
    shape = (len(reports), len(reports))
    sources, targets = np.indices(shape).reshape(2, -1)
    costs = motion.link_costs(arrays, sources, arrays, targets, seconds).reshape(shape)
    forward = (costs <= costs.min(axis=1, keepdims=True) + motion.TIE_COST) & (
        costs < max_cost
    )
    backward = (costs <= costs.min(axis=0) + motion.TIE_COST) & forward.any(axis=0)
    return [
        set(map(tuple, reports["seq"].to_numpy()[np.argwhere(mask)]))
        for mask in (forward, backward)
    ]


def create_track_endpoints_df(spark, reports):
    constant_columns = {
        "taxi": lit("shared"),
        "is_start": lit(True),
        "is_end": lit(True),
    }
    return spark.createDataFrame(reports).withColumns(constant_columns)


@pytest.mark.parametrize(("seconds", "max_cost"), tracks.LINK_STEPS)
@pytest.mark.parametrize("width_m", [30, 1_000, 20_000])
@pytest.mark.parametrize("stride", [1, 7])
def test_find_best_pairs_matches_brute_force(seconds, max_cost, width_m, stride):
    reports = fleet(100 * stride, width_m, 3 * seconds)[::stride]
    forward, backward = match_by_brute_force(reports, seconds, max_cost)
    best_pairs = motion.find_best_pairs(reports, reports, seconds, max_cost).select(
        ["source", "target"]
    )
    assert forward and collect_sorted_rows(best_pairs) == sorted(forward | backward)


def test_find_best_pairs_handles_empty_ends_or_starts():
    reports = fleet(3, 30, 10)
    assert len(motion.find_best_pairs(reports, reports[:0], 35, 24.0)) == 0
    assert len(motion.find_best_pairs(reports[:0], reports, 35, 24.0)) == 0


def test_fraction_of_pairs_scored_is_small_and_decreases_with_fleet_density():
    def measure_scored_fraction(num_cars):
        reports = fleet(num_cars, 500, 60)
        with patch.object(
            motion, "link_costs", wraps=motion.link_costs
        ) as link_costs_spy:
            motion.find_best_pairs(reports, reports, 35, 24.0)
        return (
            sum(len(call.args[1]) for call in link_costs_spy.call_args_list)
            / len(reports) ** 2
        )

    assert 2 * measure_scored_fraction(5_000) < measure_scored_fraction(500) < 0.02


def test_candidates_per_report_are_bounded_at_crowded_taxi_stand(spark):
    reports = fleet(500, 30, 10, top_speed=0.0)
    assert (
        len(reports) / 2
        < tracks._find_candidate_links(
            create_track_endpoints_df(spark, reports), 35, 24.0, 4.0
        ).count()
        < 10 * len(reports)
    )


@pytest.mark.parametrize(("seconds", "max_cost"), tracks.LINK_STEPS[::2])
def test_links_match_brute_force_across_grid_cells_time_buckets_and_salts(
    spark, seconds, max_cost
):
    reports = fleet(300, 2_000, 10 * seconds)[::2]
    forward, backward = match_by_brute_force(reports, seconds, max_cost)
    with settings(spark, SMALL_CHUNK_CONF | {"spark.sql.shuffle.partitions": "64"}):
        links_df = tracks._select_mutual_best_links(
            tracks._find_candidate_links(
                create_track_endpoints_df(spark, reports), seconds, max_cost, 1.0
            )
        )
        assert collect_sorted_rows(links_df.select("source", "target")) == sorted(
            forward & backward
        )
