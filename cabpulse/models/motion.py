"""Motion model for linking two reports, and a search for the best links within one spatiotemporal cell.

Scoring every reachable pair is quadratic in fleet density. However, a report's best cost so far bounds the time
and location of any better match, and that bound tightens as density increases. The search prunes candidates
outside the bound and returns exactly the same matches as a brute-force search.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cabpulse.functions.times import SECOND_US

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum travel distance. A vehicle may exceed its reported speed, but does not drive straight for long.
REACH_SLACK_M = 50.0
SPEED_SLACK_M_PER_S = 10.0
STRAIGHT_SECONDS = 120.0

# Position prediction. Speed and heading are extrapolated for a limited time; error grows with time and velocity change.
PREDICTED_SECONDS = 60.0
FIX_ERROR_M = 6.0
DRIFT_M_PER_S = 1.0
TURN_ERROR = 0.35
DEGREES_OF_FREEDOM = 3

# Costs are negative log-likelihoods. A device usually reports at a regular interval and with stable attributes.
USUAL_SECONDS = 5.0
PACE_COST = 5.0
CADENCE_TOLERANCE = 0.2
CADENCE_COST = 4.0
LONE_REPORT_COST = 3.0
WHOLE_SECONDS_COST = 3.0
MISMATCH_COSTS = {"operator": 4.0, "device": 8.0, "app_version": 8.0}

# Costs are ranked at a precision of 1e-6, so a pair within this tolerance of the best may still tie with it.
TIE_COST = 2e-6

# Number of pairs scored per batch.
BLOCK_PAIRS = 20_000

AXES = ("x", "y", "z")

# Bucket edges for the time gaps searched together, as log(gap / USUAL_SECONDS). Buckets are narrow where costs are low.
_SPAN_EDGES = (
    -np.inf,
    -1.6,
    -0.8,
    -0.4,
    -0.15,
    -0.03,
    0.03,
    0.15,
    *np.arange(0.4, 7, 0.4),
    np.inf,
)
_TRAIT_COSTS = (WHOLE_SECONDS_COST, *MISMATCH_COSTS.values())

ReportArrays = dict[str, np.ndarray]


def max_travel_distance_m(speed, seconds):
    """Return how far a vehicle reporting ``speed`` (m/s) can travel in ``seconds``. Accepts scalars, arrays or columns."""
    return (
        REACH_SLACK_M
        + (speed + SPEED_SLACK_M_PER_S)
        * seconds
        / (1 + seconds / STRAIGHT_SECONDS) ** 0.5
    )


def find_best_pairs(
    ends: pa.Table, starts: pa.Table, seconds: int, max_cost: float
) -> pa.Table:
    """Pair each end with its lowest-cost start, and each of those starts with its lowest-cost end, including ties."""
    end = to_report_arrays(ends)
    start = to_report_arrays(starts)
    sources, targets, costs = _find_best_matches(
        end, start, 1, np.full(len(ends), max_cost), seconds
    )

    cost_bounds = np.full(len(starts), np.nan)
    np.fmin.at(cost_bounds, targets, costs)
    reverse_targets, reverse_sources, reverse_costs = _find_best_matches(
        start, end, -1, cost_bounds, seconds
    )

    sources = np.r_[sources, reverse_sources]
    targets = np.r_[targets, reverse_targets]
    costs = np.r_[costs, reverse_costs]
    _, unique_idx = np.unique(sources * len(starts) + targets, return_index=True)
    sources = sources[unique_idx]
    targets = targets[unique_idx]
    elapsed = (start["time_us"][targets] - end["time_us"][sources]) / SECOND_US
    columns = [
        ends["seq"].take(sources),
        starts["seq"].take(targets),
        elapsed,
        costs[unique_idx],
    ]
    return pa.table(columns, names=["source", "target", "elapsed", "cost"])


def to_report_arrays(reports: pa.Table) -> ReportArrays:
    """Convert reports to NumPy arrays whose last axis indexes the reports. Nulls become NaN."""

    def to_float_array(*names: str) -> np.ndarray:
        return np.array([reports[name].to_numpy() for name in names], float)

    time_us = reports["time_us"].to_numpy()
    return {
        "time_us": time_us,
        "speed": to_float_array("speed")[0],
        "cadence": to_float_array("cadence")[0],
        "place": to_float_array(*AXES),
        "velocity": to_float_array(*[f"v{axis}" for axis in AXES]),
        "traits": np.vstack(
            [time_us % SECOND_US == 0, to_float_array(*MISMATCH_COSTS)]
        ),
    }


def link_costs(
    ends: ReportArrays,
    sources: np.ndarray,
    starts: ReportArrays,
    targets: np.ndarray,
    seconds: int,
) -> np.ndarray:
    """Return each pair's cost, which is infinite unless the start follows the end within ``seconds`` and is reachable."""
    elapsed = (starts["time_us"][targets] - ends["time_us"][sources]) / SECOND_US
    displacement = starts["place"].take(targets, -1) - ends["place"].take(sources, -1)
    is_reachable = (
        _squared_norm(displacement)
        <= max_travel_distance_m(ends["speed"][sources], np.abs(elapsed)) ** 2
    )
    feasible = np.flatnonzero((elapsed > 0) & (elapsed <= seconds) & is_reachable)

    end = {name: values.take(sources[feasible], -1) for name, values in ends.items()}
    start = {
        name: values.take(targets[feasible], -1) for name, values in starts.items()
    }
    costs = np.full(len(elapsed), np.inf)
    costs[feasible] = _motion_cost(
        end, start, elapsed[feasible]
    ) + _device_mismatch_cost(end, start, elapsed[feasible])
    return costs


def _motion_cost(
    end: ReportArrays, start: ReportArrays, elapsed: np.ndarray
) -> np.ndarray:
    """Score a start's deviation from the position predicted by both velocities, using a heavy-tailed Student's t-distribution."""
    horizon = np.minimum(elapsed, PREDICTED_SECONDS)
    squared_error = _squared_norm(
        start["place"]
        - end["place"]
        - (end["velocity"] + start["velocity"]) * horizon / 2
    )
    variance = _min_variance(elapsed) + _squared_norm(
        TURN_ERROR * horizon * (start["velocity"] - end["velocity"])
    )
    return np.log(variance) + (DEGREES_OF_FREEDOM / 2 + 1) * np.log1p(
        squared_error / variance / DEGREES_OF_FREEDOM
    )


def _max_deviation_m(motion_cost: np.ndarray, elapsed: float) -> np.ndarray:
    """Bound a match's distance from a report's straight-line path, given this cost and a gap of at least ``elapsed``.

    By Bernoulli's inequality, exp(cost) minus the minimum variance bounds a weighted sum of the squared position
    error and the squared turn term. The distance is at most the sum of the two unsquared terms, which is in turn
    bounded by Cauchy-Schwarz.
    """
    weights = DEGREES_OF_FREEDOM / (DEGREES_OF_FREEDOM / 2 + 1) + (2 * TURN_ERROR) ** -2
    return np.sqrt(
        weights * np.maximum(np.exp(motion_cost) - _min_variance(elapsed), 0)
    )


def _device_mismatch_cost(
    end: ReportArrays, start: ReportArrays, elapsed: np.ndarray
) -> np.ndarray:
    """Score how unlikely it is that two reports come from the same device.

    An isolated report is often a bad GPS fix, so linking one across a long gap incurs a penalty.
    """
    cadence_change = np.abs(np.log(start["cadence"] / end["cadence"]))
    is_isolated = np.isnan(cadence_change) & (elapsed > PREDICTED_SECONDS)
    penalties = (
        CADENCE_COST * (cadence_change > CADENCE_TOLERANCE)
        + LONE_REPORT_COST * is_isolated
    )
    return _interval_cost(elapsed) + (
        penalties + _attribute_mismatch_cost(end["traits"], start["traits"])
    )


def _attribute_mismatch_cost(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        cost * differs
        for cost, differs in zip(_TRAIT_COSTS, (left < right) | (left > right))
    )


def _interval_cost(elapsed: np.ndarray | float) -> np.ndarray:
    return PACE_COST * np.abs(
        np.log(np.minimum(elapsed, PREDICTED_SECONDS) / USUAL_SECONDS)
    )


def _min_variance(elapsed: np.ndarray | float) -> np.ndarray | float:
    return FIX_ERROR_M**2 + (DRIFT_M_PER_S * elapsed) ** 2


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=0)


def _find_best_matches(
    queries: ReportArrays,
    candidates: ReportArrays,
    direction: int,
    cost_bounds: np.ndarray,
    seconds: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, the indices of their best later (``direction`` 1) or earlier (-1) matches, and the costs.

    ``cost_bounds`` is tightened in place as better matches are found.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, candidate_idx, min_cost in _iter_candidate_pairs(
        queries, candidates, direction, cost_bounds, seconds
    ):
        mismatch_cost = _attribute_mismatch_cost(
            queries["traits"].take(query_idx, -1),
            candidates["traits"].take(candidate_idx, -1),
        )
        within_bound = min_cost + mismatch_cost <= cost_bounds[query_idx] + TIE_COST
        query_idx = query_idx[within_bound]
        candidate_idx = candidate_idx[within_bound]
        earlier, later = [(queries, query_idx), (candidates, candidate_idx)][
            ::direction
        ]
        costs = link_costs(*earlier, *later, seconds)
        np.minimum.at(cost_bounds, query_idx, costs)
        is_best = costs <= cost_bounds[query_idx] + TIE_COST
        matches.append((query_idx[is_best], candidate_idx[is_best], costs[is_best]))
    query_idx, candidate_idx, costs = map(np.concatenate, zip(*matches))
    is_best = costs <= cost_bounds[query_idx] + TIE_COST
    return query_idx[is_best], candidate_idx[is_best], costs[is_best]


def _iter_candidate_pairs(
    queries: ReportArrays,
    candidates: ReportArrays,
    direction: int,
    cost_bounds: np.ndarray,
    seconds: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield batches of pairs that may be within the current ``cost_bounds``, each with a lower bound on its costs."""
    shape = len(cost_bounds), len(candidates["time_us"])
    if shape[0] * shape[1] <= BLOCK_PAIRS:
        yield *(index.ravel() for index in np.indices(shape)), 0.0
        return

    # Projecting onto the tangent plane never increases a distance, so no valid match is pruned.
    projection = np.linalg.svd(candidates["place"][:, :1].T)[2][1:]
    time_order = np.argsort(direction * candidates["time_us"])
    times = direction * candidates["time_us"][time_order]
    points = projection @ candidates["place"][:, time_order]
    positions = projection @ queries["place"]
    velocities = direction * projection @ queries["velocity"]

    edges = np.unique(np.minimum(USUAL_SECONDS * np.exp(_SPAN_EDGES), seconds).round(3))
    gap_buckets = sorted(
        (_interval_cost(np.clip(USUAL_SECONDS, *bucket)), *bucket)
        for bucket in pairwise(edges)
    )
    for min_interval_cost, min_gap, max_gap in gap_buckets:
        min_motion_cost = np.log(_min_variance(min_gap))
        is_isolated = np.isnan(queries["cadence"]) & (min_gap >= PREDICTED_SECONDS)
        cost_budget = (
            cost_bounds + TIE_COST - min_interval_cost - LONE_REPORT_COST * is_isolated
        )
        query_idx = np.flatnonzero(cost_budget >= min_motion_cost)
        if not len(query_idx):
            continue

        query_time, speed, position = (
            direction * queries["time_us"][query_idx],
            queries["speed"][query_idx],
            positions[:, query_idx],
        )
        index_ranges = np.searchsorted(
            times,
            [query_time + round(edge * SECOND_US) for edge in (min_gap, max_gap)],
            "right",
        )
        min_horizon, max_horizon = np.minimum([min_gap, max_gap], PREDICTED_SECONDS)
        expected = position + velocities[:, query_idx] * (min_horizon + max_horizon) / 2
        radius = (
            _max_deviation_m(cost_budget[query_idx], min_gap)
            + speed * (max_horizon - min_horizon) / 2
        )
        max_distance = max_travel_distance_m(
            speed if direction > 0 else candidates["speed"].max(), max_gap
        )
        low = np.maximum(expected - radius, position - max_distance)
        high = np.minimum(expected + radius, position + max_distance)
        for box_idx, point_idx in _points_in_boxes(points, low, high, index_ranges):
            yield query_idx[box_idx], time_order[
                point_idx
            ], min_interval_cost + min_motion_cost


def _points_in_boxes(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, index_ranges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches that pair each bounding box with the points in its index range that lie in grid cells it overlaps."""
    cell_size = max(FIX_ERROR_M, np.sqrt(np.mean((high - low) ** 2)) / 2)
    origin = points.min(axis=1, keepdims=True)
    cells, low, high = (
        np.floor((coords - origin) / cell_size).astype(int)
        for coords in (points, low, high)
    )
    grid_shape = cells.max(axis=1, keepdims=True) + 1
    num_points = points.shape[1]
    low, high = np.maximum(low, 0), np.minimum(high + 1, grid_shape)
    keys = np.sort(
        (cells[0] * grid_shape[1] + cells[1]) * num_points + np.arange(num_points)
    )

    box_idx, columns = _expand_ranges(
        low[0], np.where(index_ranges[0] < index_ranges[1], high[0], 0)
    )
    column_idx, rows = _expand_ranges(low[1, box_idx], high[1, box_idx])
    box_idx = box_idx[column_idx]
    first, stop = np.searchsorted(
        keys,
        (columns[column_idx] * grid_shape[1] + rows) * num_points
        + index_ranges.take(box_idx, -1),
    )
    batch_splits = np.flatnonzero(np.diff(np.cumsum(stop - first) // BLOCK_PAIRS)) + 1
    for begin, end in pairwise([0, *batch_splits, len(box_idx)]):
        range_idx, key_idx = _expand_ranges(first[begin:end], stop[begin:end])
        yield box_idx[begin + range_idx], keys[key_idx] % num_points


def _expand_ranges(
    first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges, returning the range index and value of each element."""
    sizes = np.maximum(stop - first, 0)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - np.cumsum(sizes) + sizes)[range_idx],
    )
