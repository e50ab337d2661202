"""Separate the devices that report under the same taxi id into tracks.

An id is considered shared if its position jumps frequently. Its reports are then linked into tracks, across
short time gaps first and longer ones afterwards. Each step pairs unlinked track ends with reachable unlinked
track starts, partitioned by time bucket and 3D grid cell (cube), and scores the pairs with a motion model.
Mutual best matches are linked. Only the model determines the result; the grid just partitions the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    cos,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    radians,
    rint,
    sequence,
    sin,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cabpulse.functions.geo import (
    cube_indexes,
    nearby_cube_indexes,
    hours_since_fix,
    is_position_jump,
    has_valid_location,
    to_cartesian,
)
from cabpulse.functions.times import (
    HOUR_US,
    SECOND_US,
    time_bucket_index,
    floor_divide,
    micros_between,
)
from cabpulse.models.motion import (
    AXES,
    MISMATCH_COSTS,
    find_best_pairs,
    max_travel_distance_m,
)
from cabpulse.operators.components import connected_components
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    DEVICE_ORDER,
    REPORT_KEY,
    filter_usable_pings,
)
from cabpulse.operators.ranking import first_per_group
from cabpulse.operators.skew import find_hot_keys, salted_join
from cabpulse.operators.timeline import Timeline, next_row, previous_row
from cabpulse.session import checkpoint, materialize_lookup

# An id is shared if, in any one hour, its position jumps reach both this count and this fraction of its pings.
MIN_JUMPS = 10
MIN_JUMP_SHARE = 0.2

# (maximum time gap in seconds, maximum link cost) for each linking step.
LINK_STEPS = ((35, 24.0), (35, 26.0), (150, 28.0), (900, 30.0), (3_600, 31.0))

# A time bucket spans as many of a step's maximum gaps as fit into BUCKET_SECONDS, and at least one. A cube's side is
# CUBE_SIZE_FACTOR times the maximum travel distance from rest in one bucket, so few reports are replicated across cells.
BUCKET_SECONDS = 300
CUBE_SIZE_FACTOR = 4.0
STARTS_PER_TASK = 10_000

_CELL_KEY = ["taxi", "bucket", *[f"cube_{axis}" for axis in AXES]]


def split_tracks(pings: DataFrame, cube_reaches: float = CUBE_SIZE_FACTOR) -> DataFrame:
    """Assign each report a ``track_id`` and the ``gap_us`` since the previous report of that track.

    An unshared id has a single track, identified by the taxi id. A shared id has one track per device, identified
    by the taxi id, ``#`` and the ``seq`` of one of its reports. Two devices may report at the same instant, so
    shared ids are deduplicated on position as well as time. Reports that cannot be assigned to a track get null.
    """
    usable = filter_usable_pings(pings)
    hot_taxis = find_hot_keys(usable, ["taxi"])
    shared_ids = materialize_lookup(find_shared_ids(pings))
    columns = ["seq", "taxi", "timestamp_utc", "received_at"]

    attribute_hashes = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name)
        for name in MISMATCH_COSTS
    ]
    shared_pings = salted_join(
        usable.select(*columns, "lat", "lon", "speed", "azimuth", *attribute_hashes),
        shared_ids,
        hot_taxis,
    )
    reports = checkpoint(
        first_per_group(shared_pings, [*REPORT_KEY, "lat", "lon"], ARRIVAL_ORDER)
    )
    assigned = _assign_unlocated_reports(
        reports.join(
            _build_chains(reports.where(has_valid_location()), cube_reaches),
            "seq",
            "left",
        )
    )
    track_id = concat("taxi", lit("#"), "first_seq")
    shared_tracks = checkpoint(
        assigned.select(
            *columns, lit(True).alias("is_shared"), track_id.alias("track_id")
        )
    )
    unshared_pings = salted_join(
        usable.select(columns), shared_ids, hot_taxis, "left_anti"
    )
    tracked = shared_tracks.unionByName(
        unshared_pings.withColumns({"is_shared": lit(False), "track_id": col("taxi")})
    )

    track_key = ["taxi", "track_id"]
    ordered = (
        Timeline.of(tracked, track_key, DEVICE_ORDER)
        .transform(
            lambda df: first_per_group(df, ["timestamp_utc", *track_key], ARRIVAL_ORDER)
        )
        .annotate(previous=previous_row("timestamp_utc"))
        .rows()
    )
    gap = when(
        col("track_id").isNotNull(),
        micros_between("previous.timestamp_utc", "timestamp_utc"),
    )
    return ordered.select(
        "seq", "taxi", "timestamp_utc", "is_shared", "track_id", gap.alias("gap_us")
    )


def find_shared_ids(pings: DataFrame) -> DataFrame:
    """Return the taxi ids that are used by multiple devices."""
    fixes = (
        filter_usable_pings(pings)
        .where(has_valid_location())
        .select("taxi", "timestamp_utc", "seq", "lat", "lon")
    )
    timeline = Timeline.of(fixes, ["taxi"], ["timestamp_utc", "seq"])
    with_previous = timeline.annotate(
        previous=previous_row("timestamp_utc", "lat", "lon")
    ).rows()

    # A report with the same timestamp is a duplicate only if it also comes from the same location.
    moves = with_previous.where(
        (hours_since_fix("previous") > 0) | is_position_jump("previous")
    )
    hourly_counts = moves.groupBy(
        "taxi", time_bucket_index("timestamp_utc", HOUR_US)
    ).agg(
        count("*").alias("pings"), count_if(is_position_jump("previous")).alias("jumps")
    )
    has_frequent_jumps = (col("jumps") >= MIN_JUMPS) & (
        col("jumps") >= MIN_JUMP_SHARE * col("pings")
    )
    return hourly_counts.where(has_frequent_jumps).select("taxi").distinct()


def _build_chains(reports: DataFrame, cube_reaches: float) -> DataFrame:
    """Link the located reports and return each ``seq`` with the ``first_seq`` of its chain."""
    endpoints = _init_track_endpoints(reports)
    edges = reports.select(col("seq").alias("source"), col("seq").alias("target"))
    for max_gap_seconds, max_cost in LINK_STEPS:
        endpoints = checkpoint(endpoints)
        links = checkpoint(
            _select_mutual_best_links(
                _find_candidate_links(
                    endpoints, max_gap_seconds, max_cost, cube_reaches
                )
            )
        )
        edges = edges.union(links.select("source", "target"))
        endpoints = _update_track_endpoints(endpoints, links)

    components = connected_components(edges)
    chain_ids = components.groupBy("component").agg(F.min("node").alias("first_seq"))
    return salted_join(components, chain_ids, ["component"]).select(
        col("node").alias("seq"), "first_seq"
    )


def _assign_unlocated_reports(reports: DataFrame) -> DataFrame:
    """Assign an unlocated report to a chain if the previous and next reports with the same attributes are both in it.

    This is a heuristic, and it gets less accurate as more devices with identical attributes share the id.
    """
    timeline = Timeline.of(
        checkpoint(reports), ["taxi", *MISMATCH_COSTS], ["timestamp_utc", "seq"]
    )
    with_neighbours = timeline.annotate(
        previous=previous_row("first_seq"), following=next_row("first_seq")
    ).rows()
    previous_chain = col("previous.first_seq")
    next_chain = col("following.first_seq")
    return with_neighbours.withColumn(
        "first_seq",
        coalesce("first_seq", when(previous_chain == next_chain, previous_chain)),
    )


def _init_track_endpoints(reports: DataFrame) -> DataFrame:
    """Initialize each report as the start and end of its own track, with position in m and velocity in m/s."""
    lat = radians("lat")
    lon = radians("lon")
    heading = radians("azimuth")
    north = (-sin(lat) * cos(lon), -sin(lat) * sin(lon), cos(lat))
    east = (-sin(lon), cos(lon), lit(0.0))
    speed = when(col("speed").between(0, 360), col("speed") / 3.6).otherwise(0.0)
    velocity = [
        speed * (cos(heading) * north_i + sin(heading) * east_i)
        for north_i, east_i in zip(north, east)
    ]
    return reports.select(
        "taxi",
        "seq",
        unix_micros("timestamp_utc").alias("time_us"),
        speed.alias("speed"),
        *[(1000 * km).alias(axis) for axis, km in zip(AXES, to_cartesian())],
        *[
            coalesce(nanvl(component, lit(0.0)), lit(0.0)).alias(f"v{axis}")
            for axis, component in zip(AXES, velocity)
        ],
        *MISMATCH_COSTS,
        lit(None).cast("double").alias("cadence"),
        lit(True).alias("is_start"),
        lit(True).alias("is_end"),
    )


def _find_candidate_links(
    endpoints: DataFrame, max_gap_seconds: int, max_cost: float, cube_reaches: float
) -> DataFrame:
    """Return a few pairs per report with their ``cost``, including each end's best start and that start's best end.

    A tick is a time interval of ``max_gap_seconds``. A skewed cell is split into slices of whole ticks, and if
    that is not enough, its starts are also salted.
    """
    ticks_per_bucket = max(1, BUCKET_SECONDS // max_gap_seconds)
    tick = floor_divide(col("time_us"), max_gap_seconds * SECOND_US)
    position_km = [col(axis) / 1000 for axis in AXES]
    side_km = (
        cube_reaches
        * max_travel_distance_m(0.0, ticks_per_bucket * max_gap_seconds)
        / 1000
    )

    starts = endpoints.where("is_start").withColumns(
        dict(zip(_CELL_KEY[2:], cube_indexes(position_km, side_km)))
    )
    ends = endpoints.where("is_end")
    for name, cubes in zip(
        _CELL_KEY[2:],
        nearby_cube_indexes(
            position_km,
            max_travel_distance_m(col("speed"), max_gap_seconds) / 1000,
            side_km,
        ),
    ):
        ends = ends.withColumn(name, explode(cubes))
    hot_cells = find_hot_keys(
        starts.withColumn("bucket", floor_divide(tick, ticks_per_bucket)),
        _CELL_KEY,
        STARTS_PER_TASK,
    )
    num_slices = least("spread", lit(ticks_per_bucket))
    num_salts = ceil(col("spread") / ticks_per_bucket)

    def slice_index(bound: Column) -> Column:
        tick_offset = least(
            greatest(bound - col("bucket") * ticks_per_bucket, lit(0)),
            lit(ticks_per_bucket - 1),
        )
        return floor(tick_offset * num_slices / ticks_per_bucket)

    def group_by_cell(
        reports: DataFrame, tick_bounds: tuple[Column, Column], salt: Column
    ) -> GroupedData:
        keyed = (
            reports.withColumn(
                "bucket",
                explode(
                    sequence(
                        *[
                            floor_divide(bound, ticks_per_bucket)
                            for bound in tick_bounds
                        ]
                    )
                ),
            )
            .withColumn("spread", hot_cells.spread)
            .withColumn("slice", explode(sequence(*map(slice_index, tick_bounds))))
            .withColumn("salt", salt)
            .drop("spread", "is_start", "is_end")
        )
        # Re-alias the columns to avoid ambiguous references: both sides of the cogroup share the same lineage.
        return keyed.toDF(*keyed.columns).groupBy(*_CELL_KEY, "slice", "salt")

    # Replicate each start to the adjacent ticks so that an end at a boundary finds its successor and stops searching early.
    start_groups = group_by_cell(
        starts, (tick - 1, tick + 1), pmod(xxhash64("seq"), num_salts)
    )
    end_groups = group_by_cell(
        ends, (tick, tick + 1), explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    seq_type = endpoints.schema["seq"].dataType.simpleString()
    pairs = end_groups.cogroup(start_groups).applyInArrow(
        lambda end_table, start_table: find_best_pairs(
            end_table, start_table, max_gap_seconds, max_cost
        ),
        f"source {seq_type}, target {seq_type}, elapsed double, cost double",
    )
    return pairs.where(col("cost") < max_cost)


def _select_mutual_best_links(candidates: DataFrame) -> DataFrame:
    """Return the pairs that are the best match for both of their reports.

    Each task keeps only one pair per report, and the candidates are never materialized. A hash of the pair
    breaks ties, so that the devices at a busy taxi stand do not all select the same match.
    """
    pair = struct("source", "target", "elapsed").alias("pair")
    tiebreaker = pmod(xxhash64("source", "target"), 1 << 24) / (1 << 24)
    rank = (rint(col("cost") * 1e6) + tiebreaker).alias("rank")
    ranked_pairs = candidates.select(pair, rank).select(
        "*", posexplode(array("pair.source", "pair.target"))
    )
    best_pairs = ranked_pairs.groupBy("pos", "col").agg(
        F.min(struct("rank", "pair"))["pair"].alias("pair")
    )
    return best_pairs.groupBy("pair").count().where(col("count") == 2).select("pair.*")


def _update_track_endpoints(endpoints: DataFrame, links: DataFrame) -> DataFrame:
    """Return the reports that still start or end a track. ``cadence`` is the shortest gap to a linked neighbour."""
    link_sides = links.select(
        "elapsed", posexplode(array("source", "target")).alias("side", "seq")
    )
    linked_reports = link_sides.groupBy("seq").agg(
        F.min("elapsed").alias("gap"),
        bool_or(col("side") == 0).alias("goes_on"),
        bool_or(col("side") == 1).alias("continues"),
    )
    updates = {
        "cadence": least("cadence", "gap"),
        "is_start": col("is_start") & ~col("continues").eqNullSafe(True),
        "is_end": col("is_end") & ~col("goes_on").eqNullSafe(True),
    }
    return (
        endpoints.join(linked_reports, "seq", "left")
        .withColumns(updates)
        .where("is_start OR is_end")
        .select(endpoints.columns)
    )
