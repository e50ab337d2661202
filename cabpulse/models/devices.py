"""Device profiling, clustering and fault scoring based on reporting behaviour."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from cabpulse.functions.geo import is_position_jump, has_valid_location
from cabpulse.functions.times import MINUTE_US, SECOND_US, micros_between
from cabpulse.models.classifier import NO_ITERATION_LIMIT
from cabpulse.operators.pings import (
    ARRIVAL_ORDER,
    CLOCK_TOLERANCE_US,
    DEVICE_ORDER,
    REPORT_KEY,
    delay_us,
    filter_usable_pings,
)
from cabpulse.operators.timeline import (
    Timeline,
    previous_row,
    previous_row_where,
    row_position,
)
from cabpulse.session import checkpoint

PROFILE_FEATURES = ("slow_share", "late_share", "resend_share")
SLOW_GAP_US = 15 * SECOND_US
LATE_DELAY_US = 10 * SECOND_US
KMEANS_SEED = 1

# k-means converges when no centroid moves by more than this fraction of the profiles' standard deviation.
KMEANS_TOLERANCE = 1e-6

# Longer delays cannot be explained by a backlog and indicate an incorrect device clock.
MAX_BACKLOG_US = 30 * MINUTE_US

# Smoothing prior: each device starts with this many pseudo-observations at the fleet's median rates.
PRIOR_PINGS = 20
MIN_SPREAD = 0.01


def build_reporting_profiles(pings: DataFrame, min_pings: int = 10) -> DataFrame:
    """Compute the shares of slow gaps, late pings and resends for taxis with at least ``min_pings`` deduplicated pings."""
    reports = (
        _build_report_timeline(pings)
        .annotate(previous=previous_row("timestamp_utc"))
        .rows()
    )
    report_count = col("kept")
    taxi_stats = reports.groupBy("taxi").agg(
        count("*").alias("kept"),
        F.sum("copies").alias("sent"),
        count_if(
            micros_between("previous.timestamp_utc", "timestamp_utc") > SLOW_GAP_US
        ).alias("slow"),
        count_if(delay_us() > LATE_DELAY_US).alias("late"),
    )
    return taxi_stats.where(report_count >= max(min_pings, 2)).select(
        "taxi",
        (col("slow") / (report_count - 1)).alias("slow_share"),
        (col("late") / report_count).alias("late_share"),
        ((col("sent") - report_count) / col("sent")).alias("resend_share"),
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` using k-means on the unscaled shares. Cluster 0 is the one closest to the origin.

    The model is fitted on all distinct profiles, weighted by taxi count. If there are at most ``num_clusters``
    distinct profiles, each forms its own cluster.
    """
    profiles = checkpoint(profiles)
    profile_counts = checkpoint(
        profiles.groupBy(*PROFILE_FEATURES)
        .count()
        .sortWithinPartitions(*PROFILE_FEATURES)
    )
    centroids = [
        list(profile)
        for profile in profile_counts.select(*PROFILE_FEATURES).take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        (stddev,) = profile_counts.agg(
            sqrt(sum(var_pop(name) for name in PROFILE_FEATURES))
        ).first()
        # Initialisation samples outliers first; each further step reaches points an order of magnitude closer in.
        kmeans = KMeans(
            k=num_clusters,
            seed=KMEANS_SEED,
            weightCol="count",
            initSteps=num_clusters + 1,
        )
        kmeans.setParams(tol=KMEANS_TOLERANCE * stddev, maxIter=NO_ITERATION_LIMIT)
        model = kmeans.fit(
            profile_counts.withColumn(
                "features", array_to_vector(array(*PROFILE_FEATURES))
            )
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    centroids = sorted(
        centroids or [[0.0] * len(PROFILE_FEATURES)],
        key=lambda centroid: (math.hypot(*centroid), centroid),
    )
    distances = array([_squared_distance(centroid) for centroid in centroids])
    return profiles.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def compute_fault_scores(pings: DataFrame) -> DataFrame:
    """Rank all taxis by anomaly score; ``place`` 1 has the highest inspection priority.

    Five symptoms are measured as shares of a taxi's reports: gaps over one minute, clock errors, resends,
    missing locations and impossible position jumps. Each share is centred on the fleet median and scaled by
    the distance from the median to the 90th percentile, and only positive deviations count. Taxis with few
    reports are shrunk towards the median, so a single bad ping does not flag a device as faulty. ``score``
    is the L2 norm of these excess scores and ``main_symptom`` names the largest one.
    """
    gap = micros_between("previous.timestamp_utc", "timestamp_utc")
    symptoms = {
        "dropout": gap > MINUTE_US,
        "wrong_clock": ~delay_us().between(-CLOCK_TOLERANCE_US, MAX_BACKLOG_US),
        "resend": col("copies") > 1,
        "unlocated": ~has_valid_location(),
        "jump": has_valid_location() & is_position_jump("fix"),
    }
    reports = _build_report_timeline(pings, "lat", "lon").annotate(
        previous=previous_row("timestamp_utc"),
        fix=previous_row_where(has_valid_location(), "timestamp_utc", "lat", "lon"),
    )
    share_cols = {name: f"{name}_share" for name in symptoms}
    share_aggs = [
        (count_if(symptom) / count("*")).alias(share_cols[name])
        for name, symptom in symptoms.items()
    ]
    taxi_stats = checkpoint(
        reports.rows()
        .groupBy("taxi")
        .agg(count("*").alias("report_count"), *share_aggs)
    )

    baselines = taxi_stats.approxQuantile(list(share_cols.values()), [0.5, 0.9], 0.0001)
    excess = {
        name: _excess_score(col(share_cols[name]), *(baseline or (0.0, 0.0)))
        for name, baseline in zip(symptoms, baselines)
    }
    top_symptom = greatest(
        *[
            struct(value.alias("excess"), lit(name).alias("name"))
            for name, value in excess.items()
        ]
    )
    scored = taxi_stats.withColumns(
        {
            "score": sqrt(sum(F.pow(value, 2) for value in excess.values())),
            "main_symptom": when(top_symptom["excess"] > 0, top_symptom["name"]),
        }
    )
    return _add_rank(scored).select(
        "place", "taxi", "score", "main_symptom", "report_count", *share_cols.values()
    )


def _add_rank(scored: DataFrame) -> DataFrame:
    """Rank taxis by descending score within a few dozen score buckets, offset by the row count of higher buckets."""
    bucketed = scored.withColumns(
        {"band": floor(8 * log1p("score")).cast("int"), "health": -col("score")}
    )
    bucket_sizes = dict(bucketed.groupBy("band").count().collect())
    offsets = [
        sum(size for other, size in bucket_sizes.items() if other > bucket)
        for bucket in range(max(bucket_sizes, default=0) + 1)
    ]
    ranked = (
        Timeline.of(bucketed, ["band"], ["health", "taxi"])
        .annotate(place=row_position())
        .rows()
    )
    return ranked.withColumn("place", col("place") + get(lit(offsets), col("band")))


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        F.pow(col(name) - value, 2) for name, value in zip(PROFILE_FEATURES, centroid)
    )


def _excess_score(share: Column, median: float, p90: float) -> Column:
    shrinkage_factor = col("report_count") / (col("report_count") + PRIOR_PINGS)
    return greatest(
        (share - median) * shrinkage_factor / max(p90 - median, MIN_SPREAD), lit(0.0)
    )


def _build_report_timeline(pings: DataFrame, *columns: str) -> Timeline:
    """Return each taxi's deduplicated pings in device-time order, with ``copies`` counting how often each was sent."""

    def deduplicate_with_count(df: DataFrame) -> DataFrame:
        first_arrival = F.min(struct(*ARRIVAL_ORDER, *columns)).alias("first")
        reports = df.groupBy(*REPORT_KEY).agg(first_arrival, count("*").alias("copies"))
        return reports.select(*REPORT_KEY, "first.*", "copies")

    return Timeline.of(filter_usable_pings(pings), ["taxi"], DEVICE_ORDER).transform(
        deduplicate_with_count
    )
