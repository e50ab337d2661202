"""Entry points that run the analytics reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.analytics import (
    activity,
    coverage,
    delivery,
    dispatch,
    facts,
    fleet,
    nearest,
    permits,
    places,
)
from cabpulse.operators.enrich import enrich
from cabpulse.slots import Instant
from cabpulse.sources.registry import Registers
from cabpulse.sources.store import create_run_store
from cabpulse.sources.tables import read_table, read_tables

# Default taxi id that every device sends until it is configured.
UNCONFIGURED_TAXI = "0000000"


def taxi_history(
    spark: SparkSession, data_dir: str, taxi: str = UNCONFIGURED_TAXI
) -> DataFrame:
    """Return all pings sent by one taxi."""
    return activity.get_taxi_pings(read_table(spark, data_dir, "pings"), taxi)


def taxi_time_range(
    spark: SparkSession,
    data_dir: str,
    taxi: str = UNCONFIGURED_TAXI,
    start: Instant = "2024-02-29T22:02:00",
    end: Instant = "2024-02-29T22:35:00",
) -> DataFrame:
    """Return one taxi's deduplicated pings in a device-time range, with the statuses and gaps used in its facts."""
    return activity.get_taxi_ping_gaps(
        read_table(spark, data_dir, "pings"), taxi, start, end
    )


def latest_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's latest report by arrival time and by device time."""
    return activity.latest_reports(read_table(spark, data_dir, "pings"))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings at which a taxi's reported status changed."""
    return activity.find_status_changes(read_table(spark, data_dir, "pings"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of statuses per operator."""
    return activity.count_status_transitions(read_table(spark, data_dir, "pings"))


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's intervals of unchanged status."""
    return activity.status_spells(read_table(spark, data_dir, "pings"))


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's pings into periods of continuous connection."""
    return activity.connection_sessions(read_table(spark, data_dir, "pings"))


def operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of which operator each taxi reported through."""
    periods = activity.compute_operator_periods(read_table(spark, data_dir, "pings"))
    return create_run_store(spark, "history").replace("operator-history", periods)


def distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reports and the number of times each was sent."""
    return delivery.count_report_copies(read_table(spark, data_dir, "pings"))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports and flag those whose copies conflict or span slots."""
    return delivery.find_duplicate_reports(read_table(spark, data_dir, "pings"))


def ping_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each taxi's pings by arrival time and by device time."""
    return delivery.rank_pings(read_table(spark, data_dir, "pings"))


def late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-order pings that cause negative gaps in the fact table."""
    return delivery.find_out_of_order_pings(read_table(spark, data_dir, "pings"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per operator and software version."""
    return delivery.compute_delay_percentiles(read_table(spark, data_dir, "pings"))


def wrong_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxis whose device clock runs ahead or far behind, and report the clock skew."""
    return delivery.detect_clock_skew(read_table(spark, data_dir, "pings"))


def slot_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative ping counts at each minute boundary of each slot."""
    return delivery.count_cumulative_slot_arrivals(read_table(spark, data_dir, "pings"))


def iso_text_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the lexicographic and chronological order of device timestamps."""
    return delivery.audit_timestamp_text_order(
        read_table(spark, data_dir, "position_dumps")
    )


def dedup_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pings that each slot's load retains, drops and double-counts."""
    return delivery.reconcile_slot_loads(
        *read_tables(spark, data_dir, "pings", "last_connexions")
    )


def batch_boundary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences in counts or credited time between incremental per-slot loads and a single full load."""
    return delivery.compute_batch_boundary_drift(
        *read_tables(spark, data_dir, "pings", "last_connexions")
    )


def longest_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's top ten taxis by longest gap between pings."""
    return dispatch.rank_longest_silences(read_table(spark, data_dir, "pings"))


def operator_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect operator feed outages and report the backlog after each."""
    return dispatch.detect_feed_outages(read_table(spark, data_dir, "pings"))


def operator_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's pings and distinct taxis over a rolling ten-minute window."""
    return dispatch.compute_rolling_activity(read_table(spark, data_dir, "pings"))


def status_time_by_clock_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fleet time in each status, split by clock minute."""
    return fleet.compute_status_time_by_minute(read_table(spark, data_dir, "pings"))


def fleet_status_at_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxis by last known status at each minute boundary."""
    return fleet.count_taxis_by_last_status(read_table(spark, data_dir, "pings"))


def accessible_supply_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, free and accessible registered taxis per minute."""
    return fleet.compute_accessible_supply(
        *read_tables(spark, data_dir, "pings", "taxis", "vehicles")
    )


def occupied_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger trips with their start time, end time and distance."""
    return places.occupied_trips(read_table(spark, data_dir, "pings"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive positions that imply an impossible speed."""
    return places.detect_position_jumps(read_table(spark, data_dir, "pings"))


def taxi_supply_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and occupied taxis per slot on a coarse grid."""
    return places.compute_supply_grid(read_table(spark, data_dir, "pings"))


def waiting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells where free taxis wait."""
    return places.find_waiting_areas(read_table(spark, data_dir, "pings"))


def enrich_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived pings with the vehicle's accessibility flag and the permit's sticker."""
    pings = read_table(spark, data_dir, "pings").select(
        "seq", "taxi", "operator", "timestamp_utc", "status"
    )
    return enrich(pings, Registers.read(spark, data_dir))


def permit_status_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw reports and add the time since the sticker's previous report if its status is unchanged."""
    return permits.compute_report_dwell_times(
        *read_tables(spark, data_dir, "position_dumps", "registry_dumps")
    )


def permit_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total dwell time per sticker and status."""
    return permits.compute_dwell_totals(
        read_table(spark, data_dir, "pings"), Registers.read(spark, data_dir)
    )


def unmatched_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxis whose pings are dropped by the enrichment joins, and report the reason."""
    return coverage.find_unmatched_taxis(
        read_table(spark, data_dir, "pings"), Registers.read(spark, data_dir)
    )


def multiplied_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxis whose pings fan out in the enrichment joins, and flag conflicting registry records."""
    return coverage.find_taxis_with_multiple_matches(
        read_table(spark, data_dir, "pings"), Registers.read(spark, data_dir)
    )


def misspelled_taxi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered ids that differ from a registered id only in case or whitespace."""
    return coverage.find_misspelled_taxi_ids(
        *read_tables(spark, data_dir, "pings", "taxis")
    )


def silent_registered_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered taxis with no reports in either feed."""
    return coverage.find_inactive_taxis(
        *read_tables(
            spark, data_dir, "taxis", "pings", "position_dumps", "last_connexions"
        )
    )


def nearest_accessible_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other free accessible taxi and its distance for each pickup."""
    return nearest.find_nearest_accessible_taxi(
        *read_tables(spark, data_dir, "pings", "taxis", "vehicles")
    )


def shared_permit_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of taxis that were online at the same time under one permit."""
    return permits.find_permit_overlaps(*read_tables(spark, data_dir, "pings", "taxis"))


def linked_taxi_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxis linked by shared vehicles or permits, with each group's ping count."""
    return permits.find_linked_taxi_groups(
        *read_tables(spark, data_dir, "taxis", "pings")
    )


def head_rollup(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return the first ``count`` rows of the fact table in key order."""
    return facts.get_first_facts(read_table(spark, data_dir, "table_taxi"), count)


def audit_missing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a missing minimum gap."""
    return facts.find_facts_with_missing_gap(read_table(spark, data_dir, "table_taxi"))


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the compacted fact table, with loads deduplicated, split minutes merged and durations parsed."""
    compacted = facts.compact_facts(read_table(spark, data_dir, "table_taxi"))
    return create_run_store(spark, "compaction").replace("compact-facts", compacted)


def operator_hourly_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly connectivity metrics for each operator's taxis."""
    return facts.compute_hourly_connectivity(read_table(spark, data_dir, "table_taxi"))


def status_time_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact table by day, operator and status, with subtotals and a grand total."""
    return facts.compute_status_subtotals(read_table(spark, data_dir, "table_taxi"))


def taxi_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's connected time and occupied share per day."""
    return facts.compute_daily_occupancy(read_table(spark, data_dir, "table_taxi"))
