"""DuckDB SQL reference implementations of the reports, run against the tables in a data directory.

Each query constant corresponds to a function in ``queries``, and the tests compare their results.
"""

from cabpulse.functions.duckdb_sql import (
    HAS_VALID_LOCATION,
    distance_km,
    floor_time,
    parse_duration,
    format_iso_seconds,
    utc_date,
)
from cabpulse.operators.duckdb_sql import (
    DEDUPLICATED_PINGS,
    credited,
    min_component_labels,
    replay,
)
from cabpulse.sources.duckdb_sql import POSITION_REPORTS, REGISTRY_RECORDS

_ARRIVAL_WINDOW = "(PARTITION BY taxi ORDER BY received_at, seq)"
_DEVICE_TIME_WINDOW = "(PARTITION BY taxi ORDER BY timestamp_utc)"
_NUMERIC_FACTS_CTE = f"""
numeric_facts AS (
    SELECT *, {utc_date("minute_start")} AS fact_date,
           {parse_duration("delta_min")} AS min_us, {parse_duration("delta_max")} AS max_us,
           {parse_duration("delta_sum")} AS sum_us, {parse_duration("last_connexion")} AS first_us
    FROM (SELECT DISTINCT * FROM table_taxi)
)"""

TAXI_HISTORY = """
SELECT seq, slot, received_at, taxi, timestamp_utc, status, operator FROM pings WHERE taxi = '0000000'"""

TAXI_TIME_RANGE = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, received_at, timestamp_utc, operator, credited_status, gap_us FROM ({credited("usable")})
WHERE taxi = '0000000'
  AND timestamp_utc BETWEEN TIMESTAMPTZ '2024-02-29 22:02:00+00' AND TIMESTAMPTZ '2024-02-29 22:35:00+00'"""

LATEST_PER_TAXI = f"""
WITH {DEDUPLICATED_PINGS}
SELECT taxi, a.seq AS arrival_seq, a.timestamp_utc AS arrival_timestamp_utc, a.status AS arrival_status,
       d.seq AS device_seq, d.timestamp_utc AS device_timestamp_utc, d.status AS device_status
FROM (FROM kept QUALIFY lead(seq) OVER {_ARRIVAL_WINDOW} IS NULL) a
JOIN (FROM kept QUALIFY lead(seq) OVER {_DEVICE_TIME_WINDOW} IS NULL) d USING (taxi)"""

STATUS_CHANGES = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, taxi, received_at, timestamp_utc, operator, lag(status) OVER {_ARRIVAL_WINDOW} AS previous_status, status
FROM kept QUALIFY row_number() OVER {_ARRIVAL_WINDOW} > 1 AND previous_status IS DISTINCT FROM status"""

STATUS_TRANSITIONS = f"""
WITH {DEDUPLICATED_PINGS}, steps AS (
    SELECT operator, lag(status) OVER {_DEVICE_TIME_WINDOW} AS from_status, status AS to_status FROM kept
)
SELECT *, count(*) AS pair_count, count(*) / sum(count(*)) OVER (PARTITION BY operator, from_status) AS share
FROM steps WHERE COLUMNS(*) IS NOT NULL GROUP BY operator, from_status, to_status"""

STATUS_SPELLS = f"""
WITH {DEDUPLICATED_PINGS}, spells AS (
    SELECT taxi, status, min(timestamp_utc) AS started_at, max(timestamp_utc) AS last_at, count(*) AS ping_count
    FROM (SELECT *, row_number() OVER {_DEVICE_TIME_WINDOW}
                    - row_number() OVER (PARTITION BY taxi, status ORDER BY timestamp_utc) AS island FROM kept)
    GROUP BY taxi, status, island
)
SELECT taxi, started_at, coalesce(next_start, last_at) AS ended_at, status, ping_count,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us, next_start IS NULL AS is_open
FROM (SELECT *, lead(started_at) OVER (PARTITION BY taxi ORDER BY started_at) AS next_start FROM spells)"""

CONNECTION_SESSIONS = f"""
WITH {DEDUPLICATED_PINGS}, gaps AS (
    SELECT *, epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER {_DEVICE_TIME_WINDOW}) AS gap FROM kept
)
SELECT taxi, session_no, min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS ping_count,
       max(gap) FILTER (gap <= 300000000) AS max_gap_us
FROM (SELECT *, (1 + sum(if(gap > 300000000, 1, 0)) OVER {_DEVICE_TIME_WINDOW})::BIGINT AS session_no FROM gaps)
GROUP BY ALL"""

OPERATOR_HISTORY = f"""
WITH {DEDUPLICATED_PINGS}, changes AS (
    SELECT *, operator IS DISTINCT FROM lag(operator) OVER {_ARRIVAL_WINDOW} AS changed FROM kept WHERE operator IS NOT NULL
)
SELECT taxi, period_no, operator, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY taxi ORDER BY period_no) AS valid_to, count(*) AS ping_count
FROM (SELECT *, (sum(changed::INT) OVER {_ARRIVAL_WINDOW})::BIGINT AS period_no FROM changes)
GROUP BY taxi, period_no, operator"""

DISTINCT_PINGS = (
    "SELECT taxi, timestamp_utc, status, count(*) AS copies FROM pings GROUP BY ALL"
)

DUPLICATE_REPORT_AUDIT = f"""
WITH {DEDUPLICATED_PINGS}
SELECT taxi, timestamp_utc, count(*) AS copies, first(seq ORDER BY received_at, seq) AS kept_seq,
       count(DISTINCT [status]) AS status_count, count(DISTINCT [operator]) AS operator_count,
       count(DISTINCT slot) AS slot_count, epoch_us(max(received_at)) - epoch_us(min(received_at)) AS spread_us
FROM usable GROUP BY ALL HAVING copies > 1"""

PING_ORDER_RANKS = """
SELECT seq, taxi, row_number() OVER (PARTITION BY taxi ORDER BY received_at NULLS FIRST, seq) AS arrival_rank,
       row_number() OVER (PARTITION BY taxi ORDER BY timestamp_utc NULLS FIRST, seq) AS device_rank
FROM pings WHERE taxi IS NOT NULL"""

LATE_PINGS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, taxi, operator, {floor_time("received_at")} AS minute_start, gap_us,
       epoch_us(received_at) - epoch_us(timestamp_utc) AS delay_us
FROM ({credited("usable")}) WHERE gap_us < 0"""

ARRIVAL_DELAY_PERCENTILES = f"""
WITH {DEDUPLICATED_PINGS}, groups AS (
    SELECT operator, app_version, count(*) AS ping_count, count(*) FILTER (delay < 0) AS ahead_count,
           list(delay ORDER BY delay) AS delays
    FROM (SELECT *, epoch_us(received_at) - epoch_us(timestamp_utc) AS delay FROM kept) GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(ping_count * 50 + 99) // 100] AS p50_us,
       delays[(ping_count * 95 + 99) // 100] AS p95_us, delays[(ping_count * 99 + 99) // 100] AS p99_us,
       delays[-1] AS max_us
FROM groups"""

WRONG_DEVICE_CLOCKS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT taxi, count(*) AS ping_count,
       list_sort(list(epoch_us(received_at) - epoch_us(timestamp_utc)))[(count(*) + 1) // 2] AS median_delay_us,
       CASE WHEN median_delay_us < -2000000 THEN 'ahead' WHEN median_delay_us > 600000000 THEN 'behind' END AS clock
FROM kept GROUP BY taxi HAVING clock IS NOT NULL"""

SLOT_MINUTE_GRID = f"""
WITH grid AS (
    SELECT *, slot + to_minutes(boundary_no - 10) AS boundary
    FROM (SELECT slot, unnest(range(11))::INT AS boundary_no FROM (SELECT DISTINCT slot FROM pings))
)
SELECT slot, boundary_no, boundary, {format_iso_seconds("boundary")} AS boundary_text,
       count(*) FILTER (received_at < boundary) AS pings_before
FROM grid JOIN pings USING (slot) GROUP BY ALL"""

ISO_TEXT_ORDER_AUDIT = f"""
WITH {POSITION_REPORTS}, pairs AS (
    SELECT slot, time_text > lag(time_text) OVER arrival AS by_text,
           timestamp_utc > lag(timestamp_utc) OVER arrival AS by_time
    FROM valid_reports WINDOW arrival AS (PARTITION BY slot, taxi ORDER BY received_at, seq)
)
SELECT slot, count(*) AS pair_count, count(*) FILTER (by_text) AS later_by_text,
       count(*) FILTER (by_time) AS later_by_time, count(*) FILTER (by_text <> by_time) AS disagreements
FROM pairs WHERE by_time IS NOT NULL GROUP BY slot"""

DEDUP_ACROSS_BATCHES = f"""
WITH RECURSIVE {DEDUPLICATED_PINGS}, {replay("usable")}, classes AS (
    SELECT *, CASE
        WHEN seq NOT IN (SELECT seq FROM usable) THEN 'unusable'
        WHEN (slot, taxi, timestamp_utc) IN (SELECT (slot, taxi, timestamp_utc) FROM openings) THEN 'by_state'
        WHEN seq NOT IN (SELECT seq FROM replayed) THEN 'in_slot' ELSE 'kept' END AS class
    FROM pings
)
SELECT slot, count(*) FILTER (class = 'unusable') AS unusable, count(*) FILTER (class = 'by_state') AS dropped_by_state,
       count(*) FILTER (class = 'in_slot') AS dropped_in_slot, count(*) FILTER (class = 'kept') AS kept,
       count(*) FILTER (class = 'kept' AND first_slot < slot) AS counted_again
FROM (SELECT *, min(slot) OVER (PARTITION BY taxi, timestamp_utc, class) AS first_slot FROM classes) GROUP BY slot"""

BATCH_BOUNDARY_DRIFT = f"""
WITH RECURSIVE {DEDUPLICATED_PINGS}, {replay("usable")}, runs AS (
    SELECT true AS slotwise, * FROM replayed
    UNION ALL BY NAME SELECT false AS slotwise, * FROM ({credited("usable", "last_connexions")})
)
SELECT taxi, credited_status AS status,
       count(*) FILTER (slotwise) AS slotwise_count, count(*) FILTER (NOT slotwise) AS single_count,
       sum(if(slotwise, gap_us, 0))::BIGINT AS slotwise_us, sum(if(slotwise, 0, gap_us))::BIGINT AS single_us
FROM runs WHERE credited_status IS NOT NULL AND operator IS NOT NULL
GROUP BY ALL HAVING slotwise_count <> single_count OR slotwise_us <> single_us"""

LONGEST_SILENCES = f"""
WITH {DEDUPLICATED_PINGS}, silences AS (
    SELECT operator, taxi, lag(received_at) OVER {_ARRIVAL_WINDOW} AS silent_from,
           epoch_us(received_at) - epoch_us(silent_from) AS silence_us
    FROM kept
), longest AS (
    FROM silences WHERE operator IS NOT NULL AND silence_us > 0
    QUALIFY row_number() OVER (PARTITION BY operator, taxi ORDER BY silence_us DESC, silent_from) = 1
)
SELECT operator, row_number() OVER (PARTITION BY operator ORDER BY silence_us DESC, taxi)::INT AS place,
       taxi, silent_from, silence_us
FROM longest QUALIFY place <= 10"""

OPERATOR_FEED_OUTAGES = """
WITH outages AS (
    SELECT operator, lag(received_at) OVER (PARTITION BY operator ORDER BY received_at) AS silent_from,
           received_at AS silent_until, epoch_us(received_at) - epoch_us(silent_from) AS silence_us
    FROM pings WHERE operator IS NOT NULL AND received_at IS NOT NULL QUALIFY silence_us > 120000000
)
SELECT outages.*, count(*) AS backlog_pings FROM outages JOIN pings USING (operator)
WHERE received_at >= silent_until AND received_at < silent_until + INTERVAL 10 SECONDS GROUP BY ALL"""

OPERATOR_ROLLING_ACTIVITY = f"""
WITH {DEDUPLICATED_PINGS}, dispatched AS (
    SELECT operator, taxi, {floor_time("received_at")} AS arrived FROM kept WHERE operator IS NOT NULL
)
SELECT operator, arrived + to_minutes(age) AS minute_start, count(*) FILTER (age = 0) AS ping_count,
       count(DISTINCT taxi) FILTER (age = 0) AS taxi_count, count(*) AS rolling_pings,
       count(DISTINCT taxi) AS rolling_taxis
FROM (SELECT *, unnest(range(10)) AS age FROM dispatched) GROUP BY ALL HAVING ping_count > 0"""

STATUS_TIME_BY_CLOCK_MINUTE = f"""
WITH {DEDUPLICATED_PINGS}, stretches AS (
    SELECT taxi, status, timestamp_utc AS begins, lead(timestamp_utc) OVER {_DEVICE_TIME_WINDOW} AS ends FROM kept
), pieces AS (
    SELECT *, {floor_time("begins")} + to_minutes(unnest(range(6))) AS minute_start
    FROM stretches WHERE status IS NOT NULL AND epoch_us(ends) - epoch_us(begins) <= 300000000
)
SELECT minute_start, status,
       sum(epoch_us(least(ends, minute_start + INTERVAL 1 MINUTE)) - epoch_us(greatest(begins, minute_start)))::BIGINT
           AS covered_us,
       count(DISTINCT taxi) AS taxi_count
FROM pieces WHERE minute_start < ends GROUP BY ALL"""

FLEET_STATUS_AT_MINUTE = f"""
WITH {DEDUPLICATED_PINGS}, known AS (
    FROM (SELECT *, {floor_time("received_at")} + to_minutes(unnest(range(11))) AS as_of FROM kept)
    WHERE received_at <= as_of AND received_at > as_of - INTERVAL 10 MINUTES
    QUALIFY row_number() OVER (PARTITION BY taxi, as_of ORDER BY received_at DESC, seq DESC) = 1
)
SELECT as_of, status, count(*) AS taxi_count, count(*) FILTER (received_at < as_of - INTERVAL 1 MINUTE) AS stale_count
FROM known GROUP BY ALL"""

ACCESSIBLE_SUPPLY_BY_MINUTE = f"""
WITH {DEDUPLICATED_PINGS}
SELECT {floor_time("received_at")} AS minute_start, count(DISTINCT taxi) AS active_taxis,
       count(DISTINCT taxi) FILTER (status = 'free') AS free_taxis,
       count(DISTINCT taxi) FILTER (special_need_vehicle) AS accessible_taxis,
       count(DISTINCT taxi) FILTER (special_need_vehicle AND status = 'free') AS accessible_free_taxis,
       accessible_free_taxis / nullif(free_taxis, 0) AS accessible_free_share
FROM kept JOIN taxis ON taxis.id = taxi JOIN vehicles ON vehicles.id = vehicle_id GROUP BY minute_start"""

OCCUPIED_TRIPS = f"""
WITH {DEDUPLICATED_PINGS}, marked AS (
    SELECT *, lag(status) OVER w IS DISTINCT FROM status
              OR timestamp_utc > lag(timestamp_utc) OVER w + INTERVAL 300 SECONDS AS starts
    FROM kept WINDOW w AS {_DEVICE_TIME_WINDOW}
), on_trips AS (
    SELECT *, sum(starts::INT) OVER {_DEVICE_TIME_WINDOW} AS trip, {HAS_VALID_LOCATION} AS located
    FROM marked WHERE status = 'occupied'
), legs AS (
    SELECT *, CASE WHEN located THEN {distance_km("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} END AS leg
    FROM on_trips WINDOW w AS (PARTITION BY taxi, trip, located ORDER BY timestamp_utc)
)
SELECT taxi, min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS ping_count,
       coalesce(sum(leg), 0) AS distance_km
FROM legs GROUP BY taxi, trip"""

POSITION_JUMPS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, taxi, lag(seq) OVER w AS previous_seq,
       epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER w) AS gap_us,
       {distance_km("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS distance_km,
       distance_km * 3600000000 / gap_us AS implied_kmh
FROM kept WHERE {HAS_VALID_LOCATION} WINDOW w AS {_DEVICE_TIME_WINDOW} QUALIFY implied_kmh > 200 AND distance_km > 0.1"""

TAXI_SUPPLY_GRID = f"""
WITH {DEDUPLICATED_PINGS}
SELECT slot, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, count(*) AS taxi_count,
       count(*) FILTER (status = 'free') AS free_count, count(*) FILTER (status = 'occupied') AS occupied_count
FROM (FROM kept WHERE {HAS_VALID_LOCATION}
      QUALIFY row_number() OVER (PARTITION BY slot, taxi ORDER BY received_at DESC, seq DESC) = 1)
GROUP BY ALL"""

WAITING_AREAS = f"""
WITH RECURSIVE {DEDUPLICATED_PINGS}, busy AS (
    SELECT floor(lat * 1000)::INT AS cell_lat, floor(lon * 1000)::INT AS cell_lon, count(*) AS waiting_pings
    FROM kept WHERE status = 'free' AND speed = 0 AND {HAS_VALID_LOCATION} GROUP BY ALL HAVING waiting_pings >= 10
), touching AS (
    SELECT [a.cell_lat, a.cell_lon] AS source, [b.cell_lat, b.cell_lon] AS target
    FROM busy a JOIN busy b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), {min_component_labels("touching")}
SELECT busy.*, label[1] AS area_lat, label[2] AS area_lon, count(*) OVER (PARTITION BY label) AS area_cells
FROM busy JOIN labels ON node = [cell_lat, cell_lon]"""

ENRICH_PINGS = """
SELECT seq, taxi, operator, timestamp_utc, status,
       coalesce(special_need_vehicle, false) AS special_need_vehicle, vdm_vignette
FROM pings JOIN taxis ON taxis.id = taxi JOIN vehicles ON vehicles.id = vehicle_id JOIN ads ON ads.id = ads_id"""

PERMIT_STATUS_DWELL = f"""
WITH {POSITION_REPORTS}, {REGISTRY_RECORDS}
SELECT taxi, operator, timestamp_utc, status, v.special_need_vehicle, a.vdm_vignette,
       CASE WHEN a.vdm_vignette IS NOT NULL AND status = lag(status) OVER w
            THEN (epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER w)) / 1000000 END AS delta
FROM reports
JOIN records t ON t.dimension = 'taxis' AND t.id = taxi
JOIN records v ON v.dimension = 'vehicles' AND v.id = t.vehicle_id::VARCHAR
JOIN records a ON a.dimension = 'ads' AND a.id = t.ads_id::VARCHAR
WHERE timestamp_utc IS NOT NULL
WINDOW w AS (PARTITION BY a.vdm_vignette ORDER BY timestamp_utc, seq, v.special_need_vehicle)"""

PERMIT_STATUS_TOTALS = f"""
WITH dwells AS (
    SELECT *, CASE WHEN status = lag(status) OVER w
                   THEN epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER w) ELSE 0 END AS dwell
    FROM (SELECT DISTINCT seq, taxi, timestamp_utc, status, vdm_vignette FROM ({ENRICH_PINGS}))
    WHERE timestamp_utc IS NOT NULL AND vdm_vignette IS NOT NULL
    WINDOW w AS (PARTITION BY vdm_vignette ORDER BY timestamp_utc, seq)
)
SELECT vdm_vignette, status, count(*) AS ping_count, count(DISTINCT taxi) AS taxi_count, sum(dwell)::BIGINT AS dwell_us
FROM dwells WHERE status IS NOT NULL GROUP BY ALL"""

UNMATCHED_PINGS = f"""
SELECT taxi,
       CASE WHEN taxi NOT IN (SELECT id FROM taxis) THEN 'unknown_taxi'
            WHEN taxi NOT IN (SELECT taxis.id FROM taxis JOIN vehicles ON vehicles.id = vehicle_id)
            THEN 'unknown_vehicle' ELSE 'unknown_permit' END AS reason,
       count(*) AS ping_count, max(received_at) AS last_received_at
FROM pings ANTI JOIN ({ENRICH_PINGS}) USING (taxi) WHERE taxi IS NOT NULL GROUP BY taxi"""

MULTIPLIED_PINGS = f"""
SELECT taxi, count(*) // count(DISTINCT seq) AS match_count,
       count(DISTINCT (special_need_vehicle, vdm_vignette)) AS variant_count,
       count(DISTINCT seq) AS ping_count, count(*) - ping_count AS surplus_rows
FROM ({ENRICH_PINGS}) GROUP BY taxi HAVING surplus_rows > 0"""

MISSPELLED_TAXI_IDS = """
SELECT taxi, min(id) AS registered_id, count(DISTINCT seq) AS ping_count
FROM pings JOIN taxis ON lower(trim(taxi, ' ')) = lower(trim(id, ' '))
WHERE taxi NOT IN (SELECT id FROM taxis) GROUP BY taxi HAVING count(DISTINCT id) = 1"""

SILENT_REGISTERED_TAXIS = f"""
WITH {POSITION_REPORTS}
SELECT id AS taxi, count(DISTINCT ads_id) AS permit_count, max(last_connexions.timestamp_utc) AS last_seen
FROM taxis ANTI JOIN pings ON pings.taxi = id ANTI JOIN reports ON reports.taxi = id
LEFT JOIN last_connexions ON last_connexions.taxi = id GROUP BY id"""

SHARED_PERMIT_OVERLAPS = """
WITH online AS (
    SELECT taxi, received_at AS begins, lead(received_at) OVER (PARTITION BY taxi ORDER BY received_at) AS ends
    FROM pings WHERE received_at IS NOT NULL QUALIFY ends > begins AND ends <= begins + INTERVAL 300 SECONDS
), held AS (
    FROM online JOIN (SELECT DISTINCT id AS taxi, ads_id FROM taxis) USING (taxi)
)
SELECT ads_id, a.taxi AS taxi_a, b.taxi AS taxi_b,
       sum(epoch_us(least(a.ends, b.ends)) - epoch_us(greatest(a.begins, b.begins)))::BIGINT AS overlap_us,
       min(greatest(a.begins, b.begins)) AS first_overlap_at
FROM held a JOIN held b USING (ads_id) WHERE a.taxi < b.taxi AND a.begins < b.ends AND b.begins < a.ends GROUP BY ALL"""

LINKED_TAXI_GROUPS = f"""
WITH RECURSIVE links AS (
    FROM (SELECT id AS source, id AS target FROM taxis
          UNION SELECT a.id, b.id FROM taxis a JOIN taxis b USING (vehicle_id)
          UNION SELECT a.id, b.id FROM taxis a JOIN taxis b USING (ads_id))
), {min_component_labels("links")}
SELECT node AS taxi, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
       sum(coalesce(sent, 0)) OVER (PARTITION BY label)::BIGINT AS group_pings
FROM labels LEFT JOIN (SELECT taxi AS node, count(*) AS sent FROM pings GROUP BY taxi) USING (node)"""

HEAD_ROLLUP = "SELECT * FROM table_taxi ORDER BY ALL NULLS FIRST LIMIT 1"

AUDIT_MISSING_GAPS = (
    "SELECT * FROM table_taxi WHERE delta_min IS NULL OR delta_min = 'NaT'"
)

COMPACT_FACT_TABLE = f"""
WITH {_NUMERIC_FACTS_CTE}
SELECT taxi_id, minute_start, status, operator, count(*) AS load_count, sum(ping_count)::BIGINT AS ping_count,
       min(min_us) AS min_us, max(max_us) AS max_us, sum(sum_us)::BIGINT AS sum_us,
       CASE WHEN count(*) = 1 THEN first(first_us) END AS first_us
FROM numeric_facts GROUP BY ALL"""

OPERATOR_HOURLY_CONNECTIVITY = f"""
WITH {_NUMERIC_FACTS_CTE}
SELECT operator, {floor_time("minute_start", 3600)} AS hour_start, count(DISTINCT taxi_id) AS taxi_count,
       count(DISTINCT (taxi_id, minute_start)) AS taxi_minutes, sum(ping_count)::BIGINT AS ping_count,
       max(max_us) AS max_gap_us, count(DISTINCT (taxi_id, minute_start)) FILTER (max_us > 60000000) AS broken_minutes
FROM numeric_facts GROUP BY ALL"""

STATUS_TIME_SUBTOTALS = f"""
WITH {_NUMERIC_FACTS_CTE}
SELECT (3 - grouping(fact_date) - grouping(operator) - grouping(status))::INT AS depth, fact_date, operator, status,
       count(DISTINCT taxi_id) AS taxi_count, sum(ping_count)::BIGINT AS ping_count,
       coalesce(sum(sum_us), 0)::BIGINT AS credited_us
FROM numeric_facts GROUP BY ROLLUP (fact_date, operator, status) HAVING count(*) > 0"""

TAXI_DAILY_OCCUPANCY = f"""
WITH {_NUMERIC_FACTS_CTE}
SELECT taxi_id, fact_date, count(DISTINCT minute_start) AS active_minutes,
       coalesce(sum(sum_us) FILTER (steady), 0)::BIGINT AS connected_us,
       coalesce(sum(sum_us) FILTER (steady AND status = 'occupied'), 0)::BIGINT AS occupied_us,
       occupied_us / nullif(connected_us, 0) AS occupied_share
FROM (SELECT *, min_us >= 0 AND max_us <= 300000000 AS steady FROM numeric_facts) GROUP BY taxi_id, fact_date"""

NEAREST_ACCESSIBLE_TAXI = f"""
WITH {DEDUPLICATED_PINGS}, pickups AS (
    SELECT * FROM kept
    QUALIFY status = 'occupied' AND {HAS_VALID_LOCATION} AND lag(status) OVER {_DEVICE_TIME_WINDOW} IN ('free', 'booked')
), offers AS (
    SELECT *, lead(received_at) OVER {_ARRIVAL_WINDOW} AS replaced_at FROM kept
    WHERE taxi IN (SELECT taxis.id FROM taxis JOIN vehicles ON vehicle_id = vehicles.id WHERE special_need_vehicle)
    QUALIFY status = 'free' AND {HAS_VALID_LOCATION}
)
SELECT pickups.seq, pickups.taxi, pickups.received_at, offers.taxi AS nearest_taxi,
       {distance_km("pickups.lat", "pickups.lon", "offers.lat", "offers.lon")} AS distance_km
FROM pickups LEFT JOIN offers
    ON offers.taxi <> pickups.taxi AND epoch_us(pickups.received_at) BETWEEN epoch_us(offers.received_at)
        AND least(epoch_us(offers.received_at) + 60000000, epoch_us(replaced_at) - 1)
QUALIFY row_number() OVER (PARTITION BY pickups.seq ORDER BY round(distance_km, 9), nearest_taxi) = 1"""
