"""DuckDB reference queries that define the expected output of the batch jobs for a data directory.

The tests compare each function in ``queries`` with the constant of the same name.
"""

from cabpulse.functions.duckdb_sql import (
    format_duration,
    parse_duration,
    format_iso_seconds,
)
from cabpulse.operators.duckdb_sql import (
    DEDUPLICATED_PINGS,
    credited,
    facts,
    next_state,
    replay,
)
from cabpulse.sources.duckdb_sql import (
    POSITION_REPORTS,
    REGISTRY_RECORDS,
    SNAPSHOT_ROWS,
)

_FIRST_SLOT = "(SELECT min(slot) FROM position_dumps)"
_FIRST_DUMP = f"(SELECT * FROM valid_reports WHERE slot = {_FIRST_SLOT})"
_SECOND_DUMP = f"""(
    SELECT * FROM valid_reports WHERE slot = (SELECT min(slot) FROM position_dumps WHERE slot > {_FIRST_SLOT})
)"""
_IN_LAST_SLOT = "slot = (SELECT max(slot) FROM position_dumps)"
_LAST_DUMP = f"(SELECT * FROM valid_reports WHERE {_IN_LAST_SLOT})"
_FIRST_STATE = f"""
first_state AS (
    SELECT taxi, timestamp_utc, status, NULL::VARCHAR AS operator FROM reports
    WHERE slot = {_FIRST_SLOT} AND taxi IS NOT NULL AND timestamp_utc IS NOT NULL
    GROUP BY taxi, timestamp_utc, status
    QUALIFY row_number() OVER (PARTITION BY taxi ORDER BY timestamp_utc DESC, min(seq) DESC) = 1
)"""

MINUTE_ROLLUP = (
    f"WITH {DEDUPLICATED_PINGS} {facts(credited('usable', 'last_connexions'))}"
)

INCREMENTAL_LOAD = f"""
WITH {POSITION_REPORTS}
SELECT * FROM table_taxi UNION ALL {facts(credited(_FIRST_DUMP, "last_connexions"))}"""

BACKFILL_SLOTS = f"WITH RECURSIVE {POSITION_REPORTS}, {replay('valid_reports')} {facts('FROM replayed', by_slot=True)}"

STATE_AFTER_BACKFILL = f"WITH RECURSIVE {POSITION_REPORTS}, {replay('valid_reports')} SELECT * FROM final_state"

LATEST_SLOT_LOAD = f"WITH {POSITION_REPORTS} {facts(credited(_LAST_DUMP, 'last_connexions'), by_slot=True)}"

REGISTRY_AND_POSITIONS_LOAD = f"""
WITH {POSITION_REPORTS}, {REGISTRY_RECORDS}
SELECT target, count(endpoint) AS row_count, coalesce(sum(len(elements)), 0)::BIGINT AS item_count
FROM (VALUES ('taxis'), ('vehicles'), ('ads')) targets (target) LEFT JOIN registry_pages ON endpoint = target
GROUP BY target
UNION ALL
SELECT 'positions', count(*), (SELECT count(*) FROM reports WHERE {_IN_LAST_SLOT})
FROM position_pages WHERE {_IN_LAST_SLOT}
UNION ALL
SELECT 'facts', count(*), coalesce(sum(ping_count), 0)::BIGINT FROM ({facts(credited(_LAST_DUMP))})"""

BACKFILL_RAW_STATUS = f"""
WITH RECURSIVE {DEDUPLICATED_PINGS}, {replay("usable", carried_status="status")} {facts("FROM replayed", by_slot=True)}"""

CARRY_STATE = (
    f"WITH RECURSIVE {DEDUPLICATED_PINGS}, {replay('usable')} SELECT * FROM final_state"
)

DATABASE_SLOT_LOAD = f"""
WITH {DEDUPLICATED_PINGS}, first_slot AS (SELECT * FROM usable WHERE slot = (SELECT min(slot) FROM pings))
SELECT * FROM ({next_state("first_slot", "last_connexions")})"""

LOAD_DUMPS_INTO_DATABASE = f"""
WITH RECURSIVE {POSITION_REPORTS}, {replay("valid_reports")}
SELECT 'state' AS target, taxi, status, operator, timestamp_utc FROM final_state
UNION ALL BY NAME
SELECT 'facts' AS target, taxi_id AS taxi, * EXCLUDE (slot, taxi_id) FROM ({facts("FROM replayed", by_slot=True)})"""

START_WAREHOUSE_FROM_DUMPS = f"""
WITH RECURSIVE {POSITION_REPORTS}, seeds AS (
    SELECT taxi, timestamp_utc, status, first(operator ORDER BY seq) AS operator FROM reports
    WHERE slot = {_FIRST_SLOT} AND taxi IS NOT NULL AND timestamp_utc IS NOT NULL
    GROUP BY taxi, timestamp_utc, status
    QUALIFY row_number() OVER (PARTITION BY taxi ORDER BY timestamp_utc DESC, min(seq) DESC) = 1
), later AS (
    SELECT * FROM valid_reports WHERE slot > {_FIRST_SLOT}
), {replay("later", "seeds")}, totals AS (
    SELECT taxi_id AS taxi, count(*) AS facts, sum(ping_count) AS pings, sum({parse_duration("delta_sum")}) AS micros
    FROM ({facts("FROM replayed", by_slot=True)}) GROUP BY taxi_id
)
SELECT taxi, timestamp_utc AS seed_time, status AS seed_status, operator AS seed_operator, state_rows, last_seen,
       coalesce(facts, 0) AS fact_count, coalesce(pings, 0)::BIGINT AS ping_count,
       {format_duration("coalesce(micros, 0)")} AS delta_sum
FROM (SELECT taxi, count(*) AS state_rows, max(timestamp_utc) AS last_seen FROM final_state GROUP BY taxi)
LEFT JOIN seeds USING (taxi) LEFT JOIN totals USING (taxi)"""

UPSERT_LISTED_COLUMNS = """
WITH updates AS (
    SELECT * FROM pings WHERE taxi IS NOT NULL AND timestamp_utc IS NOT NULL
), changes AS (
    SELECT taxi, operator, first(timestamp_utc ORDER BY seq) AS first_time, last(status ORDER BY seq) AS last_status
    FROM updates GROUP BY taxi, operator, CASE WHEN operator IS NULL THEN seq END
)
SELECT taxi, coalesce(timestamp_utc, first_time) AS timestamp_utc,
       CASE WHEN first_time IS NULL THEN status ELSE last_status END AS status, operator
FROM last_connexions FULL JOIN changes USING (taxi, operator)"""

LAND_RAW_DUMPS = f"""
WITH {POSITION_REPORTS}
SELECT slot, page_no, fetch_id, 'taxi-positions/' || {format_iso_seconds("slot")} || '.000Z' AS endpoint,
       strlen(coalesce(body, '')) AS body_bytes, sha256(coalesce(body, '')) AS body_sha256
FROM position_pages"""

FLATTEN_POSITIONS = f"""
WITH {POSITION_REPORTS}
SELECT slot, page_no, envelope_pos, item_pos, received_at, taxi, timestamp_utc, status, operator,
       try_cast(report ->> '$.lat' AS DOUBLE) AS lat, try_cast(report ->> '$.lon' AS DOUBLE) AS lon,
       try_cast(report ->> '$.speed' AS DOUBLE) AS speed, try_cast(report ->> '$.azimuth' AS DOUBLE) AS azimuth,
       report ->> '$.device' AS device, report ->> '$.version' AS app_version
FROM reports"""

VALIDATE_POSITION_DUMPS = f"""
WITH {POSITION_REPORTS}
SELECT slot, page_no, -1 AS envelope_pos, -1 AS item_pos, 'unreadable_page' AS reason
FROM position_pages WHERE NOT readable
UNION ALL
SELECT slot, page_no, envelope_pos, item_pos,
       CASE WHEN taxi IS NULL THEN 'missing_taxi' WHEN timestamp_utc IS NULL THEN 'bad_device_time'
            ELSE 'bad_arrival_time' END
FROM reports ANTI JOIN valid_reports USING (seq)"""

REFETCHED_PAGE_AUDIT = """
WITH fetches AS (
    SELECT *, coalesce(len(json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*].items[*]')), 0) AS reports
    FROM position_dumps
)
SELECT slot, page_no, count(*) AS fetch_count, max(fetch_id) AS current_fetch_id,
       last(reports ORDER BY fetch_id) AS current_reports,
       list_max(list(reports ORDER BY fetch_id)[:-2]) AS earlier_reports,
       ['lost', 'same', 'gained'][2 + sign(current_reports - earlier_reports)] AS outcome
FROM fetches GROUP BY slot, page_no HAVING fetch_count > 1"""

REFRESH_DIMENSIONS = f"WITH {REGISTRY_RECORDS} SELECT * FROM records"

REGISTRY_CHANGES = f"""
WITH {REGISTRY_RECORDS}, stored AS (
    SELECT 'taxis' AS dimension, id, vehicle_id, ads_id, NULL::BOOLEAN, NULL::VARCHAR FROM taxis
    UNION ALL SELECT 'vehicles', id::VARCHAR, NULL, NULL, coalesce(special_need_vehicle, false), NULL FROM vehicles
    UNION ALL SELECT 'ads', id::VARCHAR, NULL, NULL, NULL, vdm_vignette FROM ads
), differing AS (
    (FROM records EXCEPT FROM stored) UNION (FROM stored EXCEPT FROM records)
)
SELECT DISTINCT dimension, id,
       CASE WHEN (dimension, id) NOT IN (SELECT (dimension, id) FROM stored) THEN 'added'
            WHEN (dimension, id) NOT IN (SELECT (dimension, id) FROM records) THEN 'removed'
            ELSE 'changed' END AS change_type
FROM differing"""

BOOTSTRAP_STATE = f"WITH {POSITION_REPORTS}, {_FIRST_STATE} SELECT taxi, timestamp_utc, status FROM first_state"

BOOTSTRAP_THEN_ROLLUP = f"WITH {POSITION_REPORTS}, {_FIRST_STATE} {facts(credited(_SECOND_DUMP, 'first_state'))}"

PRUNE_STALE_STATE = """
SELECT taxi, timestamp_utc, status, operator, count(*) OVER (PARTITION BY taxi) - 1 AS removed_count
FROM last_connexions
QUALIFY row_number() OVER (PARTITION BY taxi
                           ORDER BY timestamp_utc DESC, operator DESC NULLS LAST, status DESC NULLS LAST) = 1"""

READ_STATE_SNAPSHOTS = f"WITH {SNAPSHOT_ROWS} SELECT * FROM snapshot_rows"

RECONCILE_STATE_SNAPSHOTS = f"""
WITH {SNAPSHOT_ROWS}, saved AS (
    SELECT taxi, max(timestamp_utc) AS snapshot_time, count(DISTINCT snapshot_id) AS snapshots
    FROM snapshot_rows WHERE taxi IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY taxi
), carried AS (
    SELECT taxi, max(timestamp_utc) AS state_time FROM last_connexions GROUP BY taxi
)
SELECT taxi, snapshot_time, state_time, coalesce(snapshots, 0) AS snapshot_count,
       CASE WHEN snapshot_time IS NULL THEN 'state_only' WHEN state_time IS NULL THEN 'snapshot_only'
            WHEN state_time > snapshot_time THEN 'state_newer' WHEN state_time < snapshot_time THEN 'snapshot_newer'
            ELSE 'same_time' END AS verdict
FROM saved FULL JOIN carried USING (taxi)"""

RESTORE_STATE_FROM_SNAPSHOTS = f"""
WITH {SNAPSHOT_ROWS}
SELECT * FROM last_connexions
UNION ALL
SELECT taxi, timestamp_utc, status, NULL FROM snapshot_rows saved
WHERE taxi IS NOT NULL AND timestamp_utc IS NOT NULL
  AND NOT EXISTS (FROM last_connexions WHERE taxi = saved.taxi AND timestamp_utc >= saved.timestamp_utc)
QUALIFY row_number() OVER (PARTITION BY taxi ORDER BY timestamp_utc DESC, status DESC NULLS LAST) = 1"""

STAGE_PING_GAPS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, slot, taxi, received_at, timestamp_utc, status, operator, credited_status, gap_us,
       {format_duration("gap_us")} AS gap_text
FROM ({credited("usable")})"""

PRESENCE_SIGNAL_EXPORT = f"""
WITH {DEDUPLICATED_PINGS}, grid AS (
    SELECT taxi, TIMESTAMPTZ '2024-02-29 22:00:00+00' + to_seconds(unnest(range(180))) AS timestamp_utc
    FROM (SELECT DISTINCT taxi FROM usable)
)
SELECT taxi, timestamp_utc, CASE WHEN seq IS NOT NULL THEN 1 END AS signal
FROM grid LEFT JOIN kept USING (taxi, timestamp_utc)"""
