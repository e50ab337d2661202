"""DuckDB reference queries that compute each stream's expected output from the tables in a data directory.

Each constant is named after the function in ``queries`` that the tests compare it with.
"""

from cabpulse.functions.duckdb_sql import floor_time
from cabpulse.operators.duckdb_sql import DEDUPLICATED_PINGS, EMPTY_STATE, replay
from cabpulse.plans.duckdb_sql import BACKFILL_SLOTS

STREAM_POSITION_DUMPS = BACKFILL_SLOTS

STREAM_MINUTE_COUNTS = f"""
SELECT {floor_time("received_at")} AS minute_start, operator, status, count(*) AS ping_count,
       max(received_at) AS last_received_at
FROM pings WHERE COLUMNS(['taxi', 'received_at', 'status', 'operator']) IS NOT NULL GROUP BY ALL"""

STREAM_OPERATOR_LATENESS = f"""
WITH windowed AS (
    SELECT {floor_time("received_at", 300)} - to_minutes(unnest([0, 5])) AS window_start, operator,
           epoch_us(received_at) - epoch_us(timestamp_utc) AS delay
    FROM pings
)
SELECT window_start, operator, count(*) AS ping_count, count(*) FILTER (delay > 60000000) AS late_count,
       late_count / ping_count AS late_share, max(delay) AS max_delay_us
FROM windowed WHERE COLUMNS(*) IS NOT NULL GROUP BY window_start, operator"""

STREAM_PERMIT_ACTIVITY = f"""
SELECT {floor_time("received_at", 600)} AS window_start, vdm_vignette, count(*) AS ping_count,
       count(*) FILTER (status = 'occupied') AS occupied_count, count(DISTINCT taxi) AS taxi_count
FROM pings JOIN (SELECT DISTINCT taxis.id AS taxi, vdm_vignette FROM taxis JOIN ads ON ads.id = ads_id) USING (taxi)
WHERE received_at IS NOT NULL AND vdm_vignette IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_STATE = f"""
WITH {DEDUPLICATED_PINGS}
SELECT taxi, seq, received_at, timestamp_utc, status, operator, count(*) OVER (PARTITION BY taxi) AS ping_count
FROM usable QUALIFY row_number() OVER (PARTITION BY taxi ORDER BY received_at DESC, seq DESC) = 1"""

STREAM_DEDUP_PINGS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT taxi, timestamp_utc, seq, slot, received_at, status, operator
FROM usable QUALIFY row_number() OVER (PARTITION BY taxi, timestamp_utc ORDER BY slot, received_at, seq) = 1"""

STREAM_STATUS_TIME = f"""
WITH RECURSIVE {DEDUPLICATED_PINGS}, by_taxi AS (SELECT * REPLACE ('' AS operator) FROM usable),
{replay("by_taxi", EMPTY_STATE, carried_status="status")}
SELECT taxi, credited_status AS status, count(*) AS ping_count, sum(gap_us)::BIGINT AS credited_us
FROM replayed WHERE credited_status IS NOT NULL GROUP BY ALL"""

STREAM_SILENCE_ALERTS = """
SELECT taxi, received_at AS silent_from, lead(received_at) OVER (PARTITION BY taxi ORDER BY received_at) AS resumed_at
FROM pings WHERE taxi IS NOT NULL AND received_at IS NOT NULL
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > silent_from + INTERVAL 300 SECONDS"""
