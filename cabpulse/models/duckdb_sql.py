"""DuckDB reference queries that compute the ground truth for testing the estimates and models."""

from cabpulse.functions.duckdb_sql import floor_time, utc_date
from cabpulse.models.queries import LAST_TRAINING_SLOT
from cabpulse.operators.duckdb_sql import DEDUPLICATED_PINGS

_AFTER_TRAINING = f"slot > TIMESTAMPTZ '{LAST_TRAINING_SLOT}Z'"

APPROX_FLOODING_TAXIS = """
SELECT operator, taxi, sum(count(*)) OVER (PARTITION BY operator)::BIGINT AS operator_pings, count(*) AS ping_estimate
FROM pings WHERE taxi IS NOT NULL AND operator IS NOT NULL
GROUP BY operator, taxi QUALIFY ping_estimate * 100 >= operator_pings"""

EXACT_ACTIVE_TAXIS = f"""
SELECT operator, {utc_date("minute_start")} AS fact_date, count(DISTINCT taxi_id) AS taxi_estimate
FROM table_taxi GROUP BY operator, ROLLUP (fact_date)"""

OPERATOR_GAPS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT operator, epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER arrival) AS gap FROM kept
WINDOW arrival AS (PARTITION BY taxi ORDER BY received_at, seq) QUALIFY gap IS NOT NULL"""

DROPOUT_LABELS = f"""
WITH {DEDUPLICATED_PINGS}
SELECT seq, taxi, lead(timestamp_utc) OVER device > timestamp_utc + INTERVAL 60 SECONDS AS dropout FROM kept
WINDOW device AS (PARTITION BY taxi ORDER BY timestamp_utc) QUALIFY dropout IS NOT NULL AND {_AFTER_TRAINING}"""

OCCUPANCY_LABELS = f"SELECT seq, status = 'occupied' AS occupied FROM pings WHERE status IS NULL OR {_AFTER_TRAINING}"

HOURLY_VOLUMES = f"""
SELECT operator, {floor_time("minute_start", 3600)} AS hour_start, sum(ping_count)::BIGINT AS volume
FROM (SELECT DISTINCT * FROM table_taxi) GROUP BY ALL"""

REPORTING_PROFILES = f"""
WITH {DEDUPLICATED_PINGS}, timed AS (
    SELECT *, lag(timestamp_utc) OVER (PARTITION BY taxi ORDER BY timestamp_utc) AS previous FROM kept
)
SELECT taxi, avg((timestamp_utc > previous + INTERVAL 15 SECONDS)::INT) AS slow_share,
       avg((received_at > timestamp_utc + INTERVAL 10 SECONDS)::INT) AS late_share,
       1 - count(*) / (SELECT count(*) FROM usable WHERE taxi = timed.taxi) AS resend_share
FROM timed GROUP BY taxi HAVING count(*) >= 10"""
