"""Explicit schemas for the fleet tables. No job infers these from data."""

PINGS_SCHEMA = (
    "seq bigint, slot timestamp, received_at timestamp, taxi string, timestamp_utc timestamp, "
    "status string, operator string, lat double, lon double, speed double, azimuth double, "
    "device string, app_version string"
)
POSITION_DUMPS_SCHEMA = (
    "fetch_id bigint, slot timestamp, page_no bigint, fetched_at timestamp, body string"
)
REGISTRY_DUMPS_SCHEMA = "fetch_id bigint, endpoint string, page_no bigint, fetched_at timestamp, body string"
TAXIS_SCHEMA = "id string, vehicle_id bigint, ads_id bigint"
VEHICLES_SCHEMA = "id bigint, special_need_vehicle boolean"
ADS_SCHEMA = "id bigint, vdm_vignette string"
STATE_SCHEMA = "taxi string, timestamp_utc timestamp, status string, operator string"
SNAPSHOTS_SCHEMA = "snapshot_id bigint, donnees string"
FACTS_SCHEMA = (
    "taxi_id string, minute_start timestamp, status string, operator string, ping_count bigint, "
    "delta_min string, delta_max string, delta_sum string, last_connexion string"
)
QUARANTINE_SCHEMA = "slot timestamp, page_no bigint, envelope_pos int, item_pos int, reason string, raw string"

TABLE_SCHEMAS = {
    "pings": PINGS_SCHEMA,
    "position_dumps": POSITION_DUMPS_SCHEMA,
    "registry_dumps": REGISTRY_DUMPS_SCHEMA,
    "taxis": TAXIS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "ads": ADS_SCHEMA,
    "last_connexions": STATE_SCHEMA,
    "last_test": SNAPSHOTS_SCHEMA,
    "table_taxi": FACTS_SCHEMA,
}


def column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema string like those above."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """List the column names of a flat DDL schema string like those above."""
    return list(column_types(schema))


STATE_COLUMNS = column_names(STATE_SCHEMA)
STATE_KEY = ["taxi", "operator"]
STATE_VALUE_COLUMNS = ["timestamp_utc", "status"]
FACT_COLUMNS = column_names(FACTS_SCHEMA)
FACT_KEY = FACT_COLUMNS[:4]
