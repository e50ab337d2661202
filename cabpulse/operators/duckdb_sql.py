"""DuckDB SQL reference implementations of this package's operators, used to validate Spark's results.

These versions are deliberately naive: they use plain window functions and process slots sequentially.
"""

from cabpulse.functions.duckdb_sql import format_duration, floor_time

# Defines the CTEs `usable` (pings with a taxi and both timestamps) and `kept` (those pings, deduplicated).
DEDUPLICATED_PINGS = """
usable AS (
    SELECT * FROM pings WHERE taxi IS NOT NULL AND timestamp_utc IS NOT NULL AND received_at IS NOT NULL
), kept AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY taxi, timestamp_utc ORDER BY received_at, seq) = 1
)"""

EMPTY_STATE = "(SELECT * FROM last_connexions LIMIT 0)"


def credited(pings: str, state: str = EMPTY_STATE, by_slot: bool = False) -> str:
    """Build a query for the deduplicated ``pings`` with credited_status, gap_us and is_last.

    ``by_slot`` requires a slot column in ``state``.
    """
    key = "taxi, slot" if by_slot else "taxi"
    return f"""
    SELECT *, lead(taxi) OVER batch IS NULL AS is_last,
           CASE WHEN lag(taxi) OVER batch IS NULL THEN status ELSE lag(status) OVER batch END AS credited_status,
           coalesce(epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER batch), 5000000) AS gap_us
    FROM (
        SELECT * FROM (
            SELECT true AS is_ping, slot, seq, received_at, taxi, timestamp_utc, status, operator FROM {pings}
            UNION ALL BY NAME
            SELECT false AS is_ping, {key}, timestamp_utc, status, operator FROM {state}
        )
        QUALIFY row_number() OVER (PARTITION BY {key}, timestamp_utc
                                   ORDER BY is_ping, received_at, seq, operator NULLS FIRST, status NULLS FIRST) = 1
    )
    WINDOW batch AS (PARTITION BY {key} ORDER BY is_ping, received_at, seq, timestamp_utc)
    QUALIFY is_ping"""


def facts(credited_pings: str, by_slot: bool = False) -> str:
    """Build a query that aggregates a ``credited`` query into per-minute facts."""
    return f"""
    SELECT * EXCLUDE (least, greatest, summed, earliest),
           {format_duration("least")} AS delta_min, {format_duration("greatest")} AS delta_max,
           {format_duration("summed")} AS delta_sum, {format_duration("earliest")} AS last_connexion
    FROM (
        SELECT {"slot," if by_slot else ""} taxi AS taxi_id, {floor_time("received_at")} AS minute_start,
               credited_status AS status, operator, count(*) AS ping_count, min(gap_us) AS least,
               max(gap_us) AS greatest, sum(gap_us) AS summed, first(gap_us ORDER BY received_at, seq) AS earliest
        FROM ({credited_pings}) WHERE credited_status IS NOT NULL AND operator IS NOT NULL GROUP BY ALL
    )"""


def next_state(pings: str, state: str, carried_status: str = "credited_status") -> str:
    """Build a query for the state after one batch of ``pings``."""
    return f"""
    WITH closing AS (
        SELECT taxi, timestamp_utc, {carried_status} AS status, operator FROM ({credited(pings, state)}) WHERE is_last
    )
    SELECT taxi, coalesce(closing.timestamp_utc, stored.timestamp_utc) AS timestamp_utc,
           CASE WHEN closing.timestamp_utc IS NULL THEN stored.status ELSE closing.status END AS status, operator
    FROM {state} stored FULL JOIN closing USING (taxi, operator)"""


def replay(
    pings: str, state: str = "last_connexions", carried_status: str = "credited_status"
) -> str:
    """Build the CTEs openings, final_state and replayed (the credited pings) for a ``WITH RECURSIVE`` clause.

    Each recursion step holds the full state before one slot. A sentinel row with a null taxi keeps the
    recursion from terminating while the state is empty.
    """
    batch = f"(SELECT * FROM {pings} JOIN steps USING (slot) WHERE step = (SELECT max(step) FROM states))"
    return f"""
steps AS (
    SELECT slot, row_number() OVER (ORDER BY slot) AS step FROM (SELECT DISTINCT slot FROM {pings})
), states AS (
    (SELECT 1::BIGINT AS step, taxi, timestamp_utc, status, operator FROM {state}
     UNION ALL SELECT 1, NULL, NULL, NULL, NULL)
    UNION ALL
    SELECT (SELECT max(step) FROM states) + 1, * FROM ({next_state(batch, "states", carried_status)})
    WHERE (SELECT max(step) FROM states) <= (SELECT count(*) FROM steps)
), openings AS (
    SELECT * FROM states JOIN steps USING (step) WHERE taxi IS NOT NULL
), final_state AS (
    SELECT * EXCLUDE (step) FROM states WHERE taxi IS NOT NULL AND step > (SELECT count(*) FROM steps)
), replayed AS ({credited(pings, "openings", by_slot=True)})"""


def min_component_labels(edges: str) -> str:
    """Build the CTE labels (node, label) for a ``WITH RECURSIVE`` clause.

    A node's label is the smallest node reachable over the symmetric ``edges``.
    """
    return f"""
reachable (node, label) AS (
    SELECT source, source FROM {edges} GROUP BY source HAVING source <= min(target)
    UNION
    SELECT target, label FROM reachable JOIN {edges} ON source = node WHERE label < target
), labels AS (
    SELECT node, min(label) AS label FROM reachable GROUP BY node
)"""
