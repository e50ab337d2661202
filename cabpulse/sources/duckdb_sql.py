"""DuckDB common table expressions that mirror this package's readers, used to verify Spark's results."""

from cabpulse.functions.duckdb_sql import parse_timestamp_text

# Defines position_pages, envelopes, reports and valid_reports. ``seq`` numbers the reports in document order.
POSITION_REPORTS = f"""
current_pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM position_dumps
    QUALIFY row_number() OVER (PARTITION BY slot, page_no ORDER BY fetch_id DESC) = 1
), position_pages AS (
    SELECT *, coalesce(json_type(document, '$.items') = 'ARRAY', false) AS readable,
           json_extract(document, '$.items[*]') AS elements
    FROM current_pages
), envelopes AS (
    SELECT slot, page_no, envelope_pos, envelope ->> '$.receivedAt' AS received_text,
           json_extract(envelope, '$.items[*]') AS elements
    FROM (SELECT slot, page_no, (generate_subscripts(elements, 1) - 1)::INT AS envelope_pos,
                 unnest(elements) AS envelope
          FROM position_pages WHERE readable)
), reports AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY slot, page_no, envelope_pos, item_pos) AS seq,
           report ->> '$.taxi' AS taxi, report ->> '$.status' AS status, report ->> '$.operator' AS operator,
           report ->> '$.timestampUTC' AS time_text,
           {parse_timestamp_text("time_text")} AS timestamp_utc,
           {parse_timestamp_text("received_text")} AS received_at
    FROM (SELECT slot, page_no, envelope_pos, received_text,
                 (generate_subscripts(elements, 1) - 1)::INT AS item_pos, unnest(elements) AS report
          FROM envelopes)
), valid_reports AS (
    SELECT * FROM reports WHERE taxi IS NOT NULL AND timestamp_utc IS NOT NULL AND received_at IS NOT NULL
)"""

# Defines registry_pages and records. The latter has non-null ids and the columns of all three registries.
REGISTRY_RECORDS = """
registry_pages AS (
    SELECT endpoint, json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$[*]') AS elements
    FROM registry_dumps WHERE endpoint IN ('taxis', 'vehicles', 'ads')
    QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetch_id DESC) = 1
), records AS (
    SELECT endpoint AS dimension, record ->> '$.id' AS id,
           CASE WHEN endpoint = 'taxis' THEN try_cast(record ->> '$.vehicle_id' AS BIGINT) END AS vehicle_id,
           CASE WHEN endpoint = 'taxis' THEN try_cast(record ->> '$.ads_id' AS BIGINT) END AS ads_id,
           CASE WHEN endpoint = 'vehicles' THEN
               CASE coalesce(json_type(record, '$.special_need_vehicle'), 'NULL')
                   WHEN 'NULL' THEN false
                   WHEN 'BOOLEAN' THEN (record ->> '$.special_need_vehicle') = 'true'
                   WHEN 'VARCHAR' THEN (record ->> '$.special_need_vehicle') <> ''
                   ELSE try_cast(record ->> '$.special_need_vehicle' AS DOUBLE) IS DISTINCT FROM 0
               END
           END AS special_need_vehicle,
           CASE WHEN endpoint = 'ads' THEN record ->> '$.vdm_vignette' END AS vdm_vignette
    FROM (SELECT endpoint, unnest(elements) AS record FROM registry_pages)
    WHERE (record ->> '$.id') IS NOT NULL
)"""

# Defines snapshot_rows.
SNAPSHOT_ROWS = f"""
snapshot_values AS (
    SELECT snapshot_id, member,
           unnest(map_entries(try_cast(json_extract(CASE WHEN json_valid(donnees) THEN donnees::JSON END, member)
                                       AS MAP(VARCHAR, VARCHAR)))) AS entry
    FROM (SELECT *, unnest(['taxi', 'timestampUTC', 'status']) AS member FROM last_test)
), snapshot_rows AS (
    SELECT snapshot_id, entry.key AS row_label,
           max(entry.value) FILTER (member = 'taxi') AS taxi,
           max({parse_timestamp_text("entry.value")}) FILTER (member = 'timestampUTC') AS timestamp_utc,
           max(entry.value) FILTER (member = 'status') AS status
    FROM snapshot_values GROUP BY ALL
)"""
