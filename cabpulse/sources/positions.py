"""Parse the JSON pages of raw position dumps into typed reports.

A page is ``{"items": [envelope, ...]}`` and an envelope is ``{"receivedAt": time, "items": [report, ...]}``.
A page may have been fetched several times. Its latest fetch is the *current* one, even if it is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    from_json,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from cabpulse.functions.columns import bind_once
from cabpulse.functions.json_text import parse_json_strict, parse_number
from cabpulse.functions.times import parse_time_text
from cabpulse.session import materialize_lookup

# JSON field names of a report. Loads need only the core fields and skip parsing the rest.
CORE_FIELDS = ("taxi", "timestampUTC", "status", "operator")
NUMBER_FIELDS = ("lat", "lon", "speed", "azimuth")
ALL_FIELDS = (*CORE_FIELDS, *NUMBER_FIELDS, "device", "version")

DOCUMENT_ORDER = ("slot", "page_no", "envelope_pos", "item_pos")

# Sentinel position for page-level errors.
WHOLE_PAGE_POS = -1


def current_pages(dumps: DataFrame, dump_key: str = "slot") -> DataFrame:
    """Keep the latest fetch of each page. ``dump_key`` is the column that identifies the page's dump.

    Superseded fetches are identified from the key columns alone. If that lookup is small enough, it is
    broadcast, which avoids shuffling the page bodies.
    """
    page_key = [dump_key, "page_no"]
    fetch_stats = dumps.groupBy(page_key).agg(
        F.max("fetch_id").alias("latest"), count("*").alias("fetches")
    )
    refetched = materialize_lookup(
        fetch_stats.where(col("fetches") > 1).select(
            struct(*page_key).alias("page"), "latest"
        )
    )
    is_superseded = [
        *[col(name) == col("page")[name] for name in page_key],
        col("fetch_id") < col("latest"),
    ]
    return dumps.join(refetched, is_superseded, "left_anti")


def prepare_pages_for_parsing(dumps: DataFrame) -> DataFrame:
    """Return the current pages, repartitioned across all cores if the input has fewer partitions than cores.

    This shuffles at most a few megabytes per core. Larger inputs are parsed in the tasks that read them.
    """
    pages = current_pages(dumps)
    num_cores = dumps.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(num_cores)
        if dumps.rdd.getNumPartitions() < num_cores
        else pages
    )


def parse_envelopes(body: Column, fields: Sequence[str] = CORE_FIELDS) -> Column:
    """Parse a page into its array of envelopes, with the report ``fields`` as strings; null if unreadable.

    A page is readable if it is one well-formed JSON object with an ``items`` array.
    """
    report_schema = "struct<" + ", ".join(f"{name}: string" for name in fields) + ">"
    single_pass = parse_json_strict(
        body,
        f"struct<items: array<struct<receivedAt: string, items: array<{report_schema}>>>>",
    )

    # A type mismatch fails the whole parse above. Parsing level by level loses only the mismatched value.
    def parse_envelope(envelope_json: Column) -> Column:
        return bind_once(
            from_json(envelope_json, "receivedAt string, items array<string>"),
            lambda envelope: envelope.withField(
                "items",
                transform(
                    envelope["items"], lambda item: from_json(item, report_schema)
                ),
            ),
        )

    fallback = transform(
        parse_json_strict(body, "struct<items: array<string>>")["items"], parse_envelope
    )
    return coalesce(single_pass["items"], fallback)


def count_reports(envelopes: Column) -> Column:
    """Count the reports, valid or not, in the result of ``parse_envelopes``; 0 for an unreadable page."""
    return coalesce(
        array_size(flatten(array_compact(envelopes["items"]))), lit(0)
    ).cast("long")


def flatten_positions(
    dumps: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Return one typed row per report, valid or not, from the current, readable pages.

    Each row includes its position in the document and its envelope's arrival time. Unparseable timestamps
    become null, as do non-numeric coordinates, speeds and headings.
    """
    return (
        validate_dumps(dumps, fields)
        .where(col("item_pos") != WHOLE_PAGE_POS)
        .drop("reason", "raw", "device_time_text")
    )


def validate_dumps(dumps: DataFrame, fields: Sequence[str] = CORE_FIELDS) -> DataFrame:
    """Run ``validate_pages`` on the current pages of raw dumps."""
    return validate_pages(prepare_pages_for_parsing(dumps), fields)


def validate_pages(pages: DataFrame, fields: Sequence[str] = CORE_FIELDS) -> DataFrame:
    """Parse and validate pages in one pass, returning the rows of ``flatten_positions`` plus one per unreadable page.

    ``reason`` is null for a valid report, otherwise the first match among ``unreadable_page``,
    ``missing_taxi``, ``bad_device_time`` and ``bad_arrival_time``. For invalid rows, ``raw`` holds the page
    body or the report's unparsed values. ``device_time_text`` is the device time as it was sent.
    """
    is_unreadable = col("envelopes").isNull()
    pages = pages.withColumn("envelopes", parse_envelopes(col("body"), fields))
    page_columns = ["slot", "page_no", "fault"]

    # Outer explodes preserve unreadable pages. They also keep Spark from parsing each page a second
    # time in an inferred filter for non-empty arrays.
    exploded = (
        pages.withColumn("fault", when(is_unreadable, struct("body")))
        .select(
            *page_columns,
            posexplode_outer("envelopes").alias("envelope_pos", "envelope"),
        )
        .select(*page_columns, "envelope_pos", "envelope.*")
        .withColumn("received_at", parse_time_text("receivedAt"))
        .select("*", posexplode_outer("items").alias("item_pos", "report"))
        .where(col("fault").isNotNull() | col("item_pos").isNotNull())
        .fillna(WHOLE_PAGE_POS, ["envelope_pos", "item_pos"])
    )
    typed = exploded.select(
        *DOCUMENT_ORDER,
        "received_at",
        *map(_cast_field, fields),
        "fault",
        "receivedAt",
        "report",
    )
    reason = (
        when(col("fault").isNotNull(), "unreadable_page")
        .when(col("taxi").isNull(), "missing_taxi")
        .when(col("timestamp_utc").isNull(), "bad_device_time")
        .when(col("received_at").isNull(), "bad_arrival_time")
    )
    raw_report = to_json(struct("receivedAt", "report"))
    raw = when(col("fault").isNotNull(), col("fault.body")).when(
        col("reason").isNotNull(), raw_report
    )
    return (
        typed.withColumn("reason", reason)
        .withColumns({"raw": raw, "device_time_text": col("report.timestampUTC")})
        .drop("fault", "receivedAt", "report")
    )


def filter_valid_reports(validated: DataFrame) -> DataFrame:
    """Return the valid reports from the output of ``validate_dumps``."""
    return validated.where(col("reason").isNull()).drop("reason", "raw")


def get_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return the position, reason and raw text of each invalid row in the output of ``validate_dumps``."""
    return validated.where(col("reason").isNotNull()).select(
        *DOCUMENT_ORDER, "reason", "raw"
    )


def reports_to_pings(reports: DataFrame) -> DataFrame:
    """Add ``seq``, each report's position in document order, which the ping operators use as a tie-breaker."""
    return reports.withColumn("seq", struct(*DOCUMENT_ORDER))


def _cast_field(name: str) -> Column:
    value = col("report")[name]
    if name == "timestampUTC":
        return parse_time_text(value).alias("timestamp_utc")
    if name in NUMBER_FIELDS:
        return parse_number(value).alias(name)
    return value.alias("app_version" if name == "version" else name)
