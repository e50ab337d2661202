"""Read, parse and validate the registry tables (taxis, vehicles and operating permits) and their raw JSON dumps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    posexplode_outer,
    struct,
    when,
)

from cabpulse.functions.columns import is_truthy
from cabpulse.functions.json_text import parse_json_strict
from cabpulse.schemas import TABLE_SCHEMAS, column_names
from cabpulse.sources.positions import WHOLE_PAGE_POS, current_pages
from cabpulse.sources.tables import read_tables

# Each name is both a service endpoint and the table that stores its records.
ENDPOINTS = ("taxis", "vehicles", "ads")

# Numbers are read as strings and the flag as a variant, so a type mismatch affects only that field.
RECORD_SCHEMAS = {
    "taxis": "id string, vehicle_id string, ads_id string",
    "vehicles": "id string, special_need_vehicle variant",
    "ads": "id string, vdm_vignette string",
}
VALUE_COLUMNS = ("vehicle_id", "ads_id", "special_need_vehicle", "vdm_vignette")


class Registers(NamedTuple):
    """The three registry tables. IDs may be duplicated, and a taxi may reference a missing vehicle or permit."""

    taxis: DataFrame
    vehicles: DataFrame
    ads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Registers:
        """Read the registry tables from a data directory."""
        return cls(*read_tables(spark, data_dir, *ENDPOINTS))

    @classmethod
    def from_records(cls, validated_df: DataFrame) -> Registers:
        """Build the registry tables from the valid rows returned by ``validate_registry``."""

        def select_dimension(endpoint: str) -> DataFrame:
            valid_df = validated_df.where(
                col("reason").isNull() & (col("dimension") == endpoint)
            )
            typed_id = (
                col("id") if endpoint == "taxis" else col("id").try_cast("bigint")
            )
            return valid_df.withColumn("id", typed_id).select(
                column_names(TABLE_SCHEMAS[endpoint])
            )

        return cls(*map(select_dimension, ENDPOINTS))

    def stacked(self) -> DataFrame:
        """Union the tables, adding ``dimension``, casting ``id`` to string and filling missing columns with null."""
        taxis_df, vehicles_df, ads_df = (
            df.withColumns({"dimension": lit(name), "id": col("id").cast("string")})
            for name, df in zip(ENDPOINTS, self)
        )
        union_df = taxis_df.unionByName(
            vehicles_df, allowMissingColumns=True
        ).unionByName(ads_df, allowMissingColumns=True)
        return union_df.select("dimension", "id", *VALUE_COLUMNS)


def get_latest_registry_pages(dumps_df: DataFrame) -> DataFrame:
    """Return the latest fetch of each registry page, ignoring other endpoints."""
    return current_pages(dumps_df.where(col("endpoint").isin(*ENDPOINTS)), "endpoint")


def parse_records(pages_df: DataFrame) -> DataFrame:
    """Add ``records``, the page's elements as JSON strings, or null if the body is not a single valid JSON array."""
    return pages_df.withColumn("records", parse_json_strict("body", "array<string>"))


def validate_registry(dumps_df: DataFrame) -> DataFrame:
    """Validate the latest registry pages, returning one row per record and one per unparseable page.

    The output extends the schema of ``Registers.stacked``. ``reason`` is ``unreadable_page``, ``missing_id``,
    or null for a valid record. ``page_no`` and ``record_pos`` locate an error, and ``raw`` holds the invalid input.
    """
    records_df = parse_records(get_latest_registry_pages(dumps_df)).select(
        col("endpoint").alias("dimension"),
        "page_no",
        when(col("records").isNull(), struct("body")).alias("fault"),
        posexplode_outer("records").alias("record_pos", "record"),
    )
    parsed_df = records_df.where(
        col("fault").isNotNull() | col("record_pos").isNotNull()
    ).withColumns(
        {
            endpoint: when(col("dimension") == endpoint, from_json("record", schema))
            for endpoint, schema in RECORD_SCHEMAS.items()
        }
    )
    record_id = coalesce(
        "taxis.id", coalesce("vehicles.id", "ads.id").try_cast("bigint").cast("string")
    )
    reason = when(col("fault").isNotNull(), "unreadable_page").when(
        record_id.isNull(), "missing_id"
    )
    return parsed_df.select(
        "dimension",
        record_id.alias("id"),
        col("taxis.vehicle_id").try_cast("bigint").alias("vehicle_id"),
        col("taxis.ads_id").try_cast("bigint").alias("ads_id"),
        when(
            col("dimension") == "vehicles", is_truthy("vehicles.special_need_vehicle")
        ).alias("special_need_vehicle"),
        "ads.vdm_vignette",
        "page_no",
        coalesce("record_pos", lit(WHOLE_PAGE_POS)).alias("record_pos"),
        reason.alias("reason"),
        when(record_id.isNull(), coalesce("fault.body", "record")).alias("raw"),
    )
