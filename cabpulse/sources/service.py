"""Fetch dumps by endpoint name from the dump service or a file system mirror of it."""

from __future__ import annotations

import os
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit, timestamp_micros

from cabpulse.schemas import POSITION_DUMPS_SCHEMA, REGISTRY_DUMPS_SCHEMA, column_names
from cabpulse.session import checkpoint
from cabpulse.slots import explode_slots, slot_endpoint

# Serialize this module with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY_HEADER = "X-API-KEY"

_PAGE_NAME_PATTERN = re.compile(r"(-?\d+)\.json")
_BATCH_BYTES = 16 * 1024 * 1024


class MissingDumpError(LookupError):
    """Raised when a required dump is not available."""


@dataclass(frozen=True)
class DumpService:
    """Client for the dump service, configured with its base location and credentials.

    Over ``http(s)://``, each endpoint is a single document. In a mirror, it is either a file ``<endpoint>.json``
    or a directory ``<endpoint>/`` of pages named ``<page number>.json``. A mirror can be any location that every
    executor can access through an Arrow file system. Spark's built-in readers cannot be used because endpoint
    names contain colons, which Hadoop paths reject.
    """

    base: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120.0
    attempts: int = 3
    backoff_seconds: float = 2.0

    def pages(self, endpoint: str) -> list[tuple[int, str]]:
        """List ``(page number, location)`` pairs for an endpoint. A listed page is not guaranteed to exist."""
        if self._is_remote:
            return [
                (
                    0,
                    f"{self.base.rstrip('/')}/{urllib.parse.quote(endpoint, safe='/:')}",
                )
            ]
        filesystem, root = self.mirror
        endpoint_dir = f"{root}/{endpoint}"
        entries = filesystem.get_file_info(
            FileSelector(endpoint_dir, allow_not_found=True)
        )
        page_matches = [
            (_PAGE_NAME_PATTERN.fullmatch(entry.base_name), entry.path)
            for entry in entries
        ]
        return [(int(match[1]), path) for match, path in page_matches if match] or [
            (0, f"{endpoint_dir}.json")
        ]

    def download(self, location: str) -> bytes | None:
        """Download a page as bytes, or return None if it does not exist."""
        if self._is_remote:
            return self._request(location)
        try:
            with self.mirror[0].open_input_stream(location) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    @cached_property
    def mirror(self) -> tuple[FileSystem, str]:
        """The mirror's file system and base path."""
        return FileSystem.from_uri(
            self.base
            if urllib.parse.urlparse(self.base).scheme
            else os.path.abspath(self.base)
        )

    @property
    def _is_remote(self) -> bool:
        return self.base.startswith(("http://", "https://"))

    def _request(self, url: str) -> bytes | None:
        """Send a GET request, retrying transient failures with linear backoff. Return None on a 404."""
        request = urllib.request.Request(url)
        for name, value in self.headers.items():
            # Avoid leaking credentials to another host on redirect.
            request.add_unredirected_header(name, value)
        for attempt in range(1, self.attempts + 1):
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return response.read()
            except (OSError, HTTPException) as error:
                status = (
                    error.code
                    if isinstance(error, urllib.error.HTTPError)
                    else HTTPStatus.SERVICE_UNAVAILABLE
                )
                if status == HTTPStatus.NOT_FOUND:
                    return None
                is_retryable = (
                    status == HTTPStatus.TOO_MANY_REQUESTS
                    or status >= HTTPStatus.INTERNAL_SERVER_ERROR
                )
                if not is_retryable or attempt == self.attempts:
                    raise
            time.sleep(self.backoff_seconds * attempt)


def build_slot_requests(spark: SparkSession, slots: Sequence[datetime]) -> DataFrame:
    """Return one row per slot with its endpoint name."""
    return (
        spark.range(1)
        .select(explode_slots(slots).alias("slot"))
        .withColumn("endpoint", slot_endpoint())
    )


def fetch_positions(
    spark: SparkSession, service: DumpService, slots: Sequence[datetime]
) -> DataFrame:
    """Fetch the position dumps for the given slots, skipping slots that the service does not have."""
    return fetch_pages(build_slot_requests(spark, slots), service).select(
        column_names(POSITION_DUMPS_SCHEMA)
    )


def fetch_registry(
    spark: SparkSession, service: DumpService, endpoints: Sequence[str]
) -> DataFrame:
    """Fetch the given registry dumps. Raise if one is missing, since a refresh would treat it as an empty table."""
    pages_df = fetch_pages(
        spark.range(1).select(explode(lit(list(endpoints))).alias("endpoint")), service
    )
    fetched_endpoints = {
        endpoint for (endpoint,) in pages_df.select("endpoint").distinct().collect()
    }
    if missing := sorted(set(endpoints) - fetched_endpoints):
        raise MissingDumpError(f"The service has no dump for {', '.join(missing)}.")
    return pages_df.select(column_names(REGISTRY_DUMPS_SCHEMA))


def fetch_pages(requests_df: DataFrame, service: DumpService) -> DataFrame:
    """Fetch every page of each row's ``endpoint``, adding ``page_no``, ``body``, ``fetch_id`` and ``fetched_at``.

    Pages are listed first and then repartitioned, so even a single large dump is downloaded in
    parallel. The result is checkpointed so that reusing it does not repeat the requests.
    """
    page_list_type = pa.list_(
        pa.struct([("page_no", pa.int64()), ("location", pa.string())])
    )

    def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, endpoint in enumerate(batch["endpoint"].to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "pages", pa.array([service.pages(endpoint)], page_list_type)
                )

    def download_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for rows_processed, location in enumerate(
                batch["location"].to_pylist(), start=1
            ):
                bodies.append(service.download(location))
                buffered_bytes += len(bodies[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or rows_processed == batch.num_rows:
                    output_batch = batch.slice(
                        rows_processed - len(bodies), len(bodies)
                    )
                    yield output_batch.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    page_lists_df = requests_df.repartition(num_partitions, "endpoint").mapInArrow(
        list_pages,
        f"{requests_df.schema.toDDL()}, pages array<struct<page_no: bigint, location: string>>",
    )
    pages_df = page_lists_df.select(*requests_df.columns, inline("pages")).repartition(
        num_partitions, "location"
    )
    fetched_df = pages_df.mapInArrow(
        download_pages, f"{pages_df.schema.toDDL()}, body binary"
    ).dropna(subset=["body"])

    fetch_id = lit(time.time_ns() // 1000)
    output_columns = {
        "body": col("body").cast("string"),
        "fetch_id": fetch_id,
        "fetched_at": timestamp_micros(fetch_id),
    }
    return checkpoint(fetched_df.withColumns(output_columns).drop("location"))
