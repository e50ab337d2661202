"""Feeds: append-only Parquet folders that receive complete slots and are read as streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cabpulse.sources.files import Folder


def publish_to_feed(df: DataFrame, feed_path: str) -> None:
    """Append one or more complete slots to a feed.

    They are written to a hidden folder that is then renamed, so a stream sees all of their
    files in the same micro-batch. This requires a file system with atomic folder renames.
    """
    folder = Folder(df.sparkSession, feed_path)
    name = f"delivery-{uuid.uuid4().hex}"
    df.write.parquet(folder.location(f"_{name}"))
    folder.publish(f"_{name}", name)


def read_feed(
    spark: SparkSession, feed_path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a feed, or a single Parquet file, as a stream.

    By default a micro-batch includes all new files, so it contains complete slots. Streams that do not need
    complete slots can process a backlog in batches of about ``batch_bytes``.
    """
    # The file source requires a folder unless its path is a glob, so wrap the name in glob braces.
    parent, separator, name = str(feed_path).rstrip("/").rpartition("/")
    options = {"recursiveFileLookup": "true"} | (
        {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )
