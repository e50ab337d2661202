"""CSV reader and writer with matching options for round-tripping data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting, with whitespace preserved and timestamps written in UTC at microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed records. Empty strings are read as null."""
    return (
        spark.read.options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
