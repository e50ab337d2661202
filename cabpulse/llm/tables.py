"""Reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))
