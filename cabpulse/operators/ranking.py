"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from cabpulse.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies a limit on ``row_number`` before the shuffle, so a group of any size shuffles at most
    ``n`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group. Unlike ``dropDuplicates``, this controls which row is kept."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
