"""Hot key detection and skew-aware joins and aggregations.

Skew is the normal case in this data: every unconfigured device reports under the same taxi id, one
operator serves a quarter of the fleet, and placeholder stickers cover many permits. Hot keys are detected
by sampling. The sample only determines how the work is partitioned and never affects a result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cabpulse.session import get_shuffle_partitions

CHUNK_ROWS_SETTING = "spark.cabpulse.skew.minPieceRows"
DEFAULT_CHUNK_ROWS = 25_000

TASK_ROWS_SETTING = "spark.cabpulse.skew.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Approximate upper limit on the total number of chunks across all hot keys, regardless of input size.
# This bounds the hot key data that is collected, embedded in a query plan or broadcast.
MAX_CHUNKS = 32_768
CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 32
SAMPLE_SEED = 7


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, identified by hash so that null keys are supported.

    A key whose hash collides with a hot key is treated as hot, which adds a little overhead but is harmless.
    ``pieces`` maps each hot key's hash to its chunk count, and ``piece_rows`` is the target chunk size.
    ``partitions`` is the partition count for non-hot keys; None lets Spark decide.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]
    piece_rows: int
    partitions: int | None = None

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def key_hash(self) -> Column:
        """The hash of a row's key columns."""
        return xxhash64(*self.keys)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.key_hash.isin(list(self.pieces))

    @property
    def spread(self) -> Column:
        """The salt count for a row's key: its chunk count rounded up to a power of two, or 1 for non-hot keys."""
        hashes_by_salt_count: dict[int, list[int]] = {}
        for key_hash, chunk_count in self.pieces.items():
            hashes_by_salt_count.setdefault(
                1 << (chunk_count - 1).bit_length(), []
            ).append(key_hash)
        cases = [
            when(self.key_hash.isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1))

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-hot rows, repartitioned by key, and unshuffled hot rows (None without hot keys)."""
        repartition_args = (
            self.keys if self.partitions is None else (self.partitions, *self.keys)
        )
        if not self:
            return df.repartition(*repartition_args), None
        return df.where(~self.is_hot).repartition(*repartition_args), df.where(
            self.is_hot
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_chunk_rows: int | None = None
) -> HotKeys:
    """Find the keys of ``df`` with enough rows to fill at least two chunks. Runs one job over the key columns.

    A chunk is a quarter of an average shuffle partition, but no smaller than ``min_chunk_rows``.
    """
    configured_rows = _get_min_chunk_rows(df)
    min_chunk_rows = min(min_chunk_rows or configured_rows, configured_rows)
    fraction = min(1.0, SAMPLES_PER_CHUNK / min_chunk_rows)
    sample_df = df.select(*keys).sample(fraction=fraction, seed=SAMPLE_SEED)
    return _select_hot_keys(sample_df, keys, count("*") / fraction, min_chunk_rows)


def find_hot_keys_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys from a table with a ``count`` column, for when the rows themselves are expensive to compute."""
    return _select_hot_keys(
        counts_df, keys, F.sum("count"), _get_min_chunk_rows(counts_df)
    )


def _get_min_chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def _select_hot_keys(
    df: DataFrame, keys: Sequence[str], size_expr: Column, min_chunk_rows: int
) -> HotKeys:
    # The rollup's grand total has a null hash. Fewer than ``max_chunks`` keys can be hot, so all fit alongside it.
    max_chunks = min(
        MAX_CHUNKS, CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    counts_df = (
        df.withColumn("key_hash", xxhash64(*keys))
        .rollup("key_hash")
        .agg(size_expr.alias("size"))
    )
    sizes = dict(
        counts_df.where(col("size") >= 2 * min_chunk_rows)
        .orderBy(desc("size"))
        .take(max_chunks)
    )

    total_rows = sizes.pop(None, 0)
    chunk_rows = max(min_chunk_rows, math.ceil(total_rows / max_chunks))
    chunk_counts = {
        key_hash: math.ceil(size / chunk_rows)
        for key_hash, size in sizes.items()
        if size >= 2 * chunk_rows
    }
    return HotKeys(
        tuple(keys),
        chunk_counts,
        chunk_rows,
        _required_partitions(df.sparkSession, total_rows),
    )


def _required_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that bounds the rows per task, or None if one partition per core is enough.

    Spark never adds partitions on its own, and it coalesces them by compressed size. Narrow rows take many
    times that size in a task's hash tables and sorts, so task memory would otherwise grow with the input.
    """
    required_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # Below the configured shuffle partition count, a downstream join would shuffle the rows again.
    return max(required_partitions, shuffle_partitions)


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations within ``keys``, using a single shuffle for all non-hot keys.

    Hot keys use one shuffle per aggregation instead, so Spark can partially aggregate them before each shuffle.
    """
    non_hot_df, hot_df = find_hot_keys(df, keys).divide(df)
    return (
        aggregate(non_hot_df)
        if hot_df is None
        else aggregate(non_hot_df).unionByName(aggregate(hot_df))
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str] | HotKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to distribute them across tasks.

    Each left row with a hot key is assigned a salt, and the matching right rows are replicated for every salt.
    No broadcast is forced, but Spark may still choose a broadcast join if one side is small.

    ``on`` names the join keys, whose hot values are then sampled from ``left``. If ``left`` is
    expensive to compute, pass the ``HotKeys`` of its source table instead. ``how`` is ``inner``,
    ``left``, ``left_semi``, ``left_anti`` or ``full``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"A {how} join cannot be salted on its left side.")
    hot_keys = on if isinstance(on, HotKeys) else find_hot_keys(left, on)
    join_keys = list(hot_keys.keys)
    if not hot_keys:
        return left.join(right, join_keys, how)
    if how == "full":
        right_only_df = right.join(
            left.select(join_keys).distinct(), join_keys, "left_anti"
        )
        return salted_join(left, right, hot_keys, "left").unionByName(
            right_only_df, allowMissingColumns=True
        )

    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(xxhash64(*left.columns, spark_partition_id()), hot_keys.spread).cast(
        "int"
    )
    all_salts = explode(sequence(lit(0), hot_keys.spread - 1))
    joined_df = left.withColumn("_salt", salt).join(
        right.withColumn("_salt", all_salts), [*join_keys, "_salt"], how
    )
    return joined_df.drop("_salt")
