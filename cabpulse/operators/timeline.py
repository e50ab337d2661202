"""Skew-aware ordered window functions (lag, lead, running totals).

``Window.partitionBy("taxi")`` sends all of a taxi's rows to one task, and a single id can account for a third
of the archive. A ``Timeline`` produces the same results using two strategies:

* Non-hot keys are shuffled once, by key, and every later step reuses that partitioning.
* Rows with hot keys are checkpointed and split into evenly sized chunks at sampled range boundaries. The
  window runs within each chunk. One summary row per chunk then carries context across the boundaries.

Without hot keys, the query plan is identical to that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from cabpulse.functions.columns import ColumnOrName, as_column
from cabpulse.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_CHUNK,
    HotKeys,
    find_hot_keys,
)
from cabpulse.session import checkpoint

_PIECE, _POINT = "_piece", "_point"
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression and the logic for merging its partial results across chunks.

    Attributes:
        over_rows: Computes a row's value, given a window over its chunk or its entire key.
        summary: Aggregates a chunk into the value other chunks need, given the sort key as a struct.
        over_pieces: Computes the value carried into a chunk, given the summaries and a window over the key's chunks.
        combine: Merges the chunk-local value with the carried value.
    """

    over_rows: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    over_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(totals: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(totals).over(_preceding_rows(window)), lit(0))


def previous_row(*columns: ColumnOrName) -> WindowMeasure:
    """Return ``columns`` from the previous row, as a struct that is null only on the key's first row."""
    row = struct(*columns)
    return WindowMeasure(
        over_rows=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        over_pieces=lambda last_rows, window: lag(last_rows).over(window),
    )


def next_row(*columns: ColumnOrName) -> WindowMeasure:
    """Return ``columns`` from the next row, as a struct that is null only on the key's last row."""
    row = struct(*columns)
    return WindowMeasure(
        over_rows=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        over_pieces=lambda first_rows, window: lead(first_rows).over(window),
    )


def previous_row_where(condition: Column, *columns: ColumnOrName) -> WindowMeasure:
    """Return ``columns`` from the nearest preceding row that matches ``condition``, with unbounded lookback."""
    row = when(condition, struct(*columns))
    return WindowMeasure(
        over_rows=lambda window: last(row, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda sort_key: max_by(row, when(condition, sort_key)),
        over_pieces=lambda last_rows, window: last(last_rows, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


def row_position() -> WindowMeasure:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return WindowMeasure(
        over_rows=lambda window: row_number().over(window).cast("long"),
        summary=lambda sort_key: count("*"),
        over_pieces=_sum_preceding,
        combine=lambda chunk_value, offset: chunk_value + offset,
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum of a non-null ``value`` within the key, including the current row."""
    value = as_column(value)
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=lambda sort_key: F.sum(value),
        over_pieces=_sum_preceding,
        combine=lambda chunk_value, offset: chunk_value + offset,
    )


def key_total(value: ColumnOrName) -> WindowMeasure:
    """Return the sum of ``value`` over all rows of the key."""

    def sum_over_partition(values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    value = as_column(value)
    return WindowMeasure(
        over_rows=lambda window: sum_over_partition(value, window),
        summary=lambda sort_key: F.sum(value),
        over_pieces=sum_over_partition,
        combine=lambda chunk_value, total: total,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    The input is sampled, so it should be cheap to scan. Hot rows are checkpointed, so select only the
    columns you need. Apply expensive steps through ``transform``::

        Timeline.of(pings, ["taxi"], ["received_at", "seq"]).transform(first_arrivals).annotate(
            previous=previous_row("status")
        ).rows()
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    hot_keys: HotKeys

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] | HotKeys, order_by: Sequence[str]
    ) -> Timeline:
        """Split ``df`` into hot and non-hot rows, sampling for hot keys unless ``keys`` is already a ``HotKeys``."""
        hot_keys = keys if isinstance(keys, HotKeys) else find_hot_keys(df, keys)
        return cls(hot_keys.keys, tuple(order_by), *hot_keys.divide(df), hot_keys)

    def ordered_by(self, order_by: Sequence[str]) -> Timeline:
        """Return the timeline with a new sort order. Non-hot keys are re-sorted without a shuffle."""
        return replace(
            self.transform(lambda df: df.drop(_PIECE)), order=tuple(order_by)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a function that processes each key independently and preserves the key and sort columns.

        Hot rows are passed in unshuffled, so ``func`` must reduce them map-side before grouping, as
        aggregations and ``top_n_per_group`` do.
        """
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def annotate(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure."""
        non_hot_df = self._over_rows(self.ordinary, self.keys, measures)
        return replace(
            self,
            ordinary=non_hot_df,
            hot=None if self.hot is None else self._over_pieces(measures),
        )

    def number_runs(self, name: str, is_run_start: Column) -> Timeline:
        """Number each key's runs of consecutive rows from 1. ``is_run_start`` must be true on the key's first row."""
        return self.annotate(**{name: running_sum(is_run_start.cast("long"))})

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_PIECE))
        )

    def _over_rows(
        self, df: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: measure.over_rows(window) for name, measure in measures.items()}
        )

    def _over_pieces(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        # Chunking, windows and summaries all read these rows. Without a checkpoint, each measure would double the plan.
        df = checkpoint(self.hot)
        df = (
            df
            if _PIECE in df.columns
            else _assign_chunk_ids(df, self.hot_keys, self.order)
        )
        chunk_keys = [_PIECE, *self.keys]
        partial_df = self._over_rows(df, chunk_keys, measures)

        sort_key = struct(*self.order)
        summary_df = df.groupBy(chunk_keys).agg(
            *[m.summary(sort_key).alias(name) for name, m in measures.items()]
        )
        chunk_window = Window.partitionBy(*self.keys).orderBy(_PIECE)
        carried_df = summary_df.select(
            *[col(key).alias(f"_to_{key}") for key in chunk_keys],
            *[
                m.over_pieces(col(name), chunk_window).alias(f"_carried_{name}")
                for name, m in measures.items()
            ],
        )

        # Safe to broadcast: there is one row per chunk, and ``skew.MAX_CHUNKS`` bounds the chunk count.
        join_condition = [col(key).eqNullSafe(col(f"_to_{key}")) for key in chunk_keys]
        joined_df = partial_df.join(broadcast(carried_df), join_condition, "left")
        combined_cols = {
            name: m.combine(col(name), col(f"_carried_{name}"))
            for name, m in measures.items()
        }
        return joined_df.withColumns(combined_cols).select(partial_df.columns)


def _assign_chunk_ids(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Add a chunk id that is non-decreasing in each key's sort order and increments about once per chunk.

    Boundaries are sampled over the full sort key, including tie-breakers, so even rows with the same timestamp
    can be split. They are embedded in the plan as literals, so retried tasks see the same boundaries as other tasks.
    """
    sort_key = struct(hot_keys.key_hash.alias("_key_hash"), *order_by).alias(_POINT)
    stride = min(SAMPLES_PER_CHUNK, hot_keys.piece_rows)
    sample_df = df.select(sort_key).sample(
        fraction=stride / hot_keys.piece_rows, seed=SAMPLE_SEED
    )

    # The sample has about ``stride`` rows per chunk, and the chunk count is bounded.
    bounds_col = F.filter(
        sort_array(collect_list(_POINT)),
        lambda bound, index: index % stride == stride - 1,
    )
    (bounds,) = sample_df.select(
        F.transform(
            bounds_col, lambda bound: to_json(bound, _LOSSLESS_TIMESTAMP_OPTIONS)
        )
    ).first()
    bounds_type = ArrayType(sample_df.schema[_POINT].dataType)

    # Binary search with one projection per bit of the chunk id, which Spark compiles into a single loop body.
    df = df.select("*", sort_key, lit(0).alias(_PIECE))
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(bounds[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            bounds_type,
            _LOSSLESS_TIMESTAMP_OPTIONS,
        )
        bit_value = when(get(pivots, col(_PIECE)) <= col(_POINT), 1).otherwise(0)
        df = df.withColumn(_PIECE, col(_PIECE) * 2 + bit_value)
    return df.drop(_POINT)
