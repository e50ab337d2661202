"""Load many slots at once, with exactly the same result as loading them sequentially.

Each load reads the state table and then upserts every taxi's closing ping into it, so slots depend on
each other, and a loop would cost several jobs and a rewrite of the state for every slot. However, a slot's
state writes are determined by only its last few pings per taxi. A replay therefore

1. selects those last pings, the *tail*, for every taxi and slot,
2. folds each taxi's tails, in slot order, into the rows that it writes to the state, and
3. gives each slot the few state rows that affect its pings, and credits all slots in parallel.

Regardless of the number of slots, the pings are scanned three times, excluding sampling, and those of non-hot
taxis are shuffled twice. A day's slots are reread only if one of its tails turns out to be too short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    get,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from cabpulse.functions.columns import bind_once
from cabpulse.functions.times import (
    DAY_US,
    time_bucket_index,
    floor_divide,
    micros_between,
)
from cabpulse.operators.gaps import CarryMode, credit_gaps, summarize_gaps
from cabpulse.operators.pings import ARRIVAL_ORDER, REPORT_KEY, filter_usable_pings
from cabpulse.operators.ranking import first_per_group, top_n_per_group
from cabpulse.operators.skew import find_hot_keys, aggregate_per_key, salted_join
from cabpulse.operators.upsert import upsert
from cabpulse.schemas import STATE_COLUMNS, STATE_KEY, STATE_VALUE_COLUMNS
from cabpulse.session import checkpoint, new_run_folder
from cabpulse.slots import SLOT_US, in_slots, collect_slots

# This many pings determine a slot's state write, unless nearly all of them are duplicates of state rows.
SHORT_TAIL_LENGTH = 6

_STATE_ROW_TYPE = "struct<timestamp_utc: timestamp, operator: string, status: string>"
_STATE_WRITE_TYPE = "struct<slot: timestamp, timestamp_utc: timestamp, operator: string, status: string>"


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying the usable ``pings`` of a set of slots from an initial ``state``."""

    pings: DataFrame
    state: DataFrame
    _folded: DataFrame

    def writes(self) -> DataFrame:
        """Return the row that each taxi writes to the state at the end of each ``slot``."""
        return self._folded.select("taxi", inline("writes")).select(
            "slot", *STATE_COLUMNS
        )

    def openings(self) -> DataFrame:
        """Return the opening state rows that can affect the result, for each taxi and ``slot`` with pings.

        These are the latest row, which precedes the first ping, and the rows within the slot's device time range,
        which a ping may duplicate. A slot gets only these, regardless of how many state rows the taxi has.
        """
        latest_rows = self._folded.select("taxi", inline("predecessors"))
        bucket = time_bucket_index("timestamp_utc", SLOT_US).alias("bucket")
        time_ranges = self.pings.groupBy("taxi", bucket, "slot").agg(
            F.min("timestamp_utc").alias("earliest"),
            F.max("timestamp_utc").alias("latest"),
        )
        hot_keys = find_hot_keys(self.state.select("taxi", bucket), ["taxi", "bucket"])
        joined = salted_join(
            _build_state_history(self.state, self.writes()).select("*", bucket),
            time_ranges,
            hot_keys,
        )
        is_inactive = (col("slot") <= col("written_in")) | (
            col("slot") > col("overwritten_in")
        )
        rows_in_range = joined.where(
            col("timestamp_utc").between(col("earliest"), col("latest"))
            & ~is_inactive.eqNullSafe(True)
        )
        return rows_in_range.select(*STATE_COLUMNS, "slot").unionByName(latest_rows)

    def credited(self) -> DataFrame:
        """Return the deduplicated pings of every slot, credited against that slot's opening state."""
        hot_keys = find_hot_keys(self.pings, ["taxi", "slot"])
        return credit_gaps(
            self.pings, self.openings(), batch_columns=["slot"], hot_keys=hot_keys
        )

    def facts(self) -> DataFrame:
        """Return the per-minute facts of every slot."""
        return summarize_gaps(self.credited(), batch_columns=["slot"])

    def final_state(self) -> DataFrame:
        """Return the state table after the last slot."""
        return update_state(self.state, self.writes())


def update_state(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert closing pings into the state in ``slot`` order.

    The state is keyed by taxi and operator, so a change of operator leaves the old row in place and
    a ping with a null operator always inserts a new row.
    """
    return upsert(
        state.select(STATE_COLUMNS), writes, STATE_KEY, STATE_VALUE_COLUMNS, ["slot"]
    )


def replay_slots(
    pings: DataFrame,
    state: DataFrame,
    carry: CarryMode = CarryMode.CREDITED,
    slots: Sequence[datetime] | None = None,
) -> ReplayResult:
    """Replay the given ``slots`` of ``pings``, by default all of them, starting from ``state``.

    For a multi-day range, the tails are written to Parquet and folded one day at a time, which bounds the
    size of each taxi's aggregated row.
    """
    if slots is None:
        slots = collect_slots(pings)
    else:
        slots, pings = sorted(slots), pings.where(in_slots(slots))
    pings = filter_usable_pings(pings)
    state = state.select(STATE_COLUMNS)
    slots_by_day = {
        day: list(group)
        for day, group in groupby(slots, lambda slot: (slot - slots[0]).days)
    } or {0: []}
    spark = pings.sparkSession
    run_dir = new_run_folder(pings.sparkSession, "replay")

    tails = aggregate_per_key(pings, ["taxi"], _get_short_tails).select(
        "slot", *ARRIVAL_ORDER, *STATE_COLUMNS
    )
    if len(slots_by_day) == 1:
        tails = tails.withColumn("day", lit(0))
    else:
        tails = tails.withColumn(
            "day", floor_divide(micros_between(lit(slots[0]), "slot"), DAY_US)
        )
        tails.write.partitionBy("day").parquet(f"{run_dir}/tails")
        tails = spark.read.schema(tails.schema).parquet(f"{run_dir}/tails")

    opening_state = state
    for day, day_slots in slots_by_day.items():
        day_inputs = tails.where(col("day") == day), pings.where(in_slots(day_slots))
        folded = _fold_day(
            *day_inputs, opening_state, carry, len(day_slots), f"{run_dir}/folded/{day}"
        )
        if day < max(slots_by_day):
            opening_state = checkpoint(
                ReplayResult(pings, opening_state, folded).final_state()
            )
    all_folded = spark.read.schema(folded.schema).parquet(
        f"{run_dir}/folded", recursiveFileLookup=True
    )
    return ReplayResult(pings, state, all_folded.where("settled"))


def _deduplicate_reports(pings: DataFrame) -> DataFrame:
    return first_per_group(pings, [*REPORT_KEY, "slot"], ARRIVAL_ORDER)


def _get_short_tails(pings: DataFrame) -> DataFrame:
    return top_n_per_group(
        _deduplicate_reports(pings),
        ["taxi", "slot"],
        list(map(desc, ARRIVAL_ORDER)),
        SHORT_TAIL_LENGTH,
    )


def _fold_day(
    tails: DataFrame,
    pings: DataFrame,
    state: DataFrame,
    carry: CarryMode,
    slot_count: int,
    output_dir: str,
) -> DataFrame:
    """Write and return one ``settled`` row per taxi. ``pings`` are read only if a short tail is insufficient."""
    state_operators = state.groupBy(*REPORT_KEY).agg(
        sort_array(collect_set(struct("operator"))).alias("holders")
    )
    folded = _fold_tails(
        tails.join(state_operators, list(REPORT_KEY), "left"), state, carry
    )
    folded.write.parquet(output_dir)
    reader = tails.sparkSession.read.schema(folded.schema)

    unsettled_taxis = reader.parquet(output_dir).where(~col("settled")).select("taxi")
    if not unsettled_taxis.isEmpty():
        # Of the pings with the same `holders`, either all or none are duplicates of the initial state, and each earlier
        # slot's write removes at most one more. So these tails always contain the last two non-duplicate pings.
        reports = _deduplicate_reports(
            salted_join(pings, unsettled_taxis, ["taxi"], "left_semi")
        )
        with_operators = reports.join(state_operators, list(REPORT_KEY), "left")
        tails = top_n_per_group(
            with_operators,
            ["taxi", "slot", "holders"],
            list(map(desc, ARRIVAL_ORDER)),
            slot_count + 1,
        )
        _fold_tails(tails, state, carry).withColumn("settled", lit(True)).write.mode(
            "append"
        ).parquet(output_dir)
    return reader.parquet(output_dir).where("settled")


def _fold_tails(tails: DataFrame, state: DataFrame, carry: CarryMode) -> DataFrame:
    """Fold each taxi's tails into its state ``writes`` and ``predecessors``, the latest state row before each slot.

    ``settled`` is false if a short tail may have been insufficient. The initial state may have any number of
    rows per taxi, so the fold uses only the latest row per operator. A tail ping's ``holders`` column lists
    the operators whose initial state rows have the same taxi and device time as the ping.
    """
    latest_state = first_per_group(state, STATE_KEY, [desc("timestamp_utc"), "status"])
    initial_rows = latest_state.groupBy("taxi").agg(
        collect_list(struct("timestamp_utc", "operator", "status")).alias("rows")
    )

    ping = struct(*ARRIVAL_ORDER, "timestamp_utc", "operator", "status", "holders")
    loads_by_taxi = (
        tails.repartition("taxi")
        .groupBy("taxi", "slot")
        .agg(sort_array(collect_list(ping), asc=False).alias("tail"))
        .groupBy("taxi")
        .agg(sort_array(collect_list(struct("slot", "tail"))).alias("loads"))
        .join(initial_rows, "taxi", "left")
    )
    initial_acc = _make_accumulator(
        rows=coalesce("rows", array().cast(f"array<{_STATE_ROW_TYPE}>")),
        writes=array().cast(f"array<{_STATE_WRITE_TYPE}>"),
        predecessors=array().cast(f"array<{_STATE_WRITE_TYPE}>"),
        settled=lit(True),
    )
    final_acc = aggregate(
        "loads", initial_acc, lambda acc, load: _apply_slot(acc, load, carry)
    )
    return loads_by_taxi.select("taxi", final_acc.alias("end")).select(
        "taxi", "end.writes", "end.predecessors", "end.settled"
    )


def _make_accumulator(
    rows: Column, writes: Column, predecessors: Column, settled: Column
) -> Column:
    """Build the fold's accumulator: the current state rows, the writes and predecessors so far, and the settled flag."""
    fields = {
        "rows": rows,
        "writes": writes,
        "predecessors": predecessors,
        "settled": settled,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _apply_slot(acc: Column, load: Column, carry: CarryMode) -> Column:
    """Apply one slot to a taxi's accumulator, using the last two pings that are not already in the state."""
    rows, writes = acc["rows"], acc["writes"]

    def update_accumulator(new_pings: Column, latest_row: Column) -> Column:
        last_ping = get(new_pings, 0)
        previous_ping = get(new_pings, 1)
        credited_status = (
            when(previous_ping.isNotNull(), previous_ping["status"])
            .when(latest_row.isNotNull(), latest_row["status"])
            .otherwise(last_ping["status"])
        )
        fields = [
            last_ping["timestamp_utc"].alias("timestamp_utc"),
            last_ping["operator"].alias("operator"),
            (
                credited_status if carry is CarryMode.CREDITED else last_ping["status"]
            ).alias("status"),
        ]
        retained_rows = F.filter(
            rows,
            lambda row: ~(row["operator"] == last_ping["operator"]).eqNullSafe(True),
        )
        settled = acc["settled"] & (
            previous_ping.isNotNull() | (size(load["tail"]) < SHORT_TAIL_LENGTH)
        )
        slot = load["slot"].alias("slot")
        predecessor = struct(
            slot,
            *[
                latest_row[name].alias(name)
                for name in ("timestamp_utc", "operator", "status")
            ],
        )
        prior_predecessors = acc["predecessors"]
        predecessors = when(
            latest_row.isNotNull(), array_append(prior_predecessors, predecessor)
        ).otherwise(prior_predecessors)
        updated_arrays = array_append(retained_rows, struct(*fields)), array_append(
            writes, struct(slot, *fields)
        )
        acc_without_write = _make_accumulator(rows, writes, predecessors, settled)
        return when(
            last_ping.isNotNull(),
            _make_accumulator(*updated_arrays, predecessors, settled),
        ).otherwise(acc_without_write)

    deduplicated_tail = F.filter(
        load["tail"], lambda ping: ~_is_in_state(ping, rows, writes)
    )
    return bind_once(
        deduplicated_tail,
        lambda new_pings: bind_once(
            _latest_state_row(rows),
            lambda latest_row: update_accumulator(new_pings, latest_row),
        ),
    )


def _is_in_state(ping: Column, rows: Column, writes: Column) -> Column:
    """Return whether a ping's device time matches a tracked state row or an initial row not yet overwritten."""

    def is_not_overwritten(initial_row: Column) -> Column:
        return ~array_contains(writes["operator"], initial_row["operator"]).eqNullSafe(
            True
        )

    is_duplicate = array_contains(
        rows["timestamp_utc"], ping["timestamp_utc"]
    ) | exists(ping["holders"], is_not_overwritten)
    return is_duplicate.eqNullSafe(True)


def _latest_state_row(rows: Column) -> Column:
    """Return the latest state row, which precedes a slot's first ping. Ties go to the lowest operator, then status."""

    def with_sort_key(row: Column) -> Column:
        return struct(
            (-unix_micros(row["timestamp_utc"])).alias("age"), row.alias("row")
        )

    return array_min(transform(rows, with_sort_key))["row"]


def _build_state_history(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Return every version of each state row, with the slots it was ``written_in`` and ``overwritten_in``, if any."""
    first_writes = writes.groupBy(*STATE_KEY).agg(F.min("slot").alias("overwritten_in"))
    next_write_slot = lead("slot").over(Window.partitionBy(*STATE_KEY).orderBy("slot"))
    write_history = writes.select(
        *STATE_COLUMNS,
        col("slot").alias("written_in"),
        when(col("operator").isNotNull(), next_write_slot).alias("overwritten_in"),
    )
    return salted_join(state, first_writes, STATE_KEY, "left").unionByName(
        write_history, allowMissingColumns=True
    )
