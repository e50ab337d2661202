"""Property-based tests for invariants that hold for any set of pings."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from cabpulse.operators.gaps import DEFAULT_GAP, credit_gaps, minute_rollup
from tests.support import assert_same_rows, create_pings_df, collect_sorted_rows

SECONDS = st.integers(0, 12).map(lambda step: 20 * step)
PING = st.tuples(
    SECONDS,
    st.sampled_from(["A", "a", "", None]),
    SECONDS,
    st.sampled_from(["free", "off", None]),
    st.sampled_from(["north", "south", None]),
)
PINGS = st.lists(PING, min_size=20, max_size=80)

few_examples = settings(max_examples=4, deadline=None, derandomize=True)


@few_examples
@given(rows=PINGS)
def test_each_report_is_credited_once_and_gaps_sum_to_time_span(spark, rows):
    credited = collect_sorted_rows(
        credit_gaps(create_pings_df(spark, rows)).select(
            "taxi", "position", "timestamp_utc", "gap_us"
        )
    )
    report_keys = {
        (taxi, device_time) for _, taxi, device_time, *_ in rows if taxi is not None
    }
    assert Counter(row[0] for row in credited) == Counter(
        taxi for taxi, _ in report_keys
    )
    for taxi, _ in report_keys:
        _, _, timestamps, gaps = zip(*[row for row in credited if row[0] == taxi])
        assert (
            timedelta(microseconds=sum(gaps))
            == timestamps[-1] - timestamps[0] + DEFAULT_GAP
        )


@few_examples
@given(rows=PINGS, partitions=st.integers(1, 7))
def test_rollup_is_invariant_to_late_duplicates_and_partitioning(
    spark, rows, partitions
):
    duplicates = [
        (arrival_time + 20, taxi, device_time, "resent", "other")
        for arrival_time, taxi, device_time, *_ in rows
    ]
    with_duplicates_df = create_pings_df(spark, rows + duplicates).repartition(
        partitions
    )
    assert_same_rows(
        minute_rollup(with_duplicates_df), minute_rollup(create_pings_df(spark, rows))
    )
