"""Tests for the generic upsert operator."""

from __future__ import annotations

import pytest

from cabpulse.operators.upsert import upsert
from tests.support import assert_same_rows, frame


@pytest.fixture
def target(spark):
    return frame(
        spark,
        "key string, a int, b int",
        [("old", 1, 1), ("old", 1, 9), ("idle", 7, 7), (None, 0, 0)],
    )


@pytest.fixture
def updates(spark):
    rows = [
        ("new", 4, 4, 3),
        ("old", 2, 2, 0),
        ("old", None, 5, 1),
        ("new", 3, None, 2),
    ]
    rows += [(None, 8, 8, 4), (None, 8, 8, 5)]
    return frame(spark, "key string, a int, b int, step int", rows)


UNAFFECTED_BY_LISTING = [("idle", 7, 7), (None, 0, 0), (None, 8, 8), (None, 8, 8)]


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        (["a"], [("old", None, 1), ("old", None, 9), ("new", 4, None)]),
        (["a", "b"], [("old", None, 5), ("old", None, 5), ("new", 4, 4)]),
        ([], [("old", 1, 1), ("old", 1, 9), ("new", 3, None)]),
    ],
)
def test_updates_only_listed_columns_on_conflict(target, updates, listed, expected):
    assert_same_rows(
        upsert(target, updates, ["key"], listed, ["step"]),
        expected + UNAFFECTED_BY_LISTING,
    )


@pytest.mark.parametrize(
    ("keys", "listed"), [([], ["a"]), (["key"], ["key"]), (["key"], ["missing"])]
)
def test_rejects_invalid_key_or_update_columns(target, updates, keys, listed):
    with pytest.raises(ValueError):
        upsert(target, updates, keys, listed, ["step"])
