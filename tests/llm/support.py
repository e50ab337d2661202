"""Helpers for building small test corpora and checking results. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "\x00\x1c\x85\xa0 ",
    "İstanbul ΟΔΟΣ 漢字 😀 é﻿",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row words spans score node rank n verdict leaks filter_word a.b".split()
)


def generate_random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that two texts share no phrase by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. Ids start at 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return with_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def uses_python_workers(build_df: Callable[[], DataFrame]) -> bool:
    """Return whether the result, or any intermediate table written to Parquet, sends rows to Python workers."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_write:
        dfs = [build_df(), *(call.args[0]._df for call in mock_write.call_args_list)]
    return any(re.search("Python|Pandas|InArrow", get_physical_plan(df)) for df in dfs)


def compute_expected_clusters(
    neighbours: dict[int, set[int]],
) -> dict[int, tuple[int, int]]:
    """Map each node id to the lowest id in its connected component and the node's degree."""
    component_ids: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return {
        node: (component_ids[node], len(adjacent))
        for node, adjacent in neighbours.items()
    }
