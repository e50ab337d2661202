"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, to_json, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``, which may reference it many times.

    Spark does not apply common subexpression elimination inside lambdas or conditional branches.
    """
    return transform(array(expr), lambda x: func(x))[0]


def is_truthy(col: ColumnOrName) -> Column:
    """Convert a JSON value (a variant) to a boolean.

    Missing, null, false, zero and the empty string are false. Everything else is true, including the
    strings "false" and "0", because the registry sets a flag by populating the field with any value.
    """
    json_str = coalesce(to_json(col), lit("null"))
    return ~(
        json_str.isin("null", "false", '""')
        | json_str.try_cast("double").eqNullSafe(0.0)
    )
