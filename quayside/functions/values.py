"""Column expressions for numeric values. Null and NaN are both treated as missing; infinities are valid values."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. CSV headers may contain spaces, dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array that adds a single literal to the query plan, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced repeatedly or inside an array lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Aggregates skip null but propagate NaN, and NaN sorts above every number."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def is_positive_finite(value: ColumnOrName) -> Column:
    """Check whether the value is positive and finite, and therefore has a finite logarithm."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def finite_exp(exponent: ColumnOrName) -> Column:
    """Return the exponential, clamped to a finite positive double. Nulls are preserved."""
    return F.when(
        F.isnotnull(exponent),
        F.exp(F.greatest(F.least(exponent, F.lit(709)), F.lit(-708))),
    )


def descending_sort_keys(value: ColumnOrName) -> list[Column]:
    """Return keys whose ascending order sorts the value descending, with missing values tied last.

    Spark sorts mostly by the first key's prefix. The second key breaks ties between integers beyond double precision.
    """
    negated = F.negative(nan_to_null(value))
    return [F.coalesce(negated.cast("double"), F.lit(float("nan"))), negated]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-missing values, returning 0 if there are none."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, as an exact decimal with six places."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
