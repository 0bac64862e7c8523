"""Row numbering, sorting and top-k selection.

DataFrames are unordered, so input order is given by a `position` column of unique integers that may
have gaps. It also breaks ties between equal values, which makes every result here deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import ColumnOrName, descending_sort_keys, quoted
from quayside.operators.ranges import RangedWindow, Tally
from quayside.operators.selection import Positions


def row_ordinal(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "row_id",
    by: Sequence[str] = (),
    n_rows: int | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Prepend a gapless, 0-based ordinal column, numbered over the whole table or within each `by` group.

    Passing `n_rows` skips the counting pass, and with a `tally` the rows are scanned only once.
    """
    if name in df.columns:
        raise ValueError(f"The table already has a column {name!r}.")
    return (
        RangedWindow(df, order_by, by, n_rows, tally)
        .numbered(name)
        .select(name, *map(quoted, df.columns))
    )


def row_slice(
    df: DataFrame, start: int, stop: int, position: str, name: str = "row_id"
) -> DataFrame:
    """Return the rows with ordinals in [`start`, `stop`), with the ordinal as the first column."""
    return relative_slice(df, lambda n_rows: (start, stop), position, name)


def relative_slice(
    df: DataFrame,
    get_bounds: Callable[[int], tuple[int, int]],
    position: str,
    name: str = "row_id",
) -> DataFrame:
    """Return the `row_slice` whose start and stop `get_bounds` computes from the row count."""
    positions = Positions(df, position)
    start, stop = get_bounds(positions.n_rows)
    start = max(start, 0)
    stop = min(stop, positions.n_rows)
    in_slice = (
        F.col(position).between(*positions.at([start, stop - 1]))
        if start < stop
        else F.lit(False)
    )
    numbered_df = row_ordinal(
        df.filter(in_slice), [position], name, n_rows=max(stop - start, 0)
    )
    return numbered_df.withColumn(name, F.col(name) + start)


def sort_desc(
    df: DataFrame,
    value: str,
    position: str,
    name: str = "sort_pos",
    by: Sequence[str] = (),
    n_rows: int | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Number all rows by descending `value`, with missing values last.

    Without `by`, files written from the result are also in this order.
    """
    return row_ordinal(
        df, [*descending_sort_keys(quoted(value)), position], name, by, n_rows, tally
    )


def first_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows of the table, or of each `by` group, with the ordinal as the first column.

    Each task keeps only its first `n` rows per group before the shuffle, so hot groups don't cause skew.
    Spark applies this optimization up to a configured threshold; a larger `n` falls back to numbering all rows.
    """
    if n < 0:
        raise ValueError(f"The number of rows must not be negative, got {n}.")
    if not _fits_window_group_limit(df, n):
        return row_ordinal(df, order_by, name, by).filter(F.col(name) < n)
    if by:
        numbered_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return numbered_df.filter(f"{name} <= {n}").selectExpr(
            f"{name} - 1L AS {name}", *map(quoted, df.columns)
        )
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr(
        f"monotonically_increasing_id() AS {name}", *map(quoted, df.columns)
    )


def head_n(df: DataFrame, n: int, position: str, name: str = "head_pos") -> DataFrame:
    """Return the first `n` rows in input order."""
    return first_rows(df, [position], n, name)


def top_k(
    df: DataFrame,
    value: str,
    k: int,
    position: str,
    name: str = "sort_pos",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows of `sort_desc` without a full sort. Ties at the cutoff add no extra rows."""
    return first_rows(df, [*descending_sort_keys(quoted(value)), position], k, name, by)


def _fits_window_group_limit(df: DataFrame, n: int) -> bool:
    return (
        0
        <= n
        <= int(
            df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    )
