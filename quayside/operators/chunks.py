"""Split a table into consecutive chunks of rows in input order.

With N rows and k chunks, chunks 1 to k-1 hold floor(N / k) rows each and chunk k holds the rest. A chunk
is a row label, independent of Spark partitions, so four chunks can still be processed by thousands
of parallel tasks.
"""

from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import (
    descending_sort_keys,
    literal_array,
    nan_to_null,
    quoted,
)
from quayside.operators.lookup import Lookup
from quayside.operators.ordering import row_ordinal, sort_desc
from quayside.operators.ranges import RangedWindow, Tally
from quayside.operators.search import count_boundaries_below
from quayside.operators.selection import MAX_ORDINALS, Positions
from quayside.workspace import store_with_count

CHUNK = "chunk_id"
CHUNK_POS = "chunk_pos"
SEGMENT_START = "stretch_start"


def check_chunk_count(n_chunks: int) -> None:
    if n_chunks < 1:
        raise ValueError(f"The number of chunks must be at least 1, got {n_chunks}.")


def chunk_boundaries(n_rows: int, n_chunks: int) -> list[int]:
    """Return the starting ordinal of each chunk after the first."""
    return [index * (n_rows // n_chunks) for index in range(1, n_chunks)]


def chunk_id_at(ordinal: str, n_rows: int, n_chunks: int) -> Column:
    """Return the 1-based chunk id for the gapless row `ordinal` in a table of `n_rows` rows."""
    check_chunk_count(n_chunks)
    if n_rows < n_chunks:
        return F.lit(n_chunks)
    return F.expr(
        f"cast(least(`{ordinal}` div {n_rows // n_chunks} + 1, {n_chunks}) AS int)"
    )


def chunk_assign(
    df: DataFrame, n_chunks: int, position: str, name: str = "row_id"
) -> DataFrame:
    """Add a gapless ordinal column `name` and a `chunk_id` to each row."""
    check_chunk_count(n_chunks)
    window = RangedWindow(df, [position])
    return window.numbered(name).withColumn(
        CHUNK, chunk_id_at(name, window.n_rows, n_chunks)
    )


def with_segment_start(
    df: DataFrame, position: str, get_boundaries: Callable[[int], Iterable[int]]
) -> tuple[DataFrame, int]:
    """Add `stretch_start`, the row's ordinal rounded down to a boundary or to 0; also return the row count.

    `get_boundaries` maps the row count to the ordinals at which segments start. To avoid numbering every
    row, only the positions at the boundaries are looked up, and rows are compared with them without a shuffle.
    With more than `MAX_ORDINALS` boundaries, every row is numbered and starts its own segment.
    """
    positions = Positions(df, position)
    starts = sorted(
        {
            ordinal
            for ordinal in get_boundaries(positions.n_rows)
            if 0 < ordinal < positions.n_rows
        }
    )
    if len(starts) > MAX_ORDINALS:
        return RangedWindow(df, [position]).numbered(SEGMENT_START), positions.n_rows
    boundaries = [str(last) for last in positions.at([start - 1 for start in starts])]
    start = F.get(literal_array([0, *starts], "bigint"), F.col(SEGMENT_START))
    return (
        count_boundaries_below(df, position, boundaries, SEGMENT_START).withColumn(
            SEGMENT_START, start
        ),
        positions.n_rows,
    )


def with_chunks(df: DataFrame, n_chunks: int, position: str) -> DataFrame:
    """Add the same `chunk_id` as `chunk_assign` but no ordinal, which avoids shuffling the rows."""
    check_chunk_count(n_chunks)
    segmented_df, n_rows = with_segment_start(
        df, position, lambda n: chunk_boundaries(n, n_chunks)
    )
    return segmented_df.withColumn(
        CHUNK, chunk_id_at(SEGMENT_START, n_rows, n_chunks)
    ).drop(SEGMENT_START)


def chunk_group_mean(chunked_df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute `mean_value` per chunk and non-null key, plus `n_values` for weighting the means when merging."""
    key = quoted(key)
    value_or_null = nan_to_null(quoted(value))
    return (
        chunked_df.filter(F.isnotnull(key))
        .groupBy(CHUNK, key)
        .agg(
            F.count(value_or_null).alias("n_values"),
            F.avg(value_or_null).alias("mean_value"),
        )
    )


def mean_of_chunk_means(chunked_df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the unweighted mean of each key's chunk means, over the `n_chunks` chunks where it has a value.

    This is not the true mean: chunks holding [10, 20] and [90] give 52.5, not 40.
    """
    return (
        chunk_group_mean(chunked_df, key, value)
        .groupBy(quoted(key))
        .agg(
            F.count("mean_value").cast("int").alias("n_chunks"),
            F.avg("mean_value").alias("mean_of_means"),
        )
    )


def tally_values(
    chunked_df: DataFrame, value: str, position: str, n_rows: int, n_chunks: int
) -> Tally:
    """Sample and count once, for reuse by `sort_within_chunks` on the tally's rows and by the subsequent merge."""
    return Tally.of_order(
        chunked_df,
        [*descending_sort_keys(quoted(value)), position],
        n_rows,
        [CHUNK],
        n_chunks,
    )


def sort_within_chunks(
    chunked_df: DataFrame,
    value: str,
    position: str,
    n_rows: int | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Add `chunk_pos`, each row's ordinal within its chunk by descending `value`."""
    return sort_desc(chunked_df, value, position, CHUNK_POS, [CHUNK], n_rows, tally)


def merge_sorted_chunks(
    chunked_df: DataFrame,
    value: str,
    name: str,
    n_rows: int | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Merge the materialized output of `sort_within_chunks`, prepending the global ordinal column `name`.

    Ties are broken by chunk order. Each task merges one range of values from all chunks.
    """
    return row_ordinal(
        chunked_df,
        [*descending_sort_keys(quoted(value)), CHUNK, CHUNK_POS],
        name,
        n_rows=n_rows,
        tally=tally,
    )


def concatenate_chunks(
    chunked_df: DataFrame, name: str, tally: Tally | None = None
) -> DataFrame:
    """Concatenate the chunks in order, prepending the global ordinal column `name`.

    The input must be materialized and have a gapless `chunk_pos`. A `tally` by chunk skips the counting pass.
    """
    if tally and tally.counts is not None:
        chunk_sizes = tally.sizes([CHUNK])
        [last_chunk] = max(chunk_sizes, default=[1])
        offsets = accumulate(
            (chunk_sizes[(chunk,)] for chunk in range(1, last_chunk)), initial=0
        )
        ordinal = F.get(
            literal_array(list(offsets), "bigint"), F.col(CHUNK) - 1
        ) + F.col(CHUNK_POS)
        return chunked_df.select(ordinal.alias(name), *map(quoted, chunked_df.columns))
    sizes_df, n_chunks = store_with_count(
        chunked_df.groupBy(CHUNK).agg(F.count("*").alias("n_rows"))
    )
    cumulative_df = RangedWindow(sizes_df, [CHUNK], n_rows=n_chunks).accumulated(
        "n_rows", "sum"
    )
    offset_lookup = Lookup.measured(
        cumulative_df.selectExpr(CHUNK, f"sum.running - n_rows AS {name}"), CHUNK
    )
    numbered_df = offset_lookup.join(
        chunked_df, "inner", spread_by=CHUNK_POS
    ).withColumn(name, F.col(name) + F.col(CHUNK_POS))
    return numbered_df.select(name, *map(quoted, chunked_df.columns))
