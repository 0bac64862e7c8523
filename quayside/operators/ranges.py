"""Window functions over groups that are too large for one task.

Spark sends each window partition to a single task, or the whole table if the window is unpartitioned.
This module samples the sort keys to range-partition the rows evenly, one range per task. The window runs within
each range, and groups that span a boundary are completed from a summary of their other ranges (row counts,
sums and trailing rows). If every group fits in a range, it falls back to a regular window.

Range boundaries are literals in the plan, so a retried task assigns every row to the same range. They affect
only load balancing: any boundaries give the same result. Each boundary splits at most one group,
so there are at most two summaries per range, which makes them safe to broadcast.

Windows over the same rows can share a `Tally`, which provides boundaries and range sizes without another scan.

Intermediate DataFrames carry these helper columns:

- `_key`: a struct of the group and order columns (with a tally, the block), compared against the boundaries.
- `_range`: the number of boundaries below the key, used as the row's partition ID.
- `_span`: an ID for the row's group if that group spans a boundary.
- `_others`: the cross-range summary of such a group; null for a group contained in one range.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.values import ColumnOrName, literal_array, quoted
from quayside.operators.search import (
    encode_boundary,
    count_boundaries_below,
    boundary_array,
)
from quayside.settings import TASK_MAX_ROWS, TASK_MIN_ROWS

MAX_RANGES = 32_768
MAX_SAMPLE_ROWS = 1_000_000
SAMPLES_PER_RANGE = 100
RANGES_PER_CORE = 2
BLOCKS_PER_RANGE = 8
MAX_TALLY_ROWS = 8 * MAX_RANGES

# The `_span` value for rows whose group is not split by a boundary.
_UNSPLIT = -1
_FRAMES = {
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "through": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "total": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


@dataclass(frozen=True)
class Tally:
    """Row counts per group and block, where a block is a small contiguous interval of the sort order.

    `rows` holds the block ID in the column named by `block`. Group keys must be non-null integers. `counts` is
    None if it could be too large to collect; each window then does its own sampling and counting.
    """

    rows: DataFrame
    block: str
    counts: Sequence[Row] | None

    @classmethod
    def of_order(
        cls,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        n_rows: int,
        by: Sequence[str] = (),
        n_groups: int = 1,
    ) -> "Tally":
        """Build a tally for an arbitrary sort order, using sampled block boundaries."""
        block_col = _unique_block_column_name(df)
        window = RangedWindow(df, order_by, n_rows=n_rows, finer=BLOCKS_PER_RANGE)
        return cls._counted(
            window.with_range(block_col), block_col, window.n_ranges, by, n_groups
        )

    @classmethod
    def of_positions(
        cls,
        df: DataFrame,
        position_col: str,
        n_positions: int,
        by: Sequence[str] = (),
        n_groups: int = 1,
    ) -> "Tally":
        """Build a tally without sampling, by bucketing `position_col` (0 up to `n_positions`, gaps allowed)."""
        n_blocks = min(
            _count_ranges(df.sparkSession, n_positions) * SAMPLES_PER_RANGE, MAX_RANGES
        )
        block_col = _unique_block_column_name(df)
        block_id = F.expr(f"{quoted(position_col)} div {n_positions // n_blocks + 1}")
        return cls._counted(
            df.withColumn(block_col, block_id), block_col, n_blocks, by, n_groups
        )

    @classmethod
    def _counted(
        cls,
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        by: Sequence[str],
        n_groups: int,
    ) -> "Tally":
        should_collect = n_blocks > 1 and n_blocks * n_groups <= MAX_TALLY_ROWS
        return cls(
            df,
            block_col,
            (
                df.groupBy(*map(quoted, by), block_col).count().collect()
                if should_collect
                else None
            ),
        )

    def sizes(self, columns: Sequence[str]) -> Counter[tuple]:
        """Return row counts grouped by `columns`, a subset of the group and block columns."""
        sizes = Counter()
        for row in self.counts:
            sizes[tuple(row[name] for name in columns)] += row[-1]
        return sizes


class RangedWindow:
    """A range-partitioned window over each `by` group (or the whole table), sorted ascending by `order_by`.

    `order_by` must end in a tiebreaker column that distinguishes different rows. Construction counts and samples
    `df`; evaluation takes one more full scan and one or two key-only scans. Materialize `df` first if it
    is expensive to compute, and pass `n_rows` if it is known. Given a `tally` whose block IDs increase with
    `order_by`, row numbering scans `df` only once. `finer` divides the size of sampled ranges by that factor.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        by: Sequence[str] = (),
        n_rows: int | None = None,
        tally: Tally | None = None,
        finer: int = 1,
    ):
        self._computed = {
            f"_order{i}": key
            for i, key in enumerate(order_by)
            if not isinstance(key, str)
        }
        self._columns = [quoted(name) for name in df.columns]
        self._by = [quoted(name) for name in by]
        self._order_by = [
            quoted(key) if isinstance(key, str) else f"_order{i}"
            for i, key in enumerate(order_by)
        ]
        if tally and tally.counts is not None:
            block_sizes = tally.sizes([*by, tally.block])
            self._cut_by = [*self._by, tally.block]
            self.n_rows = block_sizes.total()
            self._cuts, self._rows_to_cuts = _pack_blocks_into_ranges(
                block_sizes, _rows_per_range(df.sparkSession, self.n_rows)
            )
        else:
            self._cut_by = self._by + self._order_by
            self.n_rows = df.count() if n_rows is None else n_rows
            self._cuts = self._choose_cuts(df, finer)
            self._rows_to_cuts = None
        self.n_ranges = len(self._cuts) + 1
        ranged_df = count_boundaries_below(
            self._with_key(df), "_key", self._cuts, "_range"
        )
        self._rows = self._with_span(ranged_df, self._by, "_span")

    @property
    def has_hot_key(self) -> bool:
        """Whether duplicates of one row exceed a range. Boundaries cannot split them, so deduplicate first."""
        return len(set(self._cuts)) < len(self._cuts)

    def with_range(self, output_col: str) -> DataFrame:
        """Add the row's range ID as `output_col`, without a shuffle."""
        return self._rows.select(*self._columns, F.col("_range").alias(output_col))

    def numbered(self, output_col: str) -> DataFrame:
        """Add the row's zero-based ordinal within its group as `output_col`.

        Without groups, the result is also globally sorted across partitions.
        """
        if self._rows_to_cuts:
            lower_index = F.expr("_range - 1")
            offset = F.get(literal_array(self._rows_to_cuts, "bigint"), lower_index)
            if self._by:
                offset = F.when(
                    F.get(self._cut_groups(self._rows, self._by), lower_index)
                    == _sort_key_struct(self._by),
                    offset,
                )
            ordinal = F.coalesce(offset, F.lit(0)) + F.col("_in_range")
            return self._number_in_range(self._rows).select(
                *self._columns, ordinal.alias(output_col)
            )
        if self._cuts and not self._by:
            range_sizes = dict(self._rows.groupBy("_range").count().collect())
            offsets = accumulate(
                (range_sizes.get(index, 0) for index in range(len(self._cuts))),
                initial=0,
            )
            ordinal = F.get(
                literal_array(list(offsets), "bigint"), F.col("_range")
            ) + F.col("_in_range")
            return self._number_in_range(self._rows).select(
                *self._columns, ordinal.alias(output_col)
            )
        numbered_df = self._with_sums(self._number_in_range(self._rows))
        return numbered_df.selectExpr(
            *self._columns,
            f"{_preceding_total_sql('rows')} + _in_range AS {output_col}",
        )

    def at(
        self, ordinals_fn: Callable[[Column], Column], ordinal_col: str, size_col: str
    ) -> DataFrame:
        """Return the rows at the requested ordinals, adding `ordinal_col` and the group size as `size_col`.

        `ordinals_fn` maps a group's size to an array of ordinals to select. For a split group, only the
        ranges containing a requested ordinal are shuffled and sorted.
        """
        start, end, total = (
            F.col(f"_others.rows_{frame_name}") for frame_name in _FRAMES
        )
        contains_ordinal = F.exists(
            ordinals_fn(total), lambda ordinal: (start <= ordinal) & (ordinal < end)
        )
        return (
            self._number_in_range(self._with_sums(self._rows, wanted=contains_ordinal))
            .selectExpr(
                *self._columns,
                f"{_preceding_total_sql('rows')} + _in_range AS {ordinal_col}",
                f"{self._size()} AS {size_col}",
            )
            .filter(F.array_contains(ordinals_fn(F.col(size_col)), F.col(ordinal_col)))
        )

    def accumulated(self, amount: str, output_col: str) -> DataFrame:
        """Add `output_col`, a struct of the ordinal (`place`), `running` sum of `amount` and group `total`.

        Amounts must be non-negative. Floating-point addition is order-dependent, so the running sum is clamped
        to its range's summary: it never decreases at a boundary and ends exactly at the total.
        """
        ordinal = f"{_preceding_total_sql('rows')} + row_number() {self._over()} - 1"
        running_sum = f"least({_preceding_total_sql('amount')} + sum({amount}) {self._over('through')}, _others.amount_through)"
        running_sum = (
            f"if({ordinal} = {self._size()} - 1, {self._total(amount)}, {running_sum})"
        )
        return self._with_sums(self._spread(self._rows), amount).selectExpr(
            *self._columns,
            f"struct({ordinal} AS place, {running_sum} AS running, {self._total(amount)} AS total) AS {output_col}",
        )

    def ranked(self, amount: str, output_col: str) -> DataFrame:
        """Add `output_col`, a struct of the row's `rank`, the group `size` and the group `total` of `amount`.

        Rows that differ only in the last `order_by` column share a rank. That column can still distribute
        many tied rows over several ranges, so ties in earlier ranges are counted and subtracted.
        """
        rank_cols = self._order_by[:-1]
        tie_spans_df = self._with_span(self._rows, self._by + rank_cols, "_tie")
        ranked_df = self._with_sums(self._spread(tie_spans_df), amount)
        rank = (
            f"{_preceding_total_sql('rows')} + rank() {self._over(order_by=rank_cols)}"
        )
        if self._cuts:
            tie_offsets_df = _compute_range_offsets(tie_spans_df, "_tie").selectExpr(
                "_tie", "_range", "_others.rows_before AS _ties_before"
            )
            ranked_df = ranked_df.join(
                F.broadcast(tie_offsets_df), ["_tie", "_range"], "left"
            )
            rank += " - coalesce(_ties_before, 0)"
        return ranked_df.selectExpr(
            *self._columns,
            f"struct({rank} AS rank, {self._size()} AS size, {self._total(amount)} AS total) AS {output_col}",
        )

    def with_history(
        self, columns: Sequence[str], length: int, output_col: str
    ) -> DataFrame:
        """Add `output_col`, an array of `columns` from up to `length` preceding rows in the group, oldest first."""

        def tail_sql(array_sql: str) -> str:
            return f"slice({array_sql}, greatest(size({array_sql}) - {length - 1}, 1), {length})"

        entry = f"struct({', '.join(map(quoted, columns))})"
        trailing_frame = f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
        history_df = self._spread(self._rows).selectExpr(
            "*", f"collect_list({entry}) {self._over(trailing_frame)} AS {output_col}"
        )
        if not self._cuts:
            return history_df.select(*self._columns, output_col)

        descending_window = (
            f"PARTITION BY _range, _span ORDER BY {' DESC, '.join(self._order_by)} DESC"
        )
        preceding_entries = f"flatten(collect_list(ending) OVER (PARTITION BY _span ORDER BY _range {trailing_frame}))"
        prior_history_df = (
            self._rows.filter(f"_span <> {_UNSPLIT}")
            .selectExpr(
                "_span",
                "_range",
                f"{entry} AS entry",
                f"row_number() OVER ({descending_window}) AS age",
            )
            .filter(f"age <= {length}")
            .groupBy("_span", "_range")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(age, entry)), false).entry AS ending"
                )
            )
            .selectExpr(
                "_span", "_range", f"{tail_sql(preceding_entries)} AS _inherited"
            )
        )
        return history_df.join(
            F.broadcast(prior_history_df), ["_span", "_range"], "left"
        ).selectExpr(
            *self._columns,
            f"coalesce({tail_sql(f'concat(_inherited, {output_col})')}, {output_col}) AS {output_col}",
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._computed).withColumn(
            "_key", _sort_key_struct(self._cut_by)
        )

    def _choose_cuts(self, df: DataFrame, finer: int) -> list[str]:
        """Pick evenly spaced boundaries from a bounded sample, or none if every sampled group fits in a range."""
        n_ranges = _count_ranges(df.sparkSession, self.n_rows)
        if n_ranges <= 1:
            return []
        n_samples = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLE_ROWS, self.n_rows)
        keys_df = self._with_key(df.sample(n_samples / self.n_rows, seed=0)).select(
            "_key"
        )
        sample = [
            key
            for [key] in keys_df.orderBy("_key")
            .limit(2 * n_samples)
            .select(encode_boundary("_key"))
            .collect()
        ]
        group_sizes = Counter(_boundary_prefix(key, len(self._by)) for key in sample)
        if all(size * n_ranges <= len(sample) for size in group_sizes.values()):
            return []
        n_partitions = min(n_ranges * finer, MAX_RANGES)
        return [
            sample[len(sample) * index // n_partitions]
            for index in range(1, n_partitions)
        ]

    def _cut_groups(self, df: DataFrame, group_cols: Sequence[str]) -> Column:
        """Return an array of each boundary's values for `group_cols`, a prefix of the sort key."""
        return boundary_array(
            self._cuts, StructType(df.schema["_key"].dataType.fields[: len(group_cols)])
        )

    def _with_span(
        self, df: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add `output_col`, an ID for the row's group (`group_cols`, a sort key prefix) if it spans a boundary.

        Only the lower and upper boundaries of the row's own range need to be checked.
        """
        if not self._cuts:
            return df.withColumn(output_col, F.lit(_UNSPLIT))
        id_by_group = {}
        span_ids = [
            id_by_group.setdefault(
                _boundary_prefix(boundary, len(group_cols)), len(id_by_group)
            )
            for boundary in self._cuts
        ]
        boundary_spans = literal_array(span_ids, "int")
        boundary_groups = self._cut_groups(df, group_cols)
        matching_spans = [
            F.when(
                F.get(boundary_groups, index) == _sort_key_struct(group_cols),
                F.get(boundary_spans, index),
            )
            for index in (F.expr("_range - 1"), F.expr("_range"))
        ]
        return df.withColumn(output_col, F.coalesce(*matching_spans, F.lit(_UNSPLIT)))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per range."""
        if self._cuts:
            return df.repartitionById(len(self._cuts) + 1, "_range")
        # Unsplit groups use the window's own shuffle. An unsplit table was counted and fits in one small range.
        return (
            df
            if self._by
            else df.repartition(1).withColumn("_range", F.spark_partition_id())
        )

    def _number_in_range(self, df: DataFrame) -> DataFrame:
        """Add `_in_range`, the row's zero-based ordinal within its group and range."""
        if self._by:
            return self._spread(df).selectExpr(
                "*", f"row_number() {self._over()} - 1 AS _in_range"
            )
        # A plain sort is about twice as fast as a window. The ID's low 33 bits are the row index in the partition.
        sorted_df = self._spread(df).sortWithinPartitions(*self._order_by)
        return sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() & {2**33 - 1} AS _in_range"
        )

    def _with_sums(
        self, df: DataFrame, amount: str = "0", wanted: Column | None = None
    ) -> DataFrame:
        """Add `_others` from `_compute_range_offsets`, pruning ranges of split groups where `wanted` is false."""
        if not self._cuts:
            fields = ", ".join(
                f"{measure}_{frame_name}: bigint"
                for measure in ("rows", "amount")
                for frame_name in _FRAMES
            )
            return df.selectExpr("*", f"cast(NULL AS struct<{fields}>) AS _others")
        offsets_df = _compute_range_offsets(self._rows, "_span", amount)
        if wanted is None:
            return df.join(F.broadcast(offsets_df), ["_span", "_range"], "left")
        flagged_df = offsets_df.withColumn("_wanted", F.isnull("_others") | wanted)
        return df.join(F.broadcast(flagged_df), ["_span", "_range"], "left").filter(
            "_wanted IS NOT FALSE"
        )

    def _over(self, frame: str = "", order_by: Sequence[str] = ()) -> str:
        """Build an OVER clause partitioned by group and range. `frame` is a SQL frame or a `_FRAMES` key."""
        partition_sql = ", ".join([*self._by, "_range"])
        order_sql = ", ".join(order_by or self._order_by)
        return f"OVER (PARTITION BY {partition_sql} ORDER BY {order_sql} {_FRAMES.get(frame, frame)})"

    def _size(self) -> str:
        return f"coalesce(_others.rows_total, count(*) {self._over('total')})"

    def _total(self, amount: str) -> str:
        return f"coalesce(_others.amount_total, sum({amount}) {self._over('total')})"


def _rows_per_range(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per task for a table of `n_rows` rows."""
    even_split_rows = math.ceil(
        n_rows / (RANGES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    target_rows = min(
        max(even_split_rows, TASK_MIN_ROWS.get(spark)), TASK_MAX_ROWS.get(spark)
    )
    return max(target_rows, math.ceil(n_rows / MAX_RANGES))


def _count_ranges(spark: SparkSession, n_rows: int) -> int:
    return max(math.ceil(n_rows / _rows_per_range(spark, n_rows)), 1)


def _pack_blocks_into_ranges(
    block_sizes: Mapping[tuple, int], max_rows: int
) -> tuple[list[str], list[int]]:
    """Return range boundaries between (group, block) keys, and each boundary's row offset within its group.

    Each range holds at most `max_rows` rows, unless it consists of a single block.
    """
    boundaries, offsets = [], []
    previous_key, range_size, group_sizes = None, 0, Counter()
    for key, size in sorted(block_sizes.items()):
        if previous_key and range_size + size > max_rows:
            boundaries.append(
                json.dumps(
                    {f"k{index}": value for index, value in enumerate(previous_key)}
                )
            )
            offsets.append(group_sizes[previous_key[:-1]])
            range_size = 0
        previous_key = key
        range_size += size
        group_sizes[key[:-1]] += size
    return boundaries, offsets


def _unique_block_column_name(df: DataFrame) -> str:
    """Return a block column name that does not collide with an existing column."""
    name = "_block"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _compute_range_offsets(
    df: DataFrame, span_col: str, amount: str = "0"
) -> DataFrame:
    """Compute `_others` per range of each split group: preceding, cumulative and total row counts and amounts."""
    fields = ", ".join(
        f"sum(range_{measure}) OVER (PARTITION BY {span_col} ORDER BY _range {frame}) AS {measure}_{frame_name}"
        for measure in ("rows", "amount")
        for frame_name, frame in _FRAMES.items()
    )
    return (
        df.groupBy(span_col, "_range")
        .agg(F.expr("count(*) AS range_rows"), F.expr(f"sum({amount}) AS range_amount"))
        .selectExpr(
            span_col,
            "_range",
            f"if({span_col} = {_UNSPLIT}, NULL, struct({fields})) AS _others",
        )
    )


def _preceding_total_sql(measure: str) -> str:
    return f"coalesce(_others.{measure}_before, 0)"


def _sort_key_struct(columns: Sequence[str]) -> Column:
    """Build a struct whose ordering matches an ascending sort on `columns`."""
    return F.expr(
        f"struct({', '.join(f'{column} AS k{index}' for index, column in enumerate(columns))})"
    )


def _boundary_prefix(boundary: str, n_columns: int) -> tuple:
    key = json.loads(boundary, parse_float=Decimal)
    return tuple(key.get(f"k{index}") for index in range(n_columns))
