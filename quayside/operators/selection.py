"""Locate rows at a few ordinals in input order, without sorting or shuffling the rows."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.functions.values import quoted

# Together these limit what each pass collects to the driver: about 2 ** BUCKET_BITS counts per ordinal.
BUCKET_BITS = 11
MAX_ORDINALS = 128

MAX_PUSHDOWN_INTERVALS = 8


class Search(NamedTuple):
    """Search state: the target position has zero-based `rank` within the inclusive interval [`low`, `high`]."""

    low: int
    high: int
    rank: int

    def narrowed(self, bucket_counts: Mapping[int, int], shift: int) -> "Search":
        """Narrow the search to the target's bucket, given row counts per ``position >> shift``."""
        bucket, rank = self.low >> shift, self.rank
        while rank >= bucket_counts.get(bucket, 0):
            rank -= bucket_counts.get(bucket, 0)
            bucket += 1
        return Search(bucket << shift, ((bucket + 1) << shift) - 1, rank)


class Positions:
    """A table's `position` column: unique integers, possibly with gaps, that define the input order."""

    def __init__(self, df: DataFrame, position: str):
        self._positions = df.selectExpr(f"bigint({quoted(position)}) AS position")
        stats_df = self._positions.selectExpr(
            "count(*)", "count(position)", "min(position)", "max(position)"
        )
        [[self.n_rows, n_positions, self._lowest, self._highest]] = stats_df.collect()
        if n_positions < self.n_rows:
            raise ValueError(
                f"{position} can't give the input order: it is null in some rows."
            )

    def at(self, ordinals: Sequence[int]) -> list[int]:
        """Return the positions of the rows at the given zero-based `ordinals`.

        Uses radix selection: each pass counts rows per bucket of positions, and the next splits only the
        buckets containing a requested ordinal. Later passes skip most of a table that is stored in input order.
        """
        if len(ordinals) > MAX_ORDINALS or not all(
            0 <= ordinal < self.n_rows for ordinal in ordinals
        ):
            raise ValueError(
                f"Up to {MAX_ORDINALS} places from 0 to {self.n_rows - 1} can be looked up."
            )
        searches = [
            Search(self._lowest, self._highest, ordinal) for ordinal in ordinals
        ]
        while searches and (
            remaining_bits := (searches[0].high - searches[0].low).bit_length()
        ):
            remaining_passes = math.ceil(remaining_bits / BUCKET_BITS)
            shift = remaining_bits - math.ceil(remaining_bits / remaining_passes)
            buckets_df = self._positions.filter(
                _interval_predicate(searches)
            ).selectExpr(f"position >> {shift} AS bucket")
            if shift:
                bucket_counts = dict(buckets_df.groupBy("bucket").count().collect())
            else:
                bucket_counts = Counter(position for [position] in buckets_df.collect())
            searches = [search.narrowed(bucket_counts, shift) for search in searches]
        return [search.low for search in searches]


def _interval_predicate(searches: Sequence[Search]) -> str:
    """Build a SQL predicate matching any search interval. Distinct intervals must be equal-width buckets.

    A few intervals use range predicates, which allow pushdown. With many, that filter would cost more than the scan.
    """
    intervals = sorted({(search.low, search.high) for search in searches})
    if len(intervals) <= MAX_PUSHDOWN_INTERVALS:
        return " OR ".join(
            f"position >= {low}L AND position <= {high}L" for low, high in intervals
        )
    shift = (searches[0].high - searches[0].low).bit_length()
    return f"(position >> {shift}) IN ({', '.join(f'{low >> shift}L' for low, _ in intervals)})"
