"""Co-locate the members of each bucket in tiles whose size is bounded regardless of skew.

A hot bucket is hash-partitioned into parts. Each part forms a tile, as does each pair of parts, with one part on
each side. Any two members of a bucket are therefore paired exactly once: within a single-part tile, or on opposite
sides of a two-part tile.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import run_starts, rebatch_by_group
from quayside.operators.lookup import Lookup
from quayside.settings import Setting
from quayside.workspace import store_with_count

# A bucket with more members than this is considered hot and is split into parts of roughly this size.
TILE_ROWS = Setting("spark.quayside.llm.tileRows", 1_024)
SAMPLED_PER_TILE = 16

WHOLE, LEFT, RIGHT = range(3)
TILE_KEYS = ("bucket", "left_part", "right_part")


def with_part_counts(entries: DataFrame, member_col: str) -> DataFrame:
    """Add `n_parts`, which exceeds 1 for a hot `bucket`. It is estimated by sampling and only affects partitioning."""
    tile_rows = TILE_ROWS.get(entries.sparkSession)
    stride = math.ceil(tile_rows / SAMPLED_PER_TILE)
    n_parts = F.ceil(F.count("*") * stride / tile_rows).alias("n_parts")
    part_counts = (
        entries.filter(F.hash(member_col) % stride == 0).groupBy("bucket").agg(n_parts)
    )
    hot_buckets, n_hot = store_with_count(part_counts.filter("n_parts > 1"))
    if not n_hot:
        return entries.withColumn("n_parts", F.lit(1))
    return (
        Lookup.measured(hot_buckets, "bucket")
        .join(entries, "left", spread_by=member_col)
        .fillna({"n_parts": 1})
    )


def assign_tiles(entries: DataFrame, member_col: str) -> DataFrame:
    """Replicate each entry (one per `bucket` and member) to its tiles and add its `side`. Tiles are contiguous."""
    return (
        with_part_counts(entries, member_col)
        .withColumn("part", F.pmod(F.xxhash64(member_col), "n_parts"))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .selectExpr(
            *entries.columns,
            "least(part, other_part) AS left_part",
            "greatest(part, other_part) AS right_part",
            f"CASE WHEN part < other_part THEN {LEFT} WHEN part > other_part THEN {RIGHT} ELSE {WHOLE} END AS side",
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "side")
    )


def tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch an `assign_tiles` partition into complete tiles with per-row tile indices, skipping single-row tiles."""
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        sizes = np.diff(
            run_starts(*(batch[key].to_numpy() for key in TILE_KEYS)), append=len(batch)
        )
        if len(multirow_sizes := sizes[sizes > 1]):
            yield batch.filter(np.repeat(sizes > 1, sizes)), np.repeat(
                np.arange(len(multirow_sizes)), multirow_sizes
            )
