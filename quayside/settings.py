"""Size limits that can be tuned per cluster through the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FILE_OPEN_COST = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class Setting:
    """An integer setting that affects how work is partitioned but never changes results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Bounds on the rows per task when a large group is range-partitioned or salted.
TASK_MIN_ROWS = Setting("spark.quayside.task.minRows", 10_000)
TASK_MAX_ROWS = Setting("spark.quayside.task.maxRows", 4_000_000)

# A computed lookup table uses a broadcast join up to this measured size and a shuffle join above it.
BROADCAST_MAX_BYTES = Setting("spark.quayside.broadcast.maxBytes", 32 * MIB)

# A CSV file up to this size is read as one split. Larger files are read in parallel, in splits a quarter this size.
CSV_SPLIT_BYTES = Setting("spark.quayside.csv.pieceBytes", 8 * MIB)

# Opening a CSV file costs about as much as parsing this many bytes. Spark packs files into partitions largest
# first, so its much higher default, intended for plain scans, would assign most of the data to the first task.
CSV_OPEN_COST_BYTES = Setting("spark.quayside.csv.openCostBytes", 8 * 1024)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration with `values`, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def cap_at_core_count(spark: SparkSession, key: str) -> dict[str, int]:
    """Return an override capping a task-count setting at the core count, for when task startup cost dominates."""
    return {key: min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)}
