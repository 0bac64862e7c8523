"""Column-level data profiling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array
from quayside.settings import SHUFFLE_PARTITIONS, TASK_MAX_ROWS, configured
from quayside.workspace import checkpointed


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's `n_rows` and the column's `n_missing` and exact `n_distinct`.

    Values are scanned once. Each cell is unpivoted into a narrow row with one slot per data type, so values
    are compared in their native type, and duplicates are partially aggregated before the shuffle.

    Each task holds its distinct cells in memory, where they take many times their size on disk. Rows are
    therefore counted first, to partition the shuffle and the scan (where files are splittable) by cell count.
    """
    spark = df.sparkSession
    n_cells = df.count() * len(df.columns)
    n_tasks = max(
        math.ceil(n_cells / TASK_MAX_ROWS.get(spark)),
        spark.sparkContext.defaultParallelism,
    )
    partition_conf = {
        "spark.sql.files.minPartitionNum": n_tasks,
        SHUFFLE_PARTITIONS: n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, partition_conf):
        return checkpointed(_profile(df).repartition(1))


def _profile(df: DataFrame) -> DataFrame:
    types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    slots = [f"slot{index}" for index in range(len(types))]

    def build_stack_row(index: int, data_type: str) -> str:
        value = (
            f"nanvl(c{index}, NULL)"
            if data_type in ("float", "double")
            else f"c{index}"
        )
        slot_exprs = [
            f"cast({value if slot_type == data_type else 'NULL'} AS {slot_type})"
            for slot_type in types
        ]
        return ", ".join([f"{index}L", *slot_exprs])

    stack_rows = [
        build_stack_row(index, data_type)
        for index, (_, data_type) in enumerate(df.dtypes)
    ]
    value_counts_df = (
        df.toDF(*[f"c{index}" for index in range(len(stack_rows))])
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (id, {', '.join(slots)})"
        )
        .groupBy("id", *slots)
        .count()
        .selectExpr(
            "id",
            "count",
            " AND ".join(f"{slot} IS NULL" for slot in slots) + " AS missing",
        )
    )
    zero_counts_df = df.sparkSession.range(0, len(stack_rows), 1, 1).selectExpr(
        "id", "0L AS count", "true AS missing"
    )
    column_name = F.get(literal_array(df.columns, "string"), F.col("id").cast("int"))
    return (
        value_counts_df.unionByName(zero_counts_df)
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("missing"), F.col("count"))).alias("n_missing"),
            F.count_if(~F.col("missing")).alias("n_distinct"),
        )
        .select(column_name.alias("column_name"), "n_rows", "n_missing", "n_distinct")
    )
