"""Measure the bias introduced by chunking the records or reading only the first N."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array, nan_to_null, sum_or_zero
from quayside.operators.chunks import (
    CHUNK,
    SEGMENT_START,
    chunk_boundaries,
    chunk_id_at,
    with_segment_start,
)
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, VALUE


def describe_chunks(chunked_df: DataFrame, origin: str) -> DataFrame:
    """Return each chunk's ID bounds, row count, `origin` match count, distinct origin count and value statistics."""
    value = nan_to_null(VALUE)
    return chunked_df.groupBy(CHUNK).agg(
        F.min(RECORD_ID).alias("first_record_id"),
        F.max(RECORD_ID).alias("last_record_id"),
        F.count("*").alias("n_records"),
        F.count_if(F.col(ORIGIN) == origin).alias("n_matches"),
        F.count_distinct(ORIGIN).alias("n_origins"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        sum_or_zero(VALUE).alias("total_value"),
    )


def chunking_bias(records_df: DataFrame, chunk_counts: Sequence[int]) -> DataFrame:
    """Compare the mean of chunk means with the true mean, for each chunk count and origin.

    The records are pre-aggregated once into segments defined by the union of all chunk boundaries,
    then rolled up for each chunk count.
    """
    segmented_df, n_rows = with_segment_start(
        records_df,
        RECORD_ID,
        lambda n: [
            boundary for k in chunk_counts for boundary in chunk_boundaries(n, k)
        ],
    )
    chunk_assignments = [
        F.struct(
            F.lit(k).alias("n_chunks"),
            chunk_id_at(SEGMENT_START, n_rows, k).alias(CHUNK),
        )
        for k in chunk_counts
    ]
    return (
        _sum_by_segment(segmented_df)
        .select("*", F.inline(F.array(*chunk_assignments)))
        .groupBy("n_chunks", ORIGIN, CHUNK)
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("n_chunks", ORIGIN)
        .agg(
            F.try_divide(F.sum("total"), F.sum("n")).alias("true_mean"),
            F.avg(F.try_divide("total", "n")).alias("mean_of_means"),
        )
        .withColumn("ratio", F.try_divide("mean_of_means", "true_mean"))
    )


def extract_bias(records_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compare the mean over the first `n_limit` records with the overall mean, for each limit and origin."""
    segmented_df, _ = with_segment_start(records_df, RECORD_ID, lambda _: limits)
    in_extract = F.col(SEGMENT_START) < F.col("n_limit")
    n_first = F.sum(F.when(in_extract, F.col("n")).otherwise(0))
    return (
        _sum_by_segment(segmented_df)
        .withColumn("n_limit", F.explode(literal_array(limits, "bigint")))
        .groupBy("n_limit", ORIGIN)
        .agg(
            n_first.alias("n_first"),
            F.try_divide(F.sum(F.when(in_extract, F.col("total"))), n_first).alias(
                "mean_first"
            ),
            F.sum("n").alias("n_all"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_all"),
        )
        .withColumn("ratio", F.try_divide("mean_first", "mean_all"))
    )


def _sum_by_segment(segmented_df: DataFrame) -> DataFrame:
    value = nan_to_null(VALUE)
    return (
        segmented_df.filter(F.isnotnull(ORIGIN))
        .groupBy(SEGMENT_START, ORIGIN)
        .agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    )
