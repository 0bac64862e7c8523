"""Streaming pipelines for customs ingestion and the report's three queries."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import descending_sort_keys, nan_to_null, sum_or_zero
from quayside.operators.ordering import first_rows
from quayside.operators.relational import filter_eq
from quayside.plans.customs.columns import (
    CHINA,
    DESCRIPTION,
    ORIGIN,
    PREVIEW_ROWS,
    RECORD_ID,
    VALUE,
)
from quayside.plans.customs.deliveries import build_delivery_layout
from quayside.settings import CSV_OPEN_COST_BYTES, FILE_OPEN_COST
from quayside.sources.csv_layout import EMPTY
from quayside.sources.csv_pieces import is_large, read_splits, scan_files
from quayside.sources.csv_reader import (
    to_typed_records,
    numbered,
    parse,
    parse_empty_files,
    set_aside,
)
from quayside.sources.tables import build_file_stream_reader
from quayside.sources.versioned import VersionedTable
from quayside.streaming.feed import StreamingPipeline, build_upsert_pipeline
from quayside.workspace import cached, checkpointed

EMPTY_FILE_SCAN_INTERVAL_SECONDS = 3_600


def build_delivery_pipeline(
    spark: SparkSession, folder: str, output: str, files_per_batch: int = 100_000
) -> StreamingPipeline:
    """Ingest CSV files from `folder`, appending valid records to `records` and rejected input to `quarantine`.

    `record_no` numbers the valid records within each file. Files must be moved into the folder atomically.
    Zero-byte files never appear in a micro-batch, so a separate scan finds them on the first batch and then hourly.
    """
    layout = build_delivery_layout()
    schema = ", ".join(
        ["record_no bigint", "file_id bigint", *map(" ".join, layout.columns.items())]
    )
    records = VersionedTable(spark, f"{output}/records", schema=schema)
    quarantine = VersionedTable(spark, f"{output}/quarantine")
    last_scan_time = -math.inf

    def find_new_empty_files(batch_id: int) -> DataFrame:
        empty_files = set_aside(parse_empty_files(spark, folder))
        if not quarantine.versions(before=batch_id):
            return empty_files
        return empty_files.join(
            filter_eq(quarantine.read(before=batch_id), "reason", EMPTY),
            "file_path",
            "anti",
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_scan_time
        with cached(batch) as cached_batch:
            parsed = parse(read_splits(cached_batch), layout, store=checkpointed)
        records.append(
            to_typed_records(numbered(parsed, per_file=True), layout, "record_no"),
            batch_id,
        )
        rejected = set_aside(parsed)
        if time.monotonic() >= last_scan_time + EMPTY_FILE_SCAN_INTERVAL_SECONDS:
            rejected, last_scan_time = (
                rejected.unionByName(find_new_empty_files(batch_id)),
                time.monotonic(),
            )
        quarantine.append(rejected.hint("rebalance", "file_path"), batch_id)

    files = scan_files(build_file_stream_reader(spark, files_per_batch), folder)
    # Stream only the metadata of large files; their content is read in splits when the micro-batch is processed.
    large_files = files.filter(is_large(files)).drop("content")
    input_files = files.filter(~is_large(files)).unionByName(
        large_files, allowMissingColumns=True
    )
    # A micro-batch is partitioned before `parse` can set the file open cost, and later passes keep that partitioning.
    backlog_settings = {FILE_OPEN_COST: CSV_OPEN_COST_BYTES.get(spark)}
    return StreamingPipeline(
        spark,
        input_files.writeStream.foreachBatch(process_batch),
        output,
        records.read,
        backlog_settings,
    )


def origin_feed(
    records: DataFrame, output: str, origin: str = CHINA
) -> StreamingPipeline:
    """Append records whose origin exactly matches `origin` to the Parquet table `matches`."""
    spark = records.sparkSession
    path = f"{output}/matches"
    writer = (
        filter_eq(records, ORIGIN, origin)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return StreamingPipeline(
        spark, writer, output, lambda: spark.read.schema(records.schema).parquet(path)
    )


def mean_feed(records: DataFrame, output: str) -> StreamingPipeline:
    """Maintain the `means` table of exact mean values by origin. The state is one sum and two counts per origin."""
    value = nan_to_null(VALUE)
    means = (
        records.filter(F.isnotnull(ORIGIN))
        .groupBy(ORIGIN)
        .agg(
            F.count("*").alias("n_records"),
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean_value"),
        )
    )
    return build_upsert_pipeline(means, output, "means", [ORIGIN])


def daily_feed(records: DataFrame, output: str) -> StreamingPipeline:
    """Maintain the `days` table of counts and values by lodging date and origin. Late records update their event date."""
    value = nan_to_null(VALUE)
    daily_stats = (
        records.dropna(subset=[ORIGIN, "lodged_at"])
        .groupBy(F.col("lodged_at").cast("date").alias("lodged_on"), ORIGIN)
        .agg(
            F.count("*").alias("n_records"),
            sum_or_zero(VALUE).alias("total_value"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        )
    )
    return build_upsert_pipeline(daily_stats, output, "days", ["lodged_on", ORIGIN])


def leaders_feed(
    records: DataFrame, output: str, k: int = PREVIEW_ROWS
) -> StreamingPipeline:
    """Maintain the top `k` records by value in `leaders`, merging each micro-batch with the previous top `k`."""
    candidates = records.select(
        RECORD_ID, ORIGIN, DESCRIPTION, nan_to_null(VALUE).alias(VALUE)
    )
    schema = f"sort_pos bigint, {candidates.schema.toDDL()}"
    top_k = VersionedTable(records.sparkSession, f"{output}/leaders", schema=schema)

    def update_top_k(batch: DataFrame, batch_id: int) -> None:
        combined = batch.unionByName(top_k.read(before=batch_id).drop("sort_pos"))
        top_k.replace(
            first_rows(
                combined, [*descending_sort_keys(VALUE), RECORD_ID], k, "sort_pos"
            ),
            batch_id,
        )

    return StreamingPipeline(
        records.sparkSession,
        candidates.writeStream.foreachBatch(update_top_k),
        output,
        top_k.read,
    )
