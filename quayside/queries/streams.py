"""Queries that run a streaming pipeline over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.customs.columns import DESCRIPTION, GOODS, ORIGIN, VALUE
from quayside.sources.archive import extract_archive
from quayside.sources.tables import (
    CUSTOMS_FILES,
    CUSTOMS_RECORDS,
    RUN_CHECKPOINTS,
    RUN_LOG_LINES,
)
from quayside.streaming.customs import (
    daily_feed,
    build_delivery_pipeline,
    leaders_feed,
    mean_feed,
    origin_feed,
)
from quayside.streaming.runs import progress_feed, timing_feed
from quayside.workspace import new_scratch_path


def stream_customs_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid records from CSV files as they arrive in a directory."""
    pipeline = build_delivery_pipeline(
        spark,
        extract_archive(CUSTOMS_FILES.read(spark, sf_dir)),
        new_scratch_path(spark, "feed"),
    )
    return pipeline.catch_up().select(
        "file_id", "record_no", GOODS, DESCRIPTION, ORIGIN, VALUE
    )


def stream_origin_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the records from China into a separate table."""
    return origin_feed(
        CUSTOMS_RECORDS.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()


def stream_origin_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each origin's exact mean value as records arrive."""
    return mean_feed(
        CUSTOMS_RECORDS.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()


def stream_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top five records by value as records arrive."""
    return leaders_feed(
        CUSTOMS_RECORDS.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()


def stream_origin_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate record counts and value by day and origin, updating past days for late-arriving records."""
    return daily_feed(
        CUSTOMS_RECORDS.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()


def stream_timing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build timing tables for runs whose streamed log lines form a complete log."""
    return timing_feed(
        RUN_LOG_LINES.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()


def stream_run_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the progress of each run and its workers as checkpoint events arrive."""
    return progress_feed(
        RUN_CHECKPOINTS.read_stream(spark, sf_dir), new_scratch_path(spark, "feed")
    ).catch_up()
