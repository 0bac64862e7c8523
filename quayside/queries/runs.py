"""Queries on run performance, based on run logs, settings and checkpoint timestamps."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.runs import checkpoints, outcomes, scaling
from quayside.sources.tables import JOB_RUNS, RUN_CHECKPOINTS, RUN_LOG_LINES, RUN_LOGS
from quayside.workspace import new_scratch_path


def checkpoint_elapsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the elapsed seconds between consecutive checkpoints of each process."""
    return checkpoints.compute_elapsed_times(RUN_CHECKPOINTS.read(spark, sf_dir))


def format_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the durations between checkpoints as log messages with four decimal places."""
    return checkpoints.format_duration_messages(RUN_CHECKPOINTS.read(spark, sf_dir))


def worker_stragglers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each run's slowest worker and measure the load imbalance."""
    return checkpoints.find_stragglers(RUN_CHECKPOINTS.read(spark, sf_dir))


def scatter_corrected_timings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's speedup, excluding file reads but including the time to scatter chunks to the workers."""
    return checkpoints.compute_scatter_corrected_timings(
        RUN_CHECKPOINTS.read(spark, sf_dir)
    )


def gather_merge_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the master's time on each parallel task into gather (waiting for workers) and serial merge time."""
    return checkpoints.compute_gather_and_merge_times(
        RUN_CHECKPOINTS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def run_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count launched runs by outcome (timed, failed, lost or unreadable) per input size and worker count."""
    tables = (
        table.read(spark, sf_dir) for table in (JOB_RUNS, RUN_LOGS, RUN_LOG_LINES)
    )
    return outcomes.run_outcome_report(*tables, new_scratch_path(spark, "outcomes"))


def run_speedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the parallel speedup and per-worker efficiency for each run and task."""
    return scaling.compute_speedups(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def scaling_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median sequential and parallel seconds by input size, worker count and task."""
    return scaling.compute_median_times(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def best_worker_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the fastest worker count for each input size and task, and whether it outperforms sequential execution."""
    return scaling.find_fastest_worker_counts(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def run_slowdown_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag runs whose parallel time is well above the median of the previous ten runs with the same settings."""
    return scaling.detect_slowdowns(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def run_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual times of held-out runs with predictions based on input size, worker count and host."""
    return scaling.predict_times(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )
