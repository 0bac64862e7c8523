"""Queries that parse run logs into timing tables and validate the remaining log output."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import aggregates, text
from quayside.plans.runs import logs, timings
from quayside.plans.runs.log_format import DURATION_PATTERN, TASKS
from quayside.sources.tables import JOB_RUNS, RUN_LOG_LINES, RUN_LOGS
from quayside.workspace import checkpointed, new_scratch_path


def run_timing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full timing job: return per-task and total seconds for complete runs, and quarantine the rest."""
    return timings.run_timings(
        RUN_LOGS.read(spark, sf_dir), new_scratch_path(spark, "timings")
    )


def timing_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequential and parallel seconds for each task of each complete run."""
    return timings.timing_table(RUN_LOGS.read(spark, sf_dir), on_incomplete="drop")


def total_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return `timing_table` with a total row appended for each run."""
    details = checkpointed(timing_table(spark, sf_dir))
    result = aggregates.append_total_row(
        details, "task", ["sequential_seconds", "parallel_seconds"], by=["run_id"]
    )
    return result.fillna({"task_pos": len(TASKS)})


def column_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the durations across all complete runs, per task and overall."""
    return timings.compute_task_totals(RUN_LOGS.read(spark, sf_dir))


def split_at_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each log into its sequential and parallel sections."""
    return logs.with_sections(RUN_LOGS.read(spark, sf_dir)).select(
        "run_id", "sequential_text", "parallel_text"
    )


def extract_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all task durations in the order printed, including those in invalid logs."""
    run_logs = RUN_LOGS.read(spark, sf_dir).select("run_id", "log")
    return text.extract_numbers(run_logs, "log", DURATION_PATTERN, "seconds")


def run_log_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each log's validation status, with the run's exit code and last stderr line."""
    return logs.validate_logs(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def run_log_assemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reassemble logs from individually shipped lines that may be out of order, duplicated or missing."""
    return logs.run_assembly(
        RUN_LOG_LINES.read(spark, sf_dir), new_scratch_path(spark, "logs")
    )


def printed_total_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each run's printed totals match the sums of its task times."""
    return timings.check_printed_totals(RUN_LOGS.read(spark, sf_dir))


def printed_means_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each run's sequential and parallel phases printed the same mean per origin."""
    return logs.compare_printed_means(RUN_LOGS.read(spark, sf_dir))


def worker_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the workers that reported each task as done, per run."""
    return logs.count_worker_reports(
        RUN_LOGS.read(spark, sf_dir), JOB_RUNS.read(spark, sf_dir)
    )


def read_corrected_timings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's times and speedup after subtracting file read time from its sequential filter time."""
    return timings.subtract_read_time(RUN_LOGS.read(spark, sf_dir))
