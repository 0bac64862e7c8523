"""Classify the outcome of every launched run using captured logs and shipped log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import sum_or_zero
from quayside.plans.runs.log_format import PHASES
from quayside.plans.runs.logs import (
    COMPLETE,
    compact_logs,
    extract_markers,
    with_durations,
)
from quayside.plans.runs.timings import row_seconds
from quayside.sources.versioned import publish

TIMED, FAILED, LOST, UNREADABLE = OUTCOMES = ("timed", "failed", "lost", "unreadable")
SECONDS_COLUMNS = [f"{phase}_seconds" for phase in PHASES]


def classify_run_outcomes(
    runs: DataFrame, logs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add each run's `outcome` and, if timed, its phase totals. Captured logs take precedence over shipped lines."""
    shipped_summaries = _summarize_logs(compact_logs(extract_markers(lines)), "shipped")
    log_summary = F.coalesce("captured", "shipped")
    outcome = (
        F.when(log_summary["is_complete"], TIMED)
        .when(F.col("exit_code") != 0, FAILED)
        .when(F.isnull("captured") & F.isnull("n_lines"), LOST)
        .otherwise(UNREADABLE)
    )
    return (
        runs.join(
            _summarize_logs(logs.filter("log <> ''"), "captured"), "run_id", "left"
        )
        .join(shipped_summaries, "run_id", "left")
        .join(
            lines.groupBy("run_id").agg(F.count("*").alias("n_lines")), "run_id", "left"
        )
        .select(
            *runs.columns,
            outcome.alias("outcome"),
            *[log_summary[name].alias(name) for name in SECONDS_COLUMNS],
        )
    )


def run_outcome_report(
    runs: DataFrame, logs: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the `outcomes` of all runs, and their `summary` per input size and worker count."""
    summary = (
        publish(classify_run_outcomes(runs, logs, lines), f"{output_dir}/outcomes")
        .groupBy("n_rows", F.expr("n_processes - 1 AS n_workers"))
        .agg(
            F.count("*").alias("n_runs"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in OUTCOMES
            ],
            *[sum_or_zero(name).alias(name) for name in SECONDS_COLUMNS],
        )
    )
    return publish(summary, f"{output_dir}/summary")


def _summarize_logs(logs: DataFrame, alias: str) -> DataFrame:
    is_complete = F.col("status") == COMPLETE
    totals = [
        F.when(is_complete, row_seconds(phase)[-1]).alias(name)
        for phase, name in zip(PHASES, SECONDS_COLUMNS)
    ]
    return with_durations(logs).select(
        "run_id", F.struct(is_complete.alias("is_complete"), *totals).alias(alias)
    )
