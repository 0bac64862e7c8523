"""Build timing tables with the sequential and parallel duration of each task in each complete run.

A run is complete if both sections of its log contain exactly one numeric duration per task. Durations are
matched to tasks by position only. Each log is parsed within its own row, so no shuffle is needed.
"""

import operator
from collections.abc import Callable
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.decimals import to_exact_decimal, exact_decimal_sum
from quayside.operators.aggregates import TOTAL, column_totals
from quayside.operators.relational import filter_computed
from quayside.plans.runs.log_format import (
    PHASE_TOTAL_PATTERN,
    PHASES,
    READ_PATTERN,
    TASKS,
)
from quayside.plans.runs.logs import COMPLETE, duration_counts, with_durations
from quayside.sources.versioned import publish
from quayside.workspace import cached, run_concurrently

ROWS = (*TASKS, TOTAL)

# Maximum combined rounding error of four values, each rounded to four decimal places.
ROUNDING_TOLERANCE = "0.0002"


def parse_seconds(duration_text: Column) -> Column:
    """Cast a string of digits and dots to double. Return null unless it has a digit and at most one dot."""
    return duration_text.try_cast("double")


def row_seconds(phase: str) -> list[Column]:
    """Return a complete run's seconds for `phase` in ROWS order: one column per task, then the total."""
    task_seconds = [parse_seconds(F.get(phase, index)) for index in range(len(TASKS))]
    return [*task_seconds, reduce(operator.add, task_seconds)]


def exact_row_seconds(phase: str) -> list[Column]:
    """Return `row_seconds` at full decimal precision for exact comparisons."""
    return [
        *(to_exact_decimal(F.get(phase, index)) for index in range(len(TASKS))),
        exact_decimal_sum(F.col(phase)),
    ]


def build_timing_rows(sequential: list[Column], parallel: list[Column]) -> Column:
    """Build an array of structs with one timing row per pair of sequential and parallel durations."""
    return F.array(
        *[
            F.struct(
                F.expr(f"{task_pos} AS task_pos"),
                F.expr(f"'{task}' AS task"),
                sequential_seconds.alias("sequential_seconds"),
                parallel_seconds.alias("parallel_seconds"),
            )
            for task_pos, (task, sequential_seconds, parallel_seconds) in enumerate(
                zip(ROWS, sequential, parallel)
            )
        ]
    )


def filter_complete_runs(
    logs: DataFrame, on_incomplete: Literal["drop", "raise"] = "drop"
) -> DataFrame:
    """Return the `with_durations` rows for complete runs. Incomplete runs are dropped or fail the job."""
    if on_incomplete not in ("drop", "raise"):
        raise ValueError(
            f"on_incomplete must be 'drop' or 'raise', not {on_incomplete!r}."
        )
    is_complete = F.col("status") == COMPLETE
    if on_incomplete == "raise":
        failure = F.raise_error(
            F.format_string("The log of run %s is incomplete: %s", "run_id", "status")
        )
        is_complete = F.when(is_complete, True).otherwise(failure)
    return filter_computed(with_durations(logs), is_complete)


def explode_tasks(
    runs: DataFrame,
    *id_cols: str,
    with_total: bool = True,
    seconds: Callable[[str], list[Column]] = row_seconds,
) -> DataFrame:
    """Explode complete runs into one row per task, with `id_cols` as the leading columns."""
    n_rows = len(ROWS if with_total else TASKS)
    return runs.select(
        *id_cols,
        F.inline(build_timing_rows(*[seconds(phase)[:n_rows] for phase in PHASES])),
    )


def timing_table(
    logs: DataFrame,
    with_total: bool = False,
    on_incomplete: Literal["drop", "raise"] = "raise",
) -> DataFrame:
    """Build each run's timing table. Use ``on_incomplete="drop"`` if an incomplete run shouldn't fail the job."""
    return explode_tasks(
        filter_complete_runs(logs, on_incomplete), "run_id", with_total=with_total
    )


def run_timings(logs: DataFrame, output_dir: str) -> DataFrame:
    """Publish complete runs to `timings` with totals, and incomplete runs to `quarantine` with a reason."""
    with cached(with_durations(logs).select("run_id", "status", *PHASES)) as runs:
        is_complete = F.col("status") == COMPLETE
        incomplete = runs.filter(~is_complete).select(
            "run_id", F.col("status").alias("reason"), *duration_counts()
        )
        timings, _ = run_concurrently(
            logs.sparkSession,
            partial(
                publish,
                explode_tasks(runs.filter(is_complete), "run_id"),
                f"{output_dir}/timings",
            ),
            partial(publish, incomplete, f"{output_dir}/quarantine"),
        )
    return timings


def compute_task_totals(logs: DataFrame) -> DataFrame:
    """Sum all `n_runs` complete runs into one timing table. Totals are zero if no run is complete."""
    phase_cols = {
        phase: [f"{phase}_{task_pos}" for task_pos in range(len(ROWS))]
        for phase in PHASES
    }
    durations = {
        name: value
        for phase in PHASES
        for name, value in zip(phase_cols[phase], row_seconds(phase))
    }
    totals = column_totals(
        filter_complete_runs(logs).withColumns(durations),
        list(durations),
        count_as="n_runs",
    )
    rows = build_timing_rows(*[list(map(F.col, phase_cols[phase])) for phase in PHASES])
    return totals.select("n_runs", F.inline(rows)).select(
        "task_pos", "task", "n_runs", "sequential_seconds", "parallel_seconds"
    )


def check_printed_totals(logs: DataFrame) -> DataFrame:
    """Check each complete run's printed phase totals against its summed task times, within rounding tolerance."""

    def is_sum_at_most(left: Column, right: Column) -> Column:
        return exact_decimal_sum(left) <= exact_decimal_sum(
            F.array_append(right, ROUNDING_TOLERANCE)
        )

    def check_phase(phase: str) -> Column:
        printed = F.col(f"{phase}_printed")
        totals_match = is_sum_at_most(F.array(printed), F.col(phase)) & is_sum_at_most(
            F.col(phase), F.array(printed)
        )
        return F.struct(
            F.lit(phase).alias("phase"),
            row_seconds(phase)[-1].alias("summed_seconds"),
            parse_seconds(printed).alias("printed_seconds"),
            F.when(F.isnotnull(parse_seconds(printed)), totals_match).alias("agrees"),
        )

    totals = {
        f"{phase}_printed": F.regexp_extract(
            "log", PHASE_TOTAL_PATTERN.format(phase=phase.capitalize()), 1
        )
        for phase in PHASES
    }
    return filter_complete_runs(logs.withColumns(totals)).select(
        "run_id", F.inline(F.array(*map(check_phase, PHASES)))
    )


def subtract_read_time(logs: DataFrame) -> DataFrame:
    """Compute complete runs' times and speedup excluding the file read, which the first task's time counts twice."""
    first_task, *other_tasks, uncorrected_total = row_seconds("sequential")
    read_seconds = F.col("read_seconds")
    filter_seconds = F.when(
        F.isnotnull(read_seconds), F.greatest(first_task - 2 * read_seconds, F.lit(0.0))
    )
    return (
        filter_complete_runs(logs)
        .withColumn(
            "read_seconds",
            parse_seconds(F.regexp_extract("sequential_text", READ_PATTERN, 1)),
        )
        .select(
            "run_id",
            read_seconds,
            filter_seconds.alias("filter_seconds"),
            sum(other_tasks, filter_seconds).alias("sequential_seconds"),
            row_seconds("parallel")[-1].alias("parallel_seconds"),
            uncorrected_total.alias("reported_speedup"),
        )
        .withColumns(
            {
                "reported_speedup": F.try_divide(
                    "reported_speedup", "parallel_seconds"
                ),
                "corrected_speedup": F.try_divide(
                    "sequential_seconds", "parallel_seconds"
                ),
            }
        )
    )
