"""Durations between the timing checkpoints that each process of a run records after each step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import format_fixed
from quayside.functions.values import seconds_between
from quayside.operators.lookup import Lookup
from quayside.operators.ranges import RangedWindow
from quayside.plans.runs.log_format import DURATION_MESSAGE, TASKS
from quayside.workspace import staged

PROCESS_KEY = ("run_id", "process_rank")

# Labels of the master checkpoints that start and end each stage of a run.
MASTER_STAGES = {
    "sequential": ("seq_read", "seq_sort"),
    "scatter": ("par_read", "par_scatter"),
    "parallel": ("par_scatter", "par_sort"),
}
# Master checkpoints that delimit the parallel tasks, and the checkpoints at which a worker sends each task's result.
PARALLEL_STEPS = ("par_scatter", "par_filter", "par_aggregate", "par_sort")
GATHER_TASKS = ("filter", "aggregate", "sort")


def with_intervals(checkpoints: DataFrame) -> DataFrame:
    """Deduplicate checkpoints and add the `previous` checkpoint of the same process and the exact `seconds` since it.

    Null timestamps sort first, so `seconds` is null for those rows and for the first row with a timestamp.
    Duplicates are adjacent in window order and are dropped by comparing with the previous row. This saves a
    shuffle, unless a hot key has too many rows for one task.
    """
    sort_keys = ["clock_at", "checkpoint_id"]
    window = RangedWindow(checkpoints, sort_keys, by=PROCESS_KEY)
    if window.has_hot_key:
        window = RangedWindow(staged(checkpoints.distinct()), sort_keys, by=PROCESS_KEY)
    return (
        window.with_history(["checkpoint_id", "label", "clock_at"], 1, "previous")
        .withColumn("previous", F.get("previous", 0))
        .filter("previous.checkpoint_id IS DISTINCT FROM checkpoint_id")
        .withColumn("seconds", seconds_between("previous.clock_at", "clock_at"))
    )


def compute_elapsed_times(checkpoints: DataFrame) -> DataFrame:
    """Return both labels and the elapsed time for each pair of consecutive checkpoints in a process."""
    return (
        with_intervals(checkpoints.dropna(subset="clock_at"))
        .filter(F.isnotnull("previous"))
        .selectExpr(
            "checkpoint_id",
            *PROCESS_KEY,
            "previous.label AS previous_label",
            "label",
            "double(seconds) AS elapsed_seconds",
        )
    )


def format_duration_messages(checkpoints: DataFrame) -> DataFrame:
    """Format each checkpoint's interval as a run log `message`, or null if it has no interval."""
    message = format_fixed("seconds", DURATION_MESSAGE)
    return with_intervals(checkpoints).select(
        "checkpoint_id", "run_id", message.alias("message")
    )


def find_stragglers(checkpoints: DataFrame) -> DataFrame:
    """Return each run's slowest worker and the ratio of its duration to the mean worker duration."""
    worker_durations = (
        checkpoints.filter("process_rank > 0 AND clock_at IS NOT NULL")
        .groupBy(*PROCESS_KEY)
        .agg(
            seconds_between(F.min("clock_at"), F.max("clock_at")).alias("busy"),
            (F.min("checkpoint_id") < F.max("checkpoint_id")).alias("has_two_readings"),
        )
        .filter("has_two_readings")
    )
    return (
        worker_durations.groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("n_workers"),
            F.max_by(
                "process_rank", F.struct("busy", F.negative("process_rank"))
            ).alias("slowest_rank"),
            F.max("busy").cast("double").alias("max_seconds"),
            (F.sum("busy").cast("double") / F.count("*")).alias("mean_seconds"),
        )
        .withColumn(
            "imbalance",
            F.expr(
                "if(mean_seconds > 0, greatest(max_seconds / mean_seconds, 1), NULL)"
            ),
        )
    )


def compute_scatter_corrected_timings(checkpoints: DataFrame) -> DataFrame:
    """Compute the master's stage durations per run, and the speedup after accounting for scatter overhead.

    Logged parallel times exclude scattering the chunks to the workers. A stage spans the earliest checkpoints
    with its start and end labels; its duration is null if either is missing or the clock moved backwards.
    """

    def compute_duration(start_label: str, end_label: str) -> Column:
        start, end = (
            F.min(F.when(F.col("label") == label, F.col("clock_at")))
            for label in (start_label, end_label)
        )
        return F.when(start <= end, seconds_between(start, end)).cast("double")

    return (
        checkpoints.filter("process_rank = 0")
        .groupBy("run_id")
        .agg(
            *[
                compute_duration(*labels).alias(f"{stage}_seconds")
                for stage, labels in MASTER_STAGES.items()
            ]
        )
        .withColumn(
            "speedup",
            F.expr(
                "try_divide(sequential_seconds, scatter_seconds + parallel_seconds)"
            ),
        )
    )


def compute_gather_and_merge_times(
    checkpoints: DataFrame, runs: DataFrame
) -> DataFrame:
    """Split the master's time per run and parallel task into gather (until the last worker's result) and merge.

    Uses the latest checkpoint per label. Skips a task if a checkpoint is missing or the master's clock moved backwards.
    """

    def build_task_struct(
        task: str, start_label: str, end_label: str, gather_label: str
    ) -> Column:
        start, end = (
            F.max(F.when(F.col("label") == label, F.col("clock_at")))
            for label in (start_label, end_label)
        )
        gather_event = F.when(
            F.col("label") == gather_label,
            F.struct("clock_at", F.negative("process_rank").alias("order")),
        )
        fields = {
            "task": F.lit(task),
            "start": start,
            "end": end,
            "last": F.max(gather_event),
            "n_handed": F.count(gather_event),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    rank = F.col("process_rank")
    label = F.col("label")
    latest_checkpoints = (
        checkpoints.filter(
            (rank == 0) & label.isin(*PARALLEL_STEPS)
            | (rank > 0) & label.isin(*GATHER_TASKS)
        )
        .dropna(subset="clock_at")
        .groupBy(*PROCESS_KEY, "label")
        .agg(F.max("clock_at").alias("clock_at"))
    )
    worker_counts = runs.filter("n_processes > 1").selectExpr(
        "run_id", "n_processes - 1 AS n_workers"
    )
    gather_end = F.least(F.greatest("last.clock_at", "start"), "end")
    intervals = {
        "task": ("start", "end"),
        "gather": ("start", gather_end),
        "merge": (gather_end, "end"),
    }
    return (
        Lookup.measured(worker_counts, "run_id")
        .join(latest_checkpoints, "inner", spread_by="process_rank")
        .filter("process_rank <= n_workers")
        .groupBy("run_id", "n_workers")
        .agg(
            F.array(
                *map(
                    build_task_struct,
                    TASKS,
                    PARALLEL_STEPS,
                    PARALLEL_STEPS[1:],
                    GATHER_TASKS,
                )
            ).alias("tasks")
        )
        .select("run_id", "n_workers", F.inline("tasks"))
        .filter("n_handed = n_workers AND start <= end")
        .select(
            "run_id",
            "task",
            "n_workers",
            F.negative("last.order").alias("last_rank"),
            *[
                seconds_between(*bounds).cast("double").alias(f"{name}_seconds")
                for name, bounds in intervals.items()
            ],
        )
        .withColumn("merge_share", F.try_divide("merge_seconds", "task_seconds"))
    )
