"""Analyze how run times scale with input size and worker count, and detect slow runs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.decimals import as_double, exact_decimal_sum
from quayside.functions.values import finite_exp, is_positive_finite
from quayside.operators.quantiles import array_middle, middle_values
from quayside.operators.ranges import RangedWindow
from quayside.operators.regression import fit_additive
from quayside.plans.runs.log_format import PHASES
from quayside.plans.runs.timings import (
    filter_complete_runs,
    exact_row_seconds,
    explode_tasks,
    row_seconds,
)
from quayside.workspace import checkpointed

HOLDOUT_MODULUS = 5


def compute_speedups(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the parallel speedup, per-worker efficiency and `faster` phase for each complete run and task."""
    sequential = F.col("sequential_seconds")
    parallel = F.col("parallel_seconds")
    speedup = F.try_divide(as_double(sequential), as_double(parallel))
    faster = (
        F.when(parallel < sequential, "parallel")
        .when(sequential < parallel, "sequential")
        .otherwise("tie")
    )
    return explode_tasks(
        _join_run_settings(logs, runs, "left"),
        "run_id",
        "n_workers",
        seconds=exact_row_seconds,
    ).select(
        "run_id",
        "task",
        "n_workers",
        speedup.alias("speedup"),
        F.when(F.col("n_workers") >= 1, speedup / F.col("n_workers")).alias(
            "efficiency"
        ),
        faster.alias("faster"),
    )


def compute_median_times(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute both phases' exact median durations and their ratio per input size, worker count and task."""
    group_cols = ["n_rows", "n_workers", "task"]
    medians = _compute_medians(_seconds_by_phase(logs, runs), [*group_cols, "phase"])
    return (
        medians.groupBy(*group_cols, F.col("n_values").alias("n_runs"))
        .agg(
            *[
                _min_in_phase(phase, F.col("median.value")).alias(f"{phase}_median")
                for phase in PHASES
            ]
        )
        .withColumn("speedup", F.try_divide("sequential_median", "parallel_median"))
    )


def find_fastest_worker_counts(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the worker count with the lowest median time per input size and task, and whether it beats sequential.

    The sequential phase uses no workers, so its median is pooled across all worker counts.
    """
    durations = _seconds_by_phase(logs, runs.filter("n_processes > 1"))
    pooled = durations.withColumn(
        "n_workers", F.expr("if(phase = 'parallel', n_workers, NULL)")
    )
    medians = _compute_medians(pooled, ["n_rows", "task", "phase", "n_workers"])
    return (
        medians.groupBy("n_rows", "task")
        .agg(
            _min_in_phase(
                "parallel", F.struct("median", "n_workers", "n_values")
            ).alias("best"),
            _min_in_phase("sequential", F.col("median")).alias("sequential"),
        )
        .selectExpr(
            "n_rows",
            "task",
            "best.n_workers AS best_workers",
            "best.n_values AS n_runs",
            "best.median.value AS parallel_median",
            "sequential.value AS sequential_median",
            "best.median < sequential AS pays_off",
        )
    )


def detect_slowdowns(
    logs: DataFrame,
    runs: DataFrame,
    max_history: int = 10,
    min_history: int = 3,
    factor: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Flag runs whose parallel time exceeds `factor` times the rolling median of prior runs with the same settings."""
    totals = checkpointed(
        _join_run_settings(logs, runs.dropna(subset="n_rows")).select(
            "run_id",
            "started_at",
            "n_rows",
            "n_workers",
            exact_row_seconds("parallel")[-1].alias("seconds"),
        )
    )
    window = RangedWindow(totals, ["started_at", "run_id"], by=["n_rows", "n_workers"])
    middle_durations = F.when(
        F.size("earlier") >= min_history,
        array_middle(F.col("earlier.seconds"))["digits"],
    )
    numerator, denominator = factor.as_integer_ratio()
    is_slow = exact_decimal_sum(
        F.array("seconds.digits"), 2 * denominator
    ) > exact_decimal_sum(F.col("middle"), numerator)
    return (
        window.with_history(["seconds"], max_history, "earlier")
        .withColumn("middle", middle_durations)
        .select(
            "run_id",
            as_double(F.col("seconds")).alias("parallel_seconds"),
            F.size("earlier").alias("n_previous"),
            (as_double(exact_decimal_sum(F.col("middle"))) / 2).alias(
                "baseline_seconds"
            ),
            (F.isnotnull("middle") & is_slow).alias("slow"),
        )
    )


def predict_times(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Regress each phase's total time on input size, worker count and host, and predict it for held-out runs.

    Log time is modeled as quadratic in log input size and log worker count, plus a host effect. This allows
    for a fixed startup cost, and for additional workers helping only on large inputs.
    """
    size = F.log("n_rows")
    workers = F.log("n_workers")
    features = {
        "size": size,
        "workers": workers,
        "size2": size**2,
        "workers2": workers**2,
        "both": size * workers,
    }
    totals = [row_seconds(phase)[-1].alias(f"{phase}_seconds") for phase in PHASES]
    samples = (
        checkpointed(
            _join_run_settings(
                logs, runs.filter("n_rows > 0 AND n_processes > 1")
            ).select("run_id", "host", "n_rows", "n_workers", *totals)
        )
        .filter("sequential_seconds > 0 AND parallel_seconds > 0")
        .withColumns(features)
    )
    is_held_out = F.col("run_id") % HOLDOUT_MODULUS == 0
    is_finite = is_positive_finite("sequential_seconds") & is_positive_finite(
        "parallel_seconds"
    )
    training = samples.filter(~is_held_out & is_finite).withColumns(
        {p: F.log(f"{p}_seconds") for p in PHASES}
    )
    model = fit_additive(training, PHASES, list(features), ["host"], shrinkage=2.0)
    return model.predict(
        samples.filter(is_held_out), {phase: phase for phase in PHASES}, "run_id"
    ).select(
        "run_id",
        "sequential_seconds",
        "parallel_seconds",
        *[finite_exp(phase).alias(f"predicted_{phase}") for phase in PHASES],
    )


def _join_run_settings(
    logs: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join complete runs to their settings, projecting the logs down to their durations before the join."""
    settings = runs.withColumn("n_workers", F.col("n_processes") - 1)
    return (
        filter_complete_runs(logs)
        .select("run_id", *PHASES)
        .join(settings, "run_id", how)
    )


def _seconds_by_phase(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Unpivot complete runs with a known input size into one row of exact `seconds` per task and `phase`."""
    id_cols = ["run_id", "n_rows", "n_workers"]
    tasks = explode_tasks(
        _join_run_settings(logs, runs.dropna(subset="n_rows")),
        *id_cols,
        seconds=exact_row_seconds,
    )
    phase_cols = [F.col(f"{phase}_seconds").alias(phase) for phase in PHASES]
    return checkpointed(tasks).unpivot(
        [*id_cols, "task"], phase_cols, "phase", "seconds"
    )


def _compute_medians(durations: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute `n_values` and `median` per group. The median struct compares exactly; `value` is the nearest double."""
    doubled_median = exact_decimal_sum(F.col("middle.digits"))
    median = F.struct(
        doubled_median.alias("twice"), (as_double(doubled_median) / 2).alias("value")
    )
    return middle_values(durations, group_cols, "seconds", "run_id").withColumn(
        "median", median
    )


def _min_in_phase(phase: str, value: Column) -> Column:
    """Return the minimum `value` over the group's rows for `phase`."""
    return F.min(F.when(F.col("phase") == phase, value))
