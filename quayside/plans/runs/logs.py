"""Parse and validate run logs: split sections, reassemble shipped lines and extract non-timing messages."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches, last_line, split_at_marker
from quayside.functions.values import nan_to_null
from quayside.operators.ordering import first_rows
from quayside.plans.runs.log_format import (
    DURATION_PATTERN,
    MEAN_ROW_PATTERN,
    PARALLEL_MARKER,
    PHASES,
    TASKS,
    WORKER_PATTERN,
)
from quayside.sources.versioned import publish

COMPLETE = "complete"
LINES_PER_BLOCK = 4_096
# One more than the expected duration count. A run at this limit is already invalid, so later markers can be dropped.
MAX_MARKERS = len(PHASES) * len(TASKS) + 1


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file as one run's log, using the file path as `run_id`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS run_id", "value AS log")


def with_sections(logs: DataFrame) -> DataFrame:
    """Add `sequential_text` and `parallel_text` by splitting `log` at the parallel marker."""
    sections = split_at_marker("log", PARALLEL_MARKER)
    return logs.withColumns(
        {f"{phase}_text": text for phase, text in zip(PHASES, sections)}
    )


def with_durations(logs: DataFrame) -> DataFrame:
    """Add the log sections, their raw duration strings (`sequential`, `parallel`) and a validation `status`."""
    all_numeric = F.forall(
        F.concat(*PHASES), lambda duration: F.isnotnull(duration.try_cast("double"))
    )
    status = (
        F.when(F.expr("log IS NULL OR log = ''"), "no_log")
        .when(~F.contains("log", F.lit(PARALLEL_MARKER)), "no_marker")
        .when(
            (F.size("sequential") != len(TASKS)) | (F.size("parallel") != len(TASKS)),
            "wrong_count",
        )
        .when(~all_numeric, "bad_number")
        .otherwise(COMPLETE)
    )
    durations = {
        phase: extract_all_matches(f"{phase}_text", DURATION_PATTERN)
        for phase in PHASES
    }
    return with_sections(logs).withColumns(durations).withColumn("status", status)


def duration_counts() -> list[Column]:
    """Return the `n_sequential` and `n_parallel` count columns for the output of `with_durations`."""
    return [
        F.expr(f"coalesce(array_size({phase}), 0) AS n_{phase}") for phase in PHASES
    ]


def validate_logs(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each log's validation status and duration counts, with the run's exit code and last stderr line."""
    validated = with_durations(logs).select(
        "run_id", "status", *duration_counts(), last_line("stderr").alias("error_line")
    )
    return validated.join(runs.select("run_id", "exit_code"), "run_id", "left").select(
        "run_id", "status", "n_sequential", "n_parallel", "exit_code", "error_line"
    )


def assemble_logs(lines: DataFrame) -> DataFrame:
    """Reassemble each run's `log` from shipped lines, counting received (`n_lines`) and missing (`n_lost`) lines.

    Lines are deduplicated and sorted in blocks to distribute the work for very long logs. The final
    aggregation only concatenates each run's blocks into a single string.
    """

    def concat_sorted(parts: Column) -> Column:
        return F.array_join(F.sort_array(parts)["line_text"], "\n")

    blocks = lines.groupBy(
        "run_id", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
    ).agg(
        F.collect_set(F.struct("line_no", "line_text")).alias("lines"),
        F.max("line_no").alias("highest"),
    )
    n_expected = F.greatest(F.max("highest").cast("bigint") + 1, F.lit(0))
    return (
        blocks.withColumns(
            {"line_text": concat_sorted(F.col("lines")), "n_lines": F.size("lines")}
        )
        .groupBy("run_id")
        .agg(
            concat_sorted(F.collect_list(F.struct("block", "line_text"))).alias("log"),
            F.sum("n_lines").alias("n_lines"),
            (n_expected - F.expr("sum(if(block >= 0, n_lines, 0))")).alias("n_lost"),
        )
    )


def extract_markers(lines: DataFrame) -> DataFrame:
    """Extract durations and section markers from shipped lines. These alone determine whether a log is complete."""
    matches = extract_all_matches(
        "line_text", f"{PARALLEL_MARKER}|{DURATION_PATTERN}", group=0
    )
    return lines.select(
        "run_id", "line_no", F.posexplode(matches).alias("mark_no", "mark")
    )


def compact_logs(markers: DataFrame) -> DataFrame:
    """Deduplicate and cap each run's `marks`, and build a compact `log` from them that preserves the timings."""
    deduplicated = markers.distinct().withColumn(
        "is_marker", F.col("mark") == PARALLEL_MARKER
    )
    return (
        first_rows(
            deduplicated,
            ["line_no", "mark_no"],
            MAX_MARKERS,
            "place",
            by=["run_id", "is_marker"],
        )
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "mark_no", "mark"))).alias(
                "marks"
            )
        )
        .withColumn("log", F.array_join("marks.mark", "\n"))
    )


def run_assembly(lines: DataFrame, output_dir: str) -> DataFrame:
    """Reassemble the logs and publish them as `logs`."""
    return publish(assemble_logs(lines), f"{output_dir}/logs")


def compare_printed_means(logs: DataFrame) -> DataFrame:
    """Compare the first mean printed in each section per run and origin, flagging equal means as `same`."""
    line_pattern = rf"\n{MEAN_ROW_PATTERN}\r?(?=\n|\z)"

    def extract_group(phase: str, group: int) -> Column:
        return extract_all_matches(
            F.concat(F.lit("\n"), f"{phase}_text"), line_pattern, group
        )

    def lookup_mean(origin: Column, phase: str) -> Column:
        index = F.array_position(f"{phase}_origins", origin).cast("int") - 1
        return nan_to_null(F.get(f"{phase}_means", index).cast("double")).alias(
            f"{phase}_mean"
        )

    origin = F.col("countryorigin_iso3")
    return (
        with_sections(logs.filter(F.contains("log", F.lit(PARALLEL_MARKER))))
        .select(
            "run_id",
            *[extract_group(phase, 1).alias(f"{phase}_origins") for phase in PHASES],
            *[extract_group(phase, 2).alias(f"{phase}_means") for phase in PHASES],
        )
        .withColumn(
            "countryorigin_iso3",
            F.explode(F.array_union("sequential_origins", "parallel_origins")),
        )
        .select("run_id", origin, *[lookup_mean(origin, phase) for phase in PHASES])
        .withColumn("same", F.expr("sequential_mean = parallel_mean"))
    )


def count_worker_reports(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the workers that reported each task as done per run, and flag runs where all finished every task."""
    tasks = {"filter": 1, "aggregate": 2, "sort": 3}

    def extract_worker_ids(task_no: int) -> Column:
        worker_ids = extract_all_matches(
            F.coalesce("log", F.lit("")), WORKER_PATTERN.format(task_no=task_no)
        )
        return F.array_distinct(worker_ids.try_cast("array<int>"))

    def count_valid_workers(worker_ids: Column | str) -> Column:
        return F.size(
            F.filter(
                worker_ids, lambda worker_id: worker_id.between(1, F.col("n_workers"))
            )
        )

    return (
        logs.select(
            "run_id",
            *[
                extract_worker_ids(task_no).alias(task)
                for task, task_no in tasks.items()
            ],
        )
        .join(
            runs.selectExpr("run_id", "greatest(n_processes, 1) - 1 AS n_workers"),
            "run_id",
        )
        .select(
            "run_id",
            "n_workers",
            *[count_valid_workers(task).alias(f"n_{task}") for task in tasks],
            count_valid_workers(reduce(F.array_intersect, tasks)).alias("n_finished"),
        )
        .withColumn("all_done", F.expr("n_workers > 0 AND n_finished = n_workers"))
    )
