"""Benchmark the unchunked and chunked customs analyses on the same files, timing each task."""

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import literal_array
from quayside.operators.chunks import check_chunk_count
from quayside.plans.customs.columns import CHINA, DEFAULT_CHUNKS
from quayside.plans.customs.report import Analysis, load_for_report
from quayside.plans.runs import log_format
from quayside.plans.runs.logs import read_log_files
from quayside.plans.runs.timings import timing_table
from quayside.sources.csv_pieces import LATIN_1
from quayside.sources.versioned import VersionedTable, publish


class Measurement(NamedTuple):
    n_rows: int
    seconds: float


def run_comparison(
    spark: SparkSession,
    input_path: str,
    output: str,
    origin: str = CHINA,
    limit: int | None = None,
    n_chunks: int = DEFAULT_CHUNKS,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Run the unchunked ("sequential") and then the chunked ("parallel") analysis, and return their timing table.

    Publishes both analyses' results, the run's `log` and the `timings` parsed from that log under
    `output`. The input is read once up front, so task timings exclude the read.
    """
    check_chunk_count(n_chunks)
    start_time = time.perf_counter()
    records_df, n_records, _ = load_for_report(
        spark, input_path, output, limit, encoding, declared={}
    )
    read_seconds = time.perf_counter() - start_time

    measurements_by_phase = {
        "sequential": _measure(
            Analysis(records_df, f"{output}/sequential", origin, n_records)
        ),
        "parallel": _measure(
            Analysis(records_df, f"{output}/parallel", origin, n_records).in_chunks(
                n_chunks
            )
        ),
    }
    durations = {
        phase: [m.seconds for m in measurements]
        for phase, measurements in measurements_by_phase.items()
    }
    log_text = log_format.render_log(
        read_seconds, durations, time.perf_counter() - start_time
    )
    log_writer = spark.range(0, 1, 1, 1).select(F.lit(log_text)).write.format("text")
    log_path = VersionedTable(spark, f"{output}/log").save(log_writer)

    row_count_cols = [
        F.get(
            literal_array(_with_total(measurements), "bigint"), F.col("task_pos")
        ).alias(f"{phase}_rows")
        for phase, measurements in measurements_by_phase.items()
    ]
    duration_cols = [
        F.round(f"{phase}_seconds", 4).alias(f"{phase}_seconds")
        for phase in measurements_by_phase
    ]
    timings_df = timing_table(read_log_files(spark, log_path), with_total=True)
    return publish(
        timings_df.select("task_pos", "task", *row_count_cols, *duration_cols),
        f"{output}/timings",
    )


def _measure(analysis: Analysis) -> list[Measurement]:
    measurements = []
    for task in (analysis.filter, analysis.aggregate, analysis.sort):
        start_time = time.perf_counter()
        result = task()
        seconds = time.perf_counter() - start_time
        measurements.append(Measurement(result.n_rows, seconds))
    return measurements


def _with_total(measurements: Sequence[Measurement]) -> list[int]:
    counts = [m.n_rows for m in measurements]
    return [*counts, sum(counts)]
