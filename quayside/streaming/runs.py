"""Streaming pipelines for run timings and run progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import seconds_between
from quayside.operators.lookup import Lookup
from quayside.plans.runs.log_format import PHASES
from quayside.plans.runs.logs import (
    COMPLETE,
    compact_logs,
    extract_markers,
    with_durations,
)
from quayside.plans.runs.timings import row_seconds, build_timing_rows
from quayside.sources.versioned import VersionedTable
from quayside.streaming.feed import StreamingPipeline
from quayside.workspace import cached, checkpointed

MAX_ID_RANGES = 32
BITMAP_WORD_KEY = ("run_id", "kind", "word")


def timing_feed(lines: DataFrame, output: str) -> StreamingPipeline:
    """Maintain the `runs` table, where `timings` is set only while the lines received for a run form a complete log.

    Completeness depends only on a log's markers: its durations and its section marker. These are persisted in
    the run's row, so lines can arrive arbitrarily late without keeping the run's state in memory.
    """
    markers = extract_markers(lines)
    runs = VersionedTable(
        lines.sparkSession,
        f"{output}/runs",
        ["run_id"],
        _compact_markers(markers).schema,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as new_markers:
            stored_markers = _filter_to_batch_runs(
                new_markers, runs.read(before=batch_id)
            ).select("run_id", F.inline("marks"))
            runs.upsert(
                _compact_markers(new_markers.unionByName(stored_markers)), batch_id
            )

    writer = markers.writeStream.foreachBatch(process_batch)
    return StreamingPipeline(
        lines.sparkSession,
        writer,
        output,
        lambda: runs.read().select("run_id", F.inline("timings")),
    )


def progress_feed(readings: DataFrame, output: str) -> StreamingPipeline:
    """Maintain the `runs` table with the progress of each run's master and workers.

    Each reading sets bits in the run's `tallies` bitmaps to record its id, that its worker was seen and, if
    applicable, that the worker is done. Setting a bit is idempotent, so no deduplication is needed. A run with
    many readings spans many bitmap words, which are distributed across tasks. The streaming query is stateless.
    """
    spark = readings.sparkSession
    bitmaps = _build_bitmaps(readings)
    bitmap_table = VersionedTable(
        spark, f"{output}/tallies", BITMAP_WORD_KEY, bitmaps.schema
    )
    runs = VersionedTable(
        spark, f"{output}/runs", ["run_id"], _summarize_progress(bitmaps).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bitmaps = checkpointed(_build_bitmaps(batch))
        stored_bitmaps = _filter_to_batch_runs(
            new_bitmaps, bitmap_table.read(before=batch_id), spread_by="word"
        )
        merged = checkpointed(
            new_bitmaps.withColumn("is_touched", F.lit(True))
            .unionByName(stored_bitmaps, allowMissingColumns=True)
            .groupBy(*BITMAP_WORD_KEY)
            .agg(
                F.bit_or("bits").alias("bits"),
                F.bool_or("finished").alias("finished"),
                F.min("earliest").alias("earliest"),
                F.max("latest").alias("latest"),
                F.bool_or("is_touched").alias("is_touched"),
            )
        )
        bitmap_table.upsert(merged.filter("is_touched").drop("is_touched"), batch_id)
        runs.upsert(_summarize_progress(merged), batch_id)

    return StreamingPipeline(
        spark, readings.writeStream.foreachBatch(process_batch), output, runs.read
    )


def _filter_to_batch_runs(
    batch: DataFrame, stored: DataFrame, spread_by: str = "run_id"
) -> DataFrame:
    """Return the rows of `stored` whose `run_id` appears in `batch`.

    A few narrow range predicates on `run_id` enable data skipping, including between a late run and the others.
    """
    batch_runs = Lookup.measured(batch.select("run_id").distinct(), "run_id")
    id_bounds = F.min("run_id"), F.max("run_id")
    [[min_id, max_id]] = batch_runs.table.agg(*id_bounds).fillna(0).collect()
    id_bucket = F.shiftright(
        "run_id", ((max_id - min_id) // MAX_ID_RANGES).bit_length()
    )
    id_ranges = batch_runs.table.groupBy(id_bucket).agg(*id_bounds).collect()
    range_predicate = " OR ".join(
        f"run_id >= {low}L AND run_id <= {high}L" for _, low, high in id_ranges
    )
    return batch_runs.join(stored.filter(range_predicate or "false"), "semi", spread_by)


def _compact_markers(markers: DataFrame) -> DataFrame:
    """Return each run's compacted markers and its timings, which are null unless the log is complete."""
    timings = F.when(
        F.col("status") == COMPLETE, build_timing_rows(*map(row_seconds, PHASES))
    )
    return with_durations(compact_logs(markers)).select(
        "run_id", timings.alias("timings"), "marks"
    )


def _build_bitmaps(readings: DataFrame) -> DataFrame:
    """Aggregate checkpoint ids and worker ranks into 64-bit bitmap words, with the master's progress per word."""
    is_master = F.col("process_rank") == 0
    worker_rank = F.when(
        F.col("process_rank") > 0, F.col("process_rank").cast("bigint")
    )
    bit_indexes = {
        "reading": F.col("checkpoint_id"),
        "seen": worker_rank,
        "done": F.when(F.col("label") == "sort", worker_rank),
    }
    master_clock = F.when(is_master, F.col("clock_at"))
    return (
        readings.unpivot(
            readings.columns,
            [index.alias(kind) for kind, index in bit_indexes.items()],
            "kind",
            "ticked",
        )
        .dropna(subset="ticked")
        .groupBy("run_id", "kind", F.expr("ticked >> 6 AS word"))
        .agg(
            F.expr("bit_or(1L << int(ticked & 63)) AS bits"),
            F.bool_or(is_master & (F.col("label") == "end")).alias("finished"),
            F.min(master_clock).alias("earliest"),
            F.max(
                F.when(
                    F.isnotnull(master_clock),
                    F.struct("clock_at", "checkpoint_id", "label"),
                )
            ).alias("latest"),
        )
    )


def _summarize_progress(bitmaps: DataFrame) -> DataFrame:
    bit_count_template = "sum(if(kind = '{}', bit_count(bits), 0))"
    return bitmaps.groupBy("run_id").agg(
        F.expr(bit_count_template.format("reading")).alias("n_checkpoints"),
        F.expr(bit_count_template.format("seen")).cast("int").alias("n_workers_seen"),
        F.expr(bit_count_template.format("done")).cast("int").alias("n_workers_done"),
        F.bool_or("finished").alias("finished"),
        F.max("latest")["label"].alias("last_label"),
        seconds_between(F.min("earliest"), F.max("latest.clock_at"))
        .cast("double")
        .alias("elapsed_seconds"),
    )
