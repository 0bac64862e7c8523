"""Test that streaming output is independent of batching, restarts and replays. All input is synthetic."""

import os

import pytest

from quayside.plans.runs.log_format import render_log
from quayside.plans.runs.logs import MAX_MARKERS
from quayside.settings import FILE_OPEN_COST, SHUFFLE_PARTITIONS, configured
from quayside.sources.tables import (
    CUSTOMS_FILES,
    CUSTOMS_RECORDS,
    RUN_CHECKPOINTS,
    RUN_LOG_LINES,
)
from quayside.sources.versioned import read_published
from quayside.streaming.customs import (
    daily_feed,
    build_delivery_pipeline,
    leaders_feed,
    mean_feed,
    origin_feed,
)
from quayside.streaming.runs import progress_feed, timing_feed
from tests.awkward_tables import NEW_YEAR, generate_edge_case_rows, write_table
from tests.support import assert_matches_sql, rows, get_query_sql

FEEDS = {
    "stream_origin_filter": (CUSTOMS_RECORDS, origin_feed),
    "stream_origin_mean": (CUSTOMS_RECORDS, mean_feed),
    "stream_top_values": (CUSTOMS_RECORDS, leaders_feed),
    "stream_origin_daily": (CUSTOMS_RECORDS, daily_feed),
    "stream_timing_report": (RUN_LOG_LINES, timing_feed),
    "stream_run_progress": (RUN_CHECKPOINTS, progress_feed),
}


def backdate_file(path, days):
    """Backdate a file's timestamps to simulate a late-arriving file."""
    mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (mtime, mtime))


def delete_batch_commit(output_dir, batch_id):
    """Delete a commit log entry to simulate a crash between writing the batch and committing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize("name", FEEDS)
def test_stream_recovers_from_mid_batch_failure(spark, awkward_tables, tmp_path, name):
    table, build_pipeline = FEEDS[name]
    input_rows = generate_edge_case_rows()[table]

    def write_and_process(parts, days_late=0):
        for part in parts:
            path = tmp_path / f"{table.name}.parquet" / f"{part}.parquet"
            write_table(table, input_rows[part::3], path)
            backdate_file(path, days_late)
        return build_pipeline(
            table.read_stream(spark, str(tmp_path), files_per_batch=1),
            f"{tmp_path}/out",
        ).catch_up()

    write_and_process([2, 0])
    delete_batch_commit(tmp_path / "out", batch_id=1)
    assert_matches_sql(
        write_and_process([1], days_late=400), get_query_sql(name), awkward_tables
    )


def test_deliveries_are_loaded_and_quarantined_exactly_once(
    spark, awkward_tables, tmp_path
):
    files = sorted(
        generate_edge_case_rows()[CUSTOMS_FILES], key=lambda file: len(file[-1])
    )
    (tmp_path / "in").mkdir()

    def write_and_process(new_files, days_late=0):
        for file_id, _, _, content in new_files:
            path = tmp_path / "in" / f"imports_{file_id}.csv"
            path.write_bytes(content)
            backdate_file(path, days_late)
        return build_delivery_pipeline(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).catch_up()

    assert write_and_process(files[:1]).isEmpty()
    write_and_process(files[1::2])
    delete_batch_commit(tmp_path / "out", batch_id=1)
    loaded_df = write_and_process(files[2::2], days_late=400)
    columns = [
        "file_id",
        "record_no",
        "hscode",
        "goodsdescription",
        "countryorigin_iso3",
        "dutiablevaluephp",
    ]
    assert_matches_sql(
        loaded_df.select(columns),
        get_query_sql("stream_customs_csv_load"),
        awkward_tables,
    )
    reason_counts = dict(
        read_published(spark, f"{tmp_path}/out/quarantine")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert (reason_counts["empty"], reason_counts["missing_column"]) == (3, 5)


def test_small_file_backlog_is_loaded_in_few_tasks(spark, tmp_path):
    n_files = 200
    open_cost = spark.conf.get(FILE_OPEN_COST)
    # Synthetic input: a duplicate record, a malformed value and an all-null record.
    text = "countryorigin_iso3,dutiablevaluephp\nCHN,1\nCHN,1\nJPN,1.2.3\n,\n"
    (tmp_path / "in").mkdir()
    for file_id, content in enumerate([text] * n_files + ["", "\n", "port\nP01"]):
        (tmp_path / "in" / f"imports_{file_id}.csv").write_text(content)
    with configured(spark, {"spark.sql.files.minPartitionNum": 2}):
        loaded_df = build_delivery_pipeline(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).catch_up()
    assert 2 <= len(loaded_df.inputFiles()) <= 3
    assert spark.conf.get(FILE_OPEN_COST) == open_cost
    actual = loaded_df.select(
        "file_id", "record_no", "countryorigin_iso3", "dutiablevaluephp"
    )
    expected = [(0, "CHN", 1.0), (1, "CHN", 1.0), (2, None, None)]
    assert rows(actual, "file_id", "record_no") == [
        (file_id, *row) for file_id in range(n_files) for row in expected
    ]
    reason_counts = dict(
        read_published(spark, f"{tmp_path}/out/quarantine")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reason_counts == {"bad_value": n_files, "empty": 2, "missing_column": 1}


def test_run_is_retracted_when_extra_durations_arrive(spark, tmp_path):
    lines = render_log(
        0.1, {"sequential": [1, 2, 3], "parallel": [4, 5, 6]}, 21.1
    ).split("\n")

    def write_and_process(file_name, numbered_lines):
        log_rows = [(1, line_no, NEW_YEAR, text) for line_no, text in numbered_lines]
        write_table(
            RUN_LOG_LINES, log_rows, tmp_path / "run_log_lines.parquet" / file_name
        )
        return timing_feed(
            RUN_LOG_LINES.read_stream(spark, str(tmp_path)), f"{tmp_path}/out"
        ).catch_up()

    assert write_and_process("a.parquet", list(enumerate(lines))[5:]).isEmpty()
    assert write_and_process("b.parquet", list(enumerate(lines))[:8]).count() == 4
    assert write_and_process("c.parquet", [(40, "nothing of note")]).count() == 4
    assert write_and_process(
        "d.parquet",
        [(line_no, "> Task done in 1 seconds.") for line_no in range(50, 500)],
    ).isEmpty()
    [run] = read_published(spark, f"{tmp_path}/out/runs").collect()
    assert len(run.marks) == MAX_MARKERS + 1


def test_running_stream_processes_new_files(spark, tmp_path):
    records = generate_edge_case_rows()[CUSTOMS_RECORDS]
    write_table(
        CUSTOMS_RECORDS, records[:2], tmp_path / "customs_records.parquet" / "0.parquet"
    )
    pipeline = leaders_feed(
        CUSTOMS_RECORDS.read_stream(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    query = pipeline.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert pipeline.read().count() == 2
        write_table(CUSTOMS_RECORDS, records[2:], tmp_path / "1.parquet")
        (tmp_path / "1.parquet").rename(
            tmp_path / "customs_records.parquet" / "1.parquet"
        )
        query.processAllAvailable()
        assert pipeline.read().count() == 5
    finally:
        query.stop()


def test_stream_uses_configured_partitions_and_output_is_deduplicated_by_key(
    spark, awkward_tables, tmp_path
):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    with configured(spark, {SHUFFLE_PARTITIONS: n_partitions}):
        mean_feed(
            CUSTOMS_RECORDS.read_stream(spark, awkward_tables, files_per_batch=1),
            str(tmp_path),
        ).catch_up()
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == n_partitions
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/means"),
        get_query_sql("stream_origin_mean"),
        awkward_tables,
    )
