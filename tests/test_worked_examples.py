"""Check queries against hand-calculated results on small synthetic inputs, covering each boundary condition."""

import math
from datetime import date, datetime, timedelta

import pytest

from quayside.queries import catalog
from quayside.sources.tables import (
    CUSTOMS_AMENDMENTS,
    CUSTOMS_FILES,
    CUSTOMS_RECORDS,
    JOB_RUNS,
    ORIGIN_CODES,
    RUN_CHECKPOINTS,
    RUN_LOG_LINES,
    RUN_LOGS,
)
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows

NOON = datetime(2021, 6, 1, 12)
COUNTRY_REGIONS = [("CHN", "ASIA"), ("JPN", "ASIA"), ("DEU", "EU")]
OVERSIZED_NUMBER = "1" + "0" * 45
HEADER = b"countryorigin_iso3,dutiablevaluephp"


@pytest.fixture
def expect(spark, tmp_path_factory):
    def assert_query_result(name, tables, expected, where="true"):
        tables_dir = write_tables(tmp_path_factory.mktemp(name), tables)
        assert_same_rows(
            catalog()[name](spark, tables_dir).filter(where).collect(), expected
        )

    return assert_query_result


def log(sequential, parallel, before="", after=""):
    first, second = (
        "".join(f"> Task done in {n} seconds.\n" for n in secs.split())
        for secs in (sequential, parallel)
    )
    return f"{before}\n{first}=== Parallel Processing ===\n{second}{after}"


def logs(*texts):
    return [(run_id, text, None) for run_id, text in enumerate(texts)]


def make_job_runs(*n_processes, exit_codes=()):
    codes = dict(enumerate(exit_codes))
    return [
        (run, NOON + timedelta(hours=run), "host", n, 100, codes.get(run))
        for run, n in enumerate(n_processes)
    ]


def readings(*checkpoints):
    """Build checkpoint rows from (run, rank, label, seconds after noon) tuples."""
    return [
        (
            checkpoint_id,
            run,
            rank,
            label,
            None if seconds is None else NOON + timedelta(seconds=seconds),
        )
        for checkpoint_id, (run, rank, label, seconds) in enumerate(checkpoints)
    ]


def record(origin, value, hscode=None, month=1, duties=None, line=None):
    return (
        line,
        line,
        datetime(2019, month, 15),
        None,
        None,
        hscode,
        None,
        origin,
        None,
        None,
        None,
        value,
        duties,
    )


def records(*rows):
    """Build the customs records and origin codes tables, assigning record ids 0, 10, 20 and so on."""
    return {
        CUSTOMS_RECORDS: [(10 * index, *row) for index, row in enumerate(rows)],
        ORIGIN_CODES: COUNTRY_REGIONS,
    }


def test_speedup_handles_extreme_durations(expect):
    extreme_log = log(
        "4000000000000000 0.30000000000000004 1",
        "2000000000000000 0.3 0.0000000000000001",
    )
    expect(
        "run_speedup",
        {
            RUN_LOGS: logs(extreme_log, log("0.1 0.2 0.", ".3 0 0.000")),
            JOB_RUNS: make_job_runs(3),
        },
        [
            (0, "Filter Data", 2, 2.0, 1.0, "parallel"),
            (0, "Aggregate Data", 2, 1.0, 0.5, "parallel"),
            (0, "Sort Data", 2, 1e16, 5e15, "parallel"),
            (0, "TOTAL", 2, 2.0, 1.0, "parallel"),
            (1, "Filter Data", None, 1 / 3, None, "sequential"),
            (1, "Aggregate Data", None, None, None, "parallel"),
            (1, "Sort Data", None, None, None, "tie"),
            (1, "TOTAL", None, 1.0, None, "tie"),
        ],
    )


def test_median_handles_extreme_durations(expect):
    zeros = "0." + "0" * 39
    tables = {
        RUN_LOGS: logs(
            log(f"{OVERSIZED_NUMBER} 9 1", f"{zeros}1 0 1"),
            log(f"3{OVERSIZED_NUMBER[1:]} 10 1", f"{zeros}3 0 2"),
        )
    }
    expect(
        "scaling_summary",
        tables | {JOB_RUNS: make_job_runs(5, 5)},
        [
            (100, 4, "Filter Data", 2, 2e45, 2e-40, 1e85),
            (100, 4, "Aggregate Data", 2, 9.5, 0.0, None),
            (100, 4, "Sort Data", 2, 1.0, 1.5, 2 / 3),
            (100, 4, "TOTAL", 2, 2e45, 1.5, 2e45 / 1.5),
        ],
    )


def test_best_worker_count_uses_full_precision_and_prefers_fewer_workers_on_ties(
    expect,
):
    run_logs = logs(
        log(f"{OVERSIZED_NUMBER}.2 1 1", f"{OVERSIZED_NUMBER}.2 1 1"),
        log(f"{OVERSIZED_NUMBER}.1 1 1", f"{OVERSIZED_NUMBER}.1 1.0 1"),
    )
    expect(
        "best_worker_count",
        {RUN_LOGS: run_logs, JOB_RUNS: make_job_runs(3, 5)},
        [
            (100, "Filter Data", 4, 1, 1e45, 1e45, True),
            (100, "Aggregate Data", 2, 1, 1.0, 1.0, False),
        ],
        where="task IN ('Filter Data', 'Aggregate Data')",
    )


def test_no_slowdown_alert_at_exactly_150_percent_of_median(expect):
    baseline = f"{OVERSIZED_NUMBER} {OVERSIZED_NUMBER} 0.2"
    at_limit = f"{OVERSIZED_NUMBER} {OVERSIZED_NUMBER} {OVERSIZED_NUMBER}.3"
    log_texts = [
        log("1 1 1", secs)
        for secs in (
            baseline,
            baseline,
            baseline,
            at_limit,
            f"{at_limit}00000000000000001",
        )
    ]
    expect(
        "run_slowdown_alerts",
        {RUN_LOGS: logs(*log_texts), JOB_RUNS: make_job_runs(*[5] * 5)},
        [(run, 2e45, run, None, False) for run in range(3)]
        + [(3, 3e45, 3, 2e45, False), (4, 3e45, 4, 2e45, True)],
    )


def test_printed_total_rounding_tolerance_is_inclusive(expect):
    format_totals = "Sequential Processing Time Total: {} seconds\nParallel Processing Time Total: {} seconds".format
    boundary_log = log(
        "0.1 0.2 0.3",
        "0.1 0.2 0.3",
        after=format_totals("0.6002", "0.59979999999999999999"),
    )
    invalid_log = log(
        f"{OVERSIZED_NUMBER} 0 0",
        "999999999.5 0.25 0.25",
        after=format_totals(f"{OVERSIZED_NUMBER[:-1]}1", "1.2.3"),
    )
    expect(
        "printed_total_check",
        {RUN_LOGS: logs(boundary_log, invalid_log)},
        [
            (0, "sequential", 0.6, 0.6002, True),
            (0, "parallel", 0.6, 0.5998, False),
            (1, "sequential", 1e45, 1e45, False),
            (1, "parallel", 1e9, None, None),
        ],
    )


def test_read_time_is_subtracted_twice_and_result_clamped_at_zero(expect):
    read_msg = "DataFrame created in {} seconds.".format
    log_texts = [
        log("5 1 2", "1 1 2", read_msg(1.5)),
        log("1 1 2", "0 0 0", read_msg(3)),
        log("1 1 2", "1 1 0", after=read_msg(1)),
    ]
    expect(
        "read_corrected_timings",
        {RUN_LOGS: logs(*log_texts)},
        [
            (0, 1.5, 2.0, 5.0, 4.0, 2.0, 1.25),
            (1, 3.0, 0.0, 3.0, 0.0, None, None),
            (2, None, None, None, 2.0, 2.0, None),
        ],
    )


def test_uses_first_printed_mean_per_origin_in_each_section(expect):
    sequential_means = "0 CHN 1.5\r\n1 CHN 9.0\n2 JPN NaN\n3 DEU 2.0\n 4 USA 1.0"
    log_text = log("", "", sequential_means, "0 CHN 1.5e+00\n1 JPN 1.0\n2 DEU 2.1")
    expect(
        "printed_means_compare",
        {RUN_LOGS: logs(log_text, "0 CHN 1.5")},
        [
            (0, "CHN", 1.5, 1.5, True),
            (0, "JPN", None, 1.0, None),
            (0, "DEU", 2.0, 2.1, False),
        ],
    )


def test_worker_progress_ignores_unknown_workers_and_duplicates(expect):
    log_text = "".join(
        f"Processor {worker} has done Task {task}"
        for worker, task in "11 12 13 13 21 31 01".split()
    )
    expect(
        "worker_progress",
        {RUN_LOGS: logs(log_text, log_text, None), JOB_RUNS: make_job_runs(3, 2, 1)},
        [
            (0, 2, 2, 1, 1, 1, False),
            (1, 1, 1, 1, 1, 1, True),
            (2, 0, 0, 0, 0, 0, False),
        ],
    )


def test_log_validation_assigns_first_matching_status(expect):
    run_logs = logs(
        "", "Task done in 1.2.3 seconds", log("1 . 1", "1 1"), log("1 . 1", "1 1 1")
    )
    expect(
        "run_log_validation",
        {
            RUN_LOGS: [*run_logs, (4, log("1 1 1", "1 1 1"), "a\n b \r\n\t\n")],
            JOB_RUNS: make_job_runs(5, exit_codes=[9]),
        },
        [
            (0, "no_log", 0, 0, 9, None),
            (1, "no_marker", 1, 0, None, None),
            (2, "wrong_count", 3, 2, None, None),
            (3, "bad_number", 3, 3, None, None),
            (4, "complete", 3, 3, None, "b"),
        ],
    )


def test_log_assembly_adds_no_placeholders_for_missing_lines(expect):
    lines = [
        (1, line_no, NOON, text)
        for line_no, text in [(5, "a"), (1, "a"), (2, ""), (1, "a")]
    ]
    expect("run_log_assemble", {RUN_LOG_LINES: lines}, [(1, "a\n\na", 3, 3)])


def test_run_report_assigns_first_matching_outcome(expect):
    log_lines = [
        (run, *line)
        for run in (1, 2)
        for line in enumerate(log("1 1 1", "2 2 2").split("\n"))
    ] + [(5, 0, "")]
    expect(
        "run_outcome_report",
        {
            JOB_RUNS: make_job_runs(*[5] * 6, exit_codes=[1, 0, 0, 1]),
            RUN_LOGS: logs(log("1 2 3", "0 0 1"), "", "broken"),
            RUN_LOG_LINES: [
                (run, line_no, NOON, text) for run, line_no, text in log_lines
            ],
        },
        [(100, 4, 6, 2, 1, 1, 2, 9.0, 7.0)],
    )


def test_checkpoint_elapsed_orders_by_timestamp_then_id(expect):
    rows = readings(
        (1, 0, "end", 2.000001),
        (1, 0, "b", 0),
        (1, 0, "a", 0),
        (1, 0, "lost", None),
        (1, 1, "alone", 1),
    )
    expect(
        "checkpoint_elapsed",
        {RUN_CHECKPOINTS: rows * 2},
        [(2, 1, 0, "b", "a", 0.0), (0, 1, 0, "a", "end", 2.000001)],
    )


def test_straggler_ties_are_broken_by_lowest_rank(expect):
    spans = [(1, 0, 90), (1, 1, 1), (1, 2, 4), (1, 3, 4), (2, 1, 0)]
    rows = readings(
        *[(run, rank, "x", secs) for run, rank, end in spans for secs in (0, end)],
        (1, 4, "x", 0),
    )
    expect(
        "worker_stragglers",
        {RUN_CHECKPOINTS: rows * 2},
        [(1, 3, 2, 4.0, 3.0, 4 / 3), (2, 1, 1, 0.0, 0.0, None)],
    )


def test_stage_duration_is_null_when_clock_moves_backward(expect):
    labels = ["seq_read", "seq_sort", "par_read", "par_scatter", "par_sort"]
    offsets = {1: [1, 7, 8, 10, 11], 2: [1, 1, 8, 7, 11]}
    rows = readings(
        *[
            (run, 0, label, secs)
            for run in offsets
            for label, secs in zip(labels, offsets[run])
        ]
    )
    expect(
        "scatter_corrected_timings",
        {RUN_CHECKPOINTS: rows},
        [(1, 6.0, 2.0, 1.0, 2.0), (2, 0.0, None, 4.0, None)],
    )


def test_gather_ends_at_last_worker_checkpoint_within_task(expect):
    master = [
        (0, f"par_{step}", ts)
        for step, ts in [("scatter", 1), ("filter", 2), ("filter", 5), ("aggregate", 6)]
    ]
    workers = [
        (1, "filter", 2),
        (2, "filter", 4),
        (3, "filter", 9),
        (1, "aggregate", 4),
        (2, "aggregate", 4),
    ]
    unfinished = [(0, "par_sort", 9), (1, "sort", 7)]
    expect(
        "gather_merge_breakdown",
        {
            RUN_CHECKPOINTS: readings(
                *[(0, *row) for row in master + workers + unfinished]
            ),
            JOB_RUNS: make_job_runs(3),
        },
        [
            (0, "Filter Data", 2, 2, 4.0, 3.0, 1.0, 0.25),
            (0, "Aggregate Data", 2, 1, 1.0, 0.0, 1.0, 1.0),
        ],
    )


def files(*contents):
    return {
        CUSTOMS_FILES: [
            (file_id, "name", NOON, content) for file_id, content in enumerate(contents)
        ]
    }


def test_csv_validation_includes_empty_and_duplicate_files(expect):
    csv_content = HEADER + b"\nCHN,1\nCHN\nCHN,1d\nCHN,1d,\nCHN,NA"
    expect(
        "customs_csv_validation",
        files(csv_content, b"", b"a,b\n1,x\n1", csv_content, b""),
        [
            (0, "name", "ok", 5, 1, 1, 1, 3, None),
            (1, "name", "empty", 0, 0, 0, 0, 0, None),
            (2, "name", "missing_column", 2, 0, 1, 0, 0, None),
            (3, "name", "ok", 5, 1, 1, 1, 3, 0),
            (4, "name", "empty", 0, 0, 0, 0, 0, 1),
        ],
    )


def test_report_infers_schema_from_valid_records_only(expect):
    fields = [
        ("countryorigin_iso3", "string", None, None, None, "CHN"),
        ("dutiablevaluephp", "bigint", 4, None, None, None),
        ("sort_pos", "boolean", None, None, True, None),
        ("net.kg", "double", None, None, None, None),
    ]
    expect(
        "customs_inferred_report",
        files(
            HEADER + b",sort_pos\nCHN,x,text\nCHN,4,TRUE",
            HEADER + b",net.kg",
            b"other\n1",
        ),
        [(section, 0, 0, *field) for section in ("filter", "sort") for field in fields]
        + [("aggregate", 0, None, None, None, None, 4.0, None, "CHN")],
    )


def test_ratio_is_null_after_missing_month_but_running_mean_continues(expect):
    values = [(1, 10.0), (1, 30.0), (2, 50.0), (4, 70.0), (5, math.nan)]
    rows = [record("CHN", value, month=month) for month, value in values]
    expect(
        "origin_month_trend",
        records(*rows, record(None, 1.0)),
        [
            ("CHN", date(2019, 1, 1), 2, 20.0, 20.0, None),
            ("CHN", date(2019, 2, 1), 1, 50.0, 30.0, 2.5),
            ("CHN", date(2019, 4, 1), 1, 70.0, 40.0, None),
            ("CHN", date(2019, 5, 1), 1, None, 40.0, None),
        ],
    )


def test_rollup_distinguishes_null_origin_from_zone_subtotal(expect):
    expect(
        "origin_totals_rollup",
        records(
            record("CHN", 10.0, duties=1.0),
            record("JPN", 30.0),
            record("chn", math.nan),
            record(None, 5.0),
        ),
        [
            ("origin", "ASIA", "CHN", 1, 10.0, 1.0, 10.0),
            ("origin", "ASIA", "JPN", 1, 30.0, 0.0, 30.0),
            ("origin", "UNLISTED", "chn", 1, 0.0, 0.0, None),
            ("origin", "UNLISTED", None, 1, 5.0, 0.0, 5.0),
            ("zone", "ASIA", None, 2, 40.0, 1.0, 20.0),
            ("zone", "UNLISTED", None, 2, 5.0, 0.0, 5.0),
            ("total", "TOTAL", None, 4, 45.0, 1.0, 15.0),
        ],
    )


def test_goods_with_equal_rounded_totals_are_ranked_by_hscode(expect):
    goods = [
        ("b", 1.004),
        ("a", 0.5),
        ("a", 0.501),
        ("c", None),
        ("d", 1.01),
        (None, 9.0),
    ]
    expect(
        "origin_goods_ranking",
        records(
            *[record("CHN", value, hscode) for hscode, value in goods],
            record("chn", 9.0, "a"),
        ),
        [
            (0, "d", 1, 1.01, 1.01),
            (1, "a", 2, 1.001, 0.5005),
            (2, "b", 1, 1.004, 1.004),
            (3, "c", 1, 0.0, None),
        ],
    )


def test_adjusted_level_gap_shrinks_fourfold_per_iteration(expect):
    """Both origins price shared goods equally. Over ten iterations, log levels converge from 0 and 1 toward 2/3."""
    gap = 4.0**-9
    expect(
        "origin_goods_adjusted_level",
        records(
            record("A", 1.0, "x"),
            record("B", 1.0, "x"),
            record("B", math.e**2, "y"),
            record("A", 0.0, "x"),
        ),
        [
            ("A", 1, 1.0, math.exp(2 / 3 - 2 * gap / 3)),
            ("B", 2, math.e, math.exp(2 / 3 + gap / 3)),
        ],
    )


def test_origin_codes_are_classified_as_listed_fixable_missing_or_unknown(expect):
    expect(
        "origin_code_audit",
        records(
            *[record(origin, 1.0) for origin in ("CHN", "CHN", "\tchn\xa0", " ", None)],
            record("C HN", math.nan),
        ),
        [
            ("CHN", "listed", "CHN", 2, 2.0),
            ("\tchn\xa0", "fixable", "CHN", 1, 1.0),
            (" ", "missing", None, 1, 1.0),
            (None, "missing", None, 1, 1.0),
            ("C HN", "unknown", None, 1, 0.0),
        ],
    )


def test_value_at_exactly_100x_median_is_not_an_outlier(expect):
    values = [0.5, 1.0, 100.0, 200.0, 10_000.0, 10_000.5, 0.0, math.inf]
    expect(
        "origin_value_outliers",
        records(*[record("CHN", value) for value in values], record("JPN", 1e9)),
        [(0, "CHN", 0.5, 100.0, "low"), (50, "CHN", 10_000.5, 100.0, "high")],
    )


def test_cleaning_applies_amendments_then_deduplicates_then_normalizes_origins(expect):
    rows = [
        ("CHN", 100.0, 1),
        ("CHN", 10.0, 1),
        (" chn", 20.0, 2),
        ("CHN", 70.0, 3),
        ("ZZZ", 1.0, 4),
    ]
    tables = records(
        *[record(origin, value, line=line) for origin, value, line in rows]
    )
    amendments = {CUSTOMS_AMENDMENTS: [(1, 30, NOON, "upsert", "CHN", 60.0)]}
    expect("origin_cleaned_mean", tables | amendments, [("CHN", 60.0, 30.0, 0.5)])


SAMPLE_RECORDS = records(
    *map(record, ["CHN", "chn", None, "CHN", "CHN"], [10.0, math.nan, 7.0, 20.0, 90.0])
)


def test_chunk_profile_includes_remainder_in_last_chunk(expect):
    expect(
        "chunk_profile",
        SAMPLE_RECORDS,
        [
            (1, 0, 0, 1, 1, 1, 10.0, 10.0, 10.0),
            (2, 10, 10, 1, 0, 1, None, None, 0.0),
            (3, 20, 20, 1, 0, 0, 7.0, 7.0, 7.0),
            (4, 30, 40, 2, 2, 1, 20.0, 90.0, 110.0),
        ],
    )


def test_chunk_mean_is_unbiased_with_more_chunks_than_records(expect):
    means = {1: 40.0, 2: 32.5, 4: 32.5, 8: 40.0, 16: 40.0, 64: 40.0}
    expected = [(k, "CHN", 40.0, mean, mean / 40) for k, mean in means.items()]
    expect(
        "chunk_mean_bias",
        SAMPLE_RECORDS,
        expected + [(k, "chn", None, None, None) for k in means],
    )


def test_preview_includes_exactly_first_1000_records(expect):
    expect(
        "first_n_mean_bias",
        records(
            *[record(None, 1.0)] * 999,
            record("CHN", 10.0),
            record("CHN", 30.0),
            record("JPN", 0.0),
        ),
        [
            (1_000, "CHN", 1, 10.0, 2, 20.0, 0.5),
            (1_000, "JPN", 0, None, 1, 0.0, None),
            (100_000, "CHN", 2, 20.0, 2, 20.0, 1.0),
            (100_000, "JPN", 1, 0.0, 1, 0.0, None),
        ],
    )
