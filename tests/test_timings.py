"""Test timing tables parsed from synthetic valid and invalid logs."""

import math

import pytest
from pyspark.errors import PySparkException

from quayside.functions.text import format_fixed, split_at_marker
from quayside.operators.text import extract_numbers
from quayside.plans.runs.log_format import (
    DURATION_MESSAGE,
    DURATION_PATTERN,
    render_log,
)
from quayside.plans.runs.timings import run_timings, timing_table
from quayside.queries import runs
from quayside.settings import configured
from quayside.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    rows,
    get_query_sql,
)

VALID_LOG = render_log(
    0.69,
    {"sequential": [1.4150, 0.0275, 0.0588], "parallel": [0.0939, 0.0030, 0.3165]},
    2.7,
)
INVALID_LOGS = {
    "no_log": "",
    "no_marker": VALID_LOG.replace("=== Parallel", "=== parallel"),
    "wrong_count": VALID_LOG + "\n> Task done in 1.0000 seconds.",
    "bad_number": VALID_LOG.replace("0.0275", "0.0275.3"),
}


def create_logs_df(spark, logs):
    return spark.createDataFrame(list(logs.items()), "run_id string, log string")


def test_report_sums_task_durations_and_quarantines_invalid_runs(spark, tmp_path):
    timings_df = run_timings(
        create_logs_df(spark, {"sound": VALID_LOG, **INVALID_LOGS}), str(tmp_path)
    )
    assert_same_rows(
        timings_df.collect(),
        [
            ("sound", 0, "Filter Data", 1.4150, 0.0939),
            ("sound", 1, "Aggregate Data", 0.0275, 0.0030),
            ("sound", 2, "Sort Data", 0.0588, 0.3165),
            ("sound", 3, "TOTAL", 1.5013, 0.4134),
        ],
    )
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert dict(quarantine_df.select("run_id", "reason").collect()) == {
        reason: reason for reason in INVALID_LOGS
    }


@pytest.mark.parametrize("reason", INVALID_LOGS)
def test_timing_table_raises_on_incomplete_run_unless_set_to_drop(spark, reason):
    logs_df = create_logs_df(
        spark, {"sound": VALID_LOG, "broken": INVALID_LOGS[reason]}
    )
    with pytest.raises(PySparkException, match=f"run broken is incomplete: {reason}"):
        timing_table(logs_df).collect()
    assert timing_table(logs_df, on_incomplete="drop").count() == 3


def test_split_keeps_marker_in_second_part(spark):
    texts_df = spark.createDataFrame(
        enumerate(["añ|b|c", "|a", "none", "", None]), "id int, text string"
    )
    assert rows(texts_df.select("id", *split_at_marker("text", "|")), "id") == [
        (0, "añ", "|b|c"),
        (1, "", "|a"),
        (2, "none", ""),
        (3, "", ""),
        (4, None, None),
    ]


def test_formatted_durations_use_fixed_point_and_can_be_extracted(spark):
    df = spark.createDataFrame(
        enumerate([1234.5, 0.00015, 1e-9, 2e10, None, math.nan]), "id int, value double"
    )
    messages_df = df.select(
        "id", format_fixed("value", DURATION_MESSAGE).alias("message")
    )
    assert column(messages_df, "message", "id")[::4] == [
        "> Task done in 1234.5000 seconds.",
        None,
    ]
    extracted_df = extract_numbers(messages_df, "message", DURATION_PATTERN, "seconds")
    assert column(extracted_df, "capture", "id") == [
        "1234.5000",
        "0.0002",
        "0.0000",
        "20000000000.0000",
    ]


def test_format_fixed_preserves_large_and_infinite_values(spark):
    df = spark.createDataFrame([(1e40,), (math.inf,)], "value double").select(
        "value", format_fixed("value")
    )
    assert [text for _, text in rows(df, "value")] == [f"1{'0' * 40}.0000", "Infinity"]


def test_elapsed_time_ignores_dst_in_session_time_zone(spark, awkward_tables):
    """The checkpoint timestamps span the hour skipped when daylight saving time starts in New York."""
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        elapsed_df = runs.checkpoint_elapsed(spark, awkward_tables)
        assert_matches_sql(
            elapsed_df, get_query_sql("checkpoint_elapsed"), awkward_tables
        )
