"""Check that report tasks limit their scans and order edge-case records correctly. All records are synthetic."""

import math
from collections import Counter

import pytest

from quayside.operators.ordering import row_ordinal
from quayside.operators.ranges import MAX_TALLY_ROWS, Tally
from quayside.plans.comparison import run_comparison
from quayside.plans.customs.report import Analysis
from quayside.settings import TASK_MAX_ROWS, configured
from quayside.sources.versioned import read_published
from quayside.workspace import staged
from tests.support import column, rows, count_rows_read

N_RECORDS = 403
RANGE_ROWS = 50
SCHEMA = (
    "row_id bigint, countryorigin_iso3 string, dutiablevaluephp double, _Block string"
)
ORIGINS = ["CHN", None, "CHN", "chn", ""]
VALUES = [5.0, None, 5.0, math.nan, -0.0, 0.0, math.inf, 5.0, -math.inf, -1.5, 1e300]
# Covers duplicate records (apart from row_id), a hot value, and a long run of rows that do not match the filter.
RECORDS = [
    (n, "JPN" if 90 < n < 210 else ORIGINS[n % 5], VALUES[n % 11], [None, "x"][n % 2])
    for n in range(N_RECORDS)
]


@pytest.fixture(scope="module")
def records(spark):
    return staged(spark.createDataFrame(RECORDS, SCHEMA).repartition(3))


@pytest.fixture
def delivery(tmp_path):
    lines = [
        f"{origin or ''},{['7', 'NA', '-1.5'][row_id % 3]}"
        for row_id, origin, _, _ in RECORDS
    ]
    path = tmp_path / "imports_1.csv"
    path.write_text(
        "\n".join(["countryorigin_iso3,dutiablevaluephp", "CHN,not a number", *lines])
    )
    return str(path)


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with configured(spark, {TASK_MAX_ROWS.key: RANGE_ROWS}):
        yield


def by_value(record):
    is_missing = record[2] is None or math.isnan(record[2])
    return is_missing, 0 if is_missing else -record[2]


def assign_chunk_positions(ordered_records, n_chunks):
    chunk_counts = Counter()
    for pos, record in enumerate(ordered_records):
        chunk_id = (
            min(record[0] // (N_RECORDS // n_chunks) + 1, n_chunks)
            if n_chunks <= N_RECORDS
            else n_chunks
        )
        yield pos, chunk_counts[chunk_id], *record, chunk_id
        chunk_counts[chunk_id] += 1


@pytest.mark.parametrize(("task", "most_passes"), [("filter", 2.5), ("sort", 4)])
def test_chunked_task_and_merge_share_one_count_pass(
    spark, records, tmp_path, task, most_passes
):
    analysis = Analysis(records, str(tmp_path)).in_chunks(4)
    assert (
        N_RECORDS
        <= count_rows_read(spark, getattr(analysis, task))
        <= most_passes * N_RECORDS
    )


@pytest.mark.parametrize("n_chunks", [1, 4, 150, N_RECORDS + 1, MAX_TALLY_ROWS])
def test_chunk_positions_handle_missing_and_duplicate_values(
    spark, records, tmp_path, n_chunks
):
    matches_df, _, sorted_df = (
        Analysis(records, str(tmp_path)).in_chunks(n_chunks).answer_all()
    )
    china_records = [record for record in RECORDS if record[1] == "CHN"]
    assert repr(rows(matches_df, "match_pos")) == repr(
        list(assign_chunk_positions(china_records, n_chunks))
    )
    assert repr(rows(sorted_df, "sort_pos")) == repr(
        list(assign_chunk_positions(sorted(RECORDS, key=by_value), n_chunks))
    )
    for result_df, pos_col in [(matches_df, "match_pos"), (sorted_df, "sort_pos")]:
        assert result_df.dtypes == [
            (pos_col, "bigint"),
            ("chunk_pos", "bigint"),
            *records.dtypes,
            ("chunk_id", "int"),
        ]


def test_chunked_filter_is_empty_for_origin_without_records(spark, records, tmp_path):
    Analysis(records, str(tmp_path), "USA").in_chunks(4).filter()
    assert read_published(spark, f"{tmp_path}/matches").isEmpty()


def test_rows_in_narrow_position_range_are_distributed_across_tasks(spark):
    tally = Tally.of_positions(spark.range(70_000, 70_400), "id", 100_000)
    numbered = (
        row_ordinal(tally.rows, ["id"], tally=tally)
        .selectExpr("row_id", "id", "spark_partition_id()")
        .collect()
    )
    assert [row[:2] for row in numbered] == list(enumerate(range(70_000, 70_400)))
    assert (
        max(Counter(partition_id for _, _, partition_id in numbered).values())
        <= RANGE_ROWS
    )


def test_counts_are_not_collected_when_they_could_exceed_limit(records):
    assert (
        Tally.of_positions(
            records, "row_id", N_RECORDS, ["row_id"], MAX_TALLY_ROWS
        ).counts
        is None
    )


def test_comparison_avoids_extra_scans_for_row_counts(spark, delivery, tmp_path):
    # Expected passes: four to load, six for the sequential analysis, and seven (plus one over the matches) for chunks.
    assert (
        N_RECORDS
        <= count_rows_read(
            spark, lambda: run_comparison(spark, delivery, f"{tmp_path}/out")
        )
        < 17.5 * N_RECORDS
    )
    matches_df = read_published(spark, f"{tmp_path}/out/sequential/matches")
    assert matches_df.columns == [
        "match_pos",
        "row_id",
        "file_id",
        "countryorigin_iso3",
        "dutiablevaluephp",
    ]
    china_row_ids = [record[0] for record in RECORDS if record[1] == "CHN"]
    assert rows(matches_df.select("match_pos", "row_id"), "match_pos") == list(
        enumerate(china_row_ids)
    )


@pytest.mark.parametrize(
    ("origin", "limit", "counts"),
    [("CHN", 10, [4, 2, 10, 16]), ("USA", 3, [0, 1, 3, 4]), ("CHN", 0, [0, 0, 0, 0])],
)
def test_comparison_reports_published_row_counts(
    spark, delivery, tmp_path, origin, limit, counts
):
    timings_df = run_comparison(spark, delivery, f"{tmp_path}/out", origin, limit)
    assert column(timings_df, "(sequential_rows, parallel_rows)", "task_pos") == list(
        zip(counts, counts)
    )
