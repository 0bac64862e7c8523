"""Test the outputs and rerun behavior of the customs jobs using synthetic deliveries."""

import csv
import datetime
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quayside.plans.comparison import run_comparison
from quayside.plans.customs.amendments import run_mean_refresh, run_merge
from quayside.plans.customs.deliveries import run_load
from quayside.plans.customs.export import run_export
from quayside.plans.customs.report import run_report
from quayside.sources.csv_reader import csv_scan
from quayside.sources.tables import CUSTOMS_AMENDMENTS, CUSTOMS_RECORDS
from quayside.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    rows,
    get_query_sql,
)

SAMPLE_CUSTOMS_CSV = """countryorigin_iso3,dutiablevaluephp,remarks
CHN,10,Piñas
CHN,20,
JPN,100,
CHN,1.2.3,not a number
CHN,90,
NA,500,
CHN,N/A,
USA,,
JPN,100,
chn,0,
JPN,-20,
"""


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "imports_1.csv").write_text(
        SAMPLE_CUSTOMS_CSV, encoding="latin-1"
    )
    return str(tmp_path / "in")


def test_report_publishes_full_results(spark, inbox, tmp_path, any_limits):
    summary = run_report(spark, inbox, str(tmp_path))
    matches, means, quarantine = (
        read_published(spark, f"{tmp_path}/{n}")
        for n in ("matches", "means", "quarantine")
    )
    assert summary.groupBy("section").count().orderBy("section").collect() == [
        ("aggregate", 4),
        ("filter", 4),
        ("sort", 5),
    ]
    assert column(matches, "row_id", "match_pos") == [0, 1, 3, 5]
    assert column(matches, "remarks", "match_pos")[0] == "Piñas"
    assert column(means, "mean_value", "origin_pos") == [40, 60, None, 0]
    assert rows(quarantine.select("reason", "record")) == [
        ("bad_value", "CHN,1.2.3,not a number")
    ]
    ids_by_file = [
        pq.read_table(path)["row_id"].to_pylist()
        for path in sorted(tmp_path.glob("sorted/*/*.parquet"))
    ]
    assert [row_id for row_ids in ids_by_file for row_id in row_ids] == [
        4,
        2,
        7,
        3,
        1,
        0,
        8,
        9,
        5,
        6,
    ]


def test_chunked_report_applies_origin_and_limit(spark, inbox, tmp_path):
    summary = run_report(spark, inbox, str(tmp_path), origin="JPN", limit=8, n_chunks=4)
    assert rows(
        summary.where("section = 'filter'").select("row_id", "chunk_id"), "row_id"
    ) == [(2, 2), (7, 4)]
    assert column(summary.where("section = 'aggregate'"), "value_php", "pos") == [
        52.5,
        100,
        None,
    ]


def test_per_chunk_filter_and_sort_match_unchunked_results(
    spark, inbox, tmp_path, any_limits
):
    run_report(spark, inbox, str(tmp_path), n_chunks=2)
    matches, sorted_df = (
        read_published(spark, f"{tmp_path}/{name}") for name in ("matches", "sorted")
    )
    assert column(matches, "(row_id, chunk_id, chunk_pos)", "match_pos") == [
        (0, 1, 0),
        (1, 1, 1),
        (3, 1, 2),
        (5, 2, 0),
    ]
    assert column(matches, "match_pos", "row_id") == [0, 1, 2, 3]
    assert column(sorted_df, "row_id", "sort_pos") == [4, 2, 7, 3, 1, 0, 8, 9, 5, 6]
    assert column(sorted_df, "chunk_pos", "sort_pos") == [0, 1, 0, 2, 3, 4, 1, 2, 3, 4]


def test_report_preserves_source_columns_like_pandas(spark, tmp_path):
    path = tmp_path / "other.csv"
    header = "net.kg,countryorigin_iso3,größe,sealed,dutiablevaluephp"
    path.write_text(f"{header}\n1.5,CHN,€,True,7\n,JPN,L,False,9\n", "utf-8")
    run_report(spark, str(path), f"{tmp_path}/out", encoding="utf-8")
    actual = (
        read_published(spark, f"{tmp_path}/out/sorted")
        .orderBy("sort_pos")
        .drop("sort_pos", "row_id", "file_id")
    )
    expected = pd.read_csv(path).sort_values(
        "dutiablevaluephp", ascending=False, ignore_index=True
    )
    pd.testing.assert_frame_equal(actual.toPandas(), expected)


@pytest.mark.parametrize("job", [run_report, run_comparison])
def test_chunk_count_below_one_fails_fast(spark, tmp_path, job):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, str(tmp_path / "absent"), str(tmp_path), n_chunks=0)


def test_comparison_table_matches_logged_timings(spark, inbox, tmp_path):
    *tasks, total = rows(run_comparison(spark, inbox, str(tmp_path)), "task_pos")
    assert [row[:4] for row in [*tasks, total]] == [
        (0, "Filter Data", 4, 4),
        (1, "Aggregate Data", 4, 4),
        (2, "Sort Data", 10, 10),
        (3, "TOTAL", 18, 18),
    ]
    [log] = [path.read_text() for path in tmp_path.glob("log/*/*.txt")]
    sections = log.split("=== Sequential Processing ===")[1].split(
        "=== Parallel Processing ==="
    )
    for phase, section, index in zip(["Sequential", "Parallel"], sections, [4, 5]):
        durations = [
            float(seconds)
            for seconds in re.findall(r"> Task done in (\d+\.\d{4}) seconds\.", section)
        ]
        assert durations == [task[index] for task in tasks]
        assert total[index] == pytest.approx(sum(durations))
        assert f"{phase} Processing Time Total: " in section
    assert (
        column(
            read_published(spark, f"{tmp_path}/parallel/means"),
            "mean_value",
            "origin_pos",
        )[0]
        == 52.5
    )


def test_load_is_idempotent(spark, inbox, tmp_path):
    for _ in range(2):
        run_load(spark, inbox, str(tmp_path))
    assert column(
        read_published(spark, f"{tmp_path}/records"), "row_id", "row_id"
    ) == list(range(10))


def test_export_writes_standard_csv_and_overwrites_on_rerun(
    spark, awkward_tables, tmp_path
):
    records = CUSTOMS_RECORDS.read(spark, awkward_tables)
    run_export(records, str(tmp_path))
    japan_df = records.where("countryorigin_iso3 = 'JPN' AND port <> ''")
    assert run_export(japan_df, str(tmp_path)).count() == japan_df.count()
    [path] = tmp_path.glob("[!_]*/*/*.csv")
    with path.open(encoding="latin-1", newline="") as file:
        exported_rows = sorted(
            csv.DictReader(file), key=lambda record: int(record["record_id"])
        )
    assert path.parent.name == "folder=JPN"
    assert list(exported_rows[0]) == records.columns
    assert [record["port"] for record in exported_rows] == column(
        japan_df, "port", "record_id"
    )
    scanned_df = csv_scan(spark, str(tmp_path))
    assert column(scanned_df, "record_id", "record_id") == [
        int(row["record_id"]) for row in exported_rows
    ]


def test_amendment_merge_is_idempotent(spark, awkward_tables, tmp_path):
    amendments = CUSTOMS_AMENDMENTS.read(spark, awkward_tables)
    merged_df = run_merge(
        CUSTOMS_RECORDS.read(spark, awkward_tables), amendments, str(tmp_path)
    )
    assert_same_rows(
        run_merge(merged_df, amendments, str(tmp_path)).collect(), merged_df.collect()
    )
    quarantine = read_published(spark, f"{tmp_path}/set_aside")
    assert {row.change_kind for row in quarantine.collect()} == {"UPSERT", None}


def test_refresh_skips_stored_months_and_backfills_from_late_amendment(
    spark, awkward_tables, tmp_path
):
    def count_versions_per_month():
        return [
            len(list(month_dir.iterdir())) for month_dir in sorted(tmp_path.iterdir())
        ]

    records = CUSTOMS_RECORDS.read(spark, awkward_tables)
    amendments = CUSTOMS_AMENDMENTS.read(spark, awkward_tables)
    late_id = (
        amendments.where("change_kind = 'upsert' AND month(amended_at) = 5")
        .first()
        .amendment_id
    )
    on_time_df = amendments.where(f"amendment_id <> {late_id}")
    run_mean_refresh(
        records,
        on_time_df.where(on_time_df.amended_at < datetime.date(2019, 3, 1)),
        str(tmp_path),
    )
    assert count_versions_per_month() == [1, 1]
    run_mean_refresh(records, on_time_df, str(tmp_path))
    assert count_versions_per_month() == [1, 1, 1, 1, 1, 1]
    summary = run_mean_refresh(records, amendments, str(tmp_path))
    assert count_versions_per_month() == [1, 1, 1, 2, 2, 2]
    assert_matches_sql(summary, get_query_sql("origin_mean_refresh"), awkward_tables)
