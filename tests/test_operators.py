"""Test the operators on a ten-row DataFrame whose results can be verified by hand."""

import math
import statistics

import pytest
from pyspark.errors import AnalysisException

from quayside.operators.aggregates import (
    column_totals,
    group_mean,
    row_count,
    append_total_row,
)
from quayside.operators.chunks import (
    chunk_assign,
    chunk_group_mean,
    mean_of_chunk_means,
    sort_within_chunks,
    with_chunks,
)
from quayside.operators.clipping import clipped_mean
from quayside.operators.ordering import head_n, row_ordinal, row_slice, sort_desc, top_k
from quayside.operators.profile import column_profile
from quayside.operators.quantiles import exact_medians, exact_quantiles
from quayside.operators.relational import (
    filter_eq,
    latest_per_key,
    project_columns,
    union_all,
)
from quayside.settings import FILE_OPEN_COST, TASK_MAX_ROWS, configured
from tests.support import column, rows


@pytest.fixture(scope="module", params=[None, math.nan], ids=["null", "nan"])
def ten(spark, request):
    """Return ten rows with non-contiguous IDs in reverse order. Missing values are parametrized as null or NaN."""
    missing = request.param
    origins = ["CHN", "CHN", "JPN", "CHN", None, "CHN", "USA", "JPN", "chn", "JPN"]
    values = [10.0, 20.0, 100.0, 90.0, 500.0, missing, missing, 100.0, 0.0, -20.0]
    data = list(zip(range(0, 100, 10), origins, values))[::-1]
    return spark.createDataFrame(
        data, "id bigint, origin string, value double"
    ).checkpoint()


def test_filter_requires_exact_match(ten):
    assert column(filter_eq(ten, "origin", "CHN"), "id", "id") == [0, 10, 30, 50]
    assert filter_eq(ten, "origin", None).isEmpty()


def test_projection_reorders_and_renames_columns(ten):
    assert project_columns(ten, {"value": "Value (PHP)", "id": "id"}).columns == [
        "Value (PHP)",
        "id",
    ]


def test_row_count_includes_rows_with_missing_values(ten):
    assert rows(row_count(ten)) == [(10,)]


def test_group_mean_drops_null_keys_and_keeps_groups_without_values(ten):
    assert rows(group_mean(ten, "origin", "value"), "origin") == [
        ("CHN", 40),
        ("JPN", 60),
        ("USA", None),
        ("chn", 0),
    ]


def test_mean_of_chunk_means_is_unweighted(ten):
    merged_df = mean_of_chunk_means(with_chunks(ten, 4, "id"), "origin", "value")
    assert rows(merged_df, "origin") == [
        ("CHN", 2, 52.5),
        ("JPN", 2, 70),
        ("USA", 0, None),
        ("chn", 1, 0),
    ]


def test_single_chunk_mean_matches_group_mean(ten):
    merged_df = mean_of_chunk_means(with_chunks(ten, 1, "id"), "origin", "value")
    assert rows(merged_df.drop("n_chunks"), "origin") == rows(
        group_mean(ten, "origin", "value"), "origin"
    )


def test_chunk_means_include_value_counts(ten):
    means = (
        chunk_group_mean(with_chunks(ten, 4, "id"), "origin", "value")
        .filter("origin = 'CHN'")
        .drop("origin")
    )
    assert rows(means, "chunk_id") == [(1, 2, 15), (2, 1, 90), (3, 0, None)]


@pytest.mark.parametrize("label", [chunk_assign, with_chunks])
@pytest.mark.parametrize(
    ("n_rows", "n_chunks"), [(10, 4), (3, 4), (4, 4), (0, 2), (9, 1), (450, 200)]
)
def test_remainder_rows_are_assigned_to_last_chunk(spark, label, n_rows, n_chunks):
    expected = [
        chunk for chunk in range(1, n_chunks) for _ in range(n_rows // n_chunks)
    ]
    expected += [n_chunks] * (n_rows - len(expected))
    assert (
        column(label(spark.range(0, 7 * n_rows, 7), n_chunks, "id"), "chunk_id", "id")
        == expected
    )


@pytest.mark.parametrize("label", [chunk_assign, with_chunks])
def test_rejects_chunk_count_below_one(spark, label):
    with pytest.raises(ValueError, match="at least 1"):
        label(spark.range(3), 0, "id")


def test_sort_puts_missing_last_and_breaks_ties_by_position(ten):
    sorted_df = sort_desc(ten, "value", "id").select("sort_pos", "id")
    assert sorted_df.collect() == list(
        enumerate([40, 20, 70, 30, 10, 0, 80, 90, 50, 60])
    )


def test_chunks_are_sorted_independently(ten):
    sorted_df = sort_within_chunks(with_chunks(ten, 4, "id"), "value", "id")
    assert column(sorted_df, "chunk_pos", "id") == [1, 0, 0, 1, 0, 1, 3, 0, 1, 2]


@pytest.mark.parametrize("k", [0, 2, 5, 20, 5_000])
def test_top_k_is_prefix_of_full_sort(ten, k):
    assert (
        column(top_k(ten, "value", k, "id"), "id", "sort_pos")
        == [40, 20, 70, 30, 10, 0, 80, 90, 50, 60][:k]
    )


@pytest.mark.parametrize("threshold", [-1, 1_000])
def test_top_k_per_group(spark, ten, threshold):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert column(top_k(ten, "value", 1, "id", by=["origin"]), "id", "id") == [
            20,
            30,
            40,
            60,
            80,
        ]


def test_top_k_keeps_rows_with_null_position(spark):
    df = spark.createDataFrame(
        [(None, 3.0), (1, 2.0), (2, 1.0)], "id bigint, value double"
    )
    assert column(top_k(df, "value", 2, "id"), "value", "sort_pos") == [3, 2]


def test_supports_column_names_with_dots(ten):
    dotted_df = ten.toDF("id", "origin.iso", "value.php")
    assert filter_eq(dotted_df, "origin.iso", "JPN").count() == 3
    assert project_columns(dotted_df, {"value.php": "value"}).columns == ["value"]
    assert ("JPN", 60) in rows(group_mean(dotted_df, "origin.iso", "value.php"))
    assert column(top_k(dotted_df, "value.php", 1, "id"), "id", "id") == [40]


def test_large_integers_sort_without_precision_loss(spark):
    df = spark.createDataFrame(
        [(1, 2**62), (2, None), (3, 2**62 + 1), (4, -5)], "id bigint, value bigint"
    )
    assert column(sort_desc(df, "value", "id"), "id", "sort_pos") == [3, 1, 4, 2]


def test_head_follows_input_order(ten):
    assert column(head_n(ten, 3, "id"), "id", "head_pos") == [0, 10, 20]


@pytest.mark.parametrize(
    ("start", "stop"), [(2, 4), (0, 10), (8, 50), (5, 5), (7, 3), (20, 30)]
)
def test_slice_is_half_open(ten, start, stop):
    sliced_df = row_slice(ten, start, stop, "id").select("row_id", "id")
    assert rows(sliced_df, "id") == [
        (index, 10 * index) for index in range(10)[start:stop]
    ]


def test_row_ordinal_supports_special_column_names_and_rejects_collisions(spark):
    df = spark.range(2).selectExpr("id", "id AS `net.mass (kg)`")
    assert rows(row_ordinal(df, ["net.mass (kg)"]), "id") == [(0, 0, 0), (1, 1, 1)]
    with pytest.raises(ValueError, match="already has"):
        row_ordinal(df, ["id"], name="id")


def test_union_resolves_columns_by_name_and_keeps_duplicates(ten):
    union_df = union_all([ten, ten.select("value", "origin", "id")])
    assert column(union_df, "id", "id") == sorted(2 * list(range(0, 100, 10)))
    with pytest.raises(AnalysisException):
        union_all([ten, ten.drop("value")])


def test_latest_per_key_preserves_all_columns(ten):
    latest_df = latest_per_key(ten, ["origin"], ["id"], count_as="n").filter(
        "origin = 'JPN'"
    )
    assert rows(latest_df) == [(90, "JPN", -20, 3)]


def test_totals_skip_missing_values(ten):
    assert rows(column_totals(ten, ["value"])) == [(800,)]
    assert rows(append_total_row(ten, "origin", ["value"]).filter("id IS NULL")) == [
        (None, "TOTAL", 800)
    ]


def test_total_is_zero_for_empty_input(ten):
    assert rows(append_total_row(ten.limit(0), "origin", ["id", "value"])) == [
        (0, "TOTAL", 0)
    ]


def test_quantiles_are_discrete_and_medians_interpolate(ten):
    two_row_df = ten.filter("id < 20")
    assert rows(
        exact_quantiles(two_row_df, ["origin"], "value", {"p50": 50, "p51": 51}, "id")
    ) == [("CHN", 2, 10, 20)]
    assert rows(exact_medians(two_row_df, ["origin"], "value", "id")) == [
        ("CHN", 2, 15)
    ]


def test_profile_counts_nan_as_missing(ten):
    assert rows(column_profile(ten), "column_name") == [
        ("id", 10, 0, 10),
        ("origin", 10, 1, 4),
        ("value", 10, 2, 7),
    ]


def test_profile_parallelism_scales_with_cell_count(spark, tmp_path):
    sc = spark.sparkContext
    path = str(tmp_path / "table")
    n_tasks = 5 * sc.defaultParallelism
    n_rows = 200 * n_tasks
    df = spark.range(0, n_rows, 1, 1).selectExpr("id", "nullif(id % 4, 0) AS rest")
    df.write.option("parquet.block.size", 1).parquet(path)
    sc.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        with configured(spark, {TASK_MAX_ROWS.key: 400, FILE_OPEN_COST: 0}):
            profile = rows(column_profile(spark.read.parquet(path)), "column_name")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert profile == [("id", n_rows, 0, n_rows), ("rest", n_rows, n_rows // 4, 3)]
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("profile")
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        sum(
            tracker.getStageInfo(stage).numCompletedTasks >= n_tasks for stage in stages
        )
        >= 3
    )


def test_clipped_mean_is_exact_with_outliers_in_preaggregated_range(spark):
    """The extreme value widens the initial pre-aggregated range enough to include the next two outliers."""
    values = [100.0 + step / 100 for step in range(60)] + [103.0, 150.0, 1e6, 1e200]
    inliers, n_iterations = values, 0
    while True:
        log_values = [math.log(value) for value in inliers]
        mean, threshold = statistics.fmean(log_values), 3 * statistics.stdev(log_values)
        next_inliers = [
            value
            for value, log_value in zip(inliers, log_values)
            if abs(log_value - mean) <= threshold
        ]
        if next_inliers == inliers:
            break
        inliers, n_iterations = next_inliers, n_iterations + 1
    df = spark.createDataFrame(
        [(i, "CHN", v) for i, v in enumerate(values)],
        "id bigint, origin string, v double",
    )
    assert n_iterations == 4
    assert rows(clipped_mean(df, "origin", "v", "id")) == [
        (
            "CHN",
            len(values),
            len(inliers),
            n_iterations,
            pytest.approx(statistics.fmean(inliers)),
        )
    ]
