"""Check that query plans have the properties needed to scale to large inputs."""

import re

import pytest

from quayside.queries import catalog
from quayside.settings import configured
from tests.support import get_query_plan


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_query_plan(catalog()[name](spark, str(data_dir / "sf0.1")))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_origin_filter_is_pushed_down(plan_of):
    assert "EqualTo(countryorigin_iso3,CHN)" in plan_of("filter_eq")


def test_row_slice_pushes_down_record_id_range(plan_of):
    assert re.search(
        r"GreaterThanOrEqual\(record_id,\d+\), LessThanOrEqual\(record_id,\d+\)",
        plan_of("row_slice"),
    )


def test_chunk_group_mean_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("chunk_group_mean")
    assert (
        "ReadSchema: struct<record_id:bigint,countryorigin_iso3:string,dutiablevaluephp:double>"
        in plan
    )
    assert count_shuffles(plan) == 1 and "partial_avg" in plan


@pytest.mark.parametrize("name", ["top_k", "head_n"])
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


@pytest.mark.parametrize("name", ["top_records_per_origin", "origin_stratified_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "filter_eq",
        "chunk_assign",
        "sort_within_chunks",
        "value_rank_in_origin",
        "value_concentration",
    ],
)
def test_row_numbering_uses_multiple_partitions(plan_of, name):
    plan = plan_of(name)
    assert "SinglePartition" not in plan
    assert (
        int(re.search(r"direct_shuffle_partition_id\(_range#\d+\), (\d+)", plan)[1]) > 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "timing_table",
        "printed_total_check",
        "printed_means_compare",
        "approx_value_percentile",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_regex_runs_once_per_log_section(plan_of):
    assert plan_of("timing_table").count("regexp_extract_all") == 2


@pytest.mark.parametrize(
    "name", ["run_log_validation", "worker_progress", "run_speedup"]
)
def test_log_text_is_never_shuffled(spark, plan_of, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
    assert shuffle_inputs and not any("log#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("top_k", 1),
        ("group_mean", 4),
        ("mean_of_chunk_means", 8),
        ("sort_desc", 8),
        ("row_slice", 10),
    ],
)
def test_query_stays_within_job_count_limit(spark, data_dir, name, most):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        catalog()[name](spark, str(data_dir / "sf0.1")).write.format("noop").mode(
            "append"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(name)) <= most
