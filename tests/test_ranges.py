"""Check range-partitioned windows against a plain Python loop over the sorted rows."""

import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.ranges import RangedWindow
from quayside.operators.search import count_boundaries_below
from quayside.operators.selection import Positions
from quayside.settings import TASK_MAX_ROWS, configured
from tests.support import column, get_query_plan

RNG = random.Random(7)
ROWS = [
    (
        row_id,
        RNG.choice(["hot"] * 5 + ["a", "b", "", None, f"rare{row_id}"]),
        RNG.choice([5] * 4 + [1, 2, 9, row_id]),
    )
    for row_id in RNG.sample(range(1_000), 150)
]


@pytest.fixture(params=[1, 4, 40, 1_000], ids=lambda size: f"ranges_of_{size}")
def table(spark, request):
    with configured(spark, {TASK_MAX_ROWS.key: request.param}):
        yield spark.createDataFrame(
            ROWS, "id bigint, grp string, amount bigint"
        ).checkpoint()


@pytest.fixture(params=[[], ["grp"]], ids=["whole", "grouped"])
def by(request):
    return request.param


def places(by):
    """Yield each row's id, its zero-based position, and its sorted group of (amount, id) pairs."""
    groups = defaultdict(list)
    for row_id, group, amount in ROWS:
        groups[group if by else None].append((amount, row_id))
    for group in map(sorted, groups.values()):
        for pos, (_, row_id) in enumerate(group):
            yield row_id, pos, group


def collect_by_id(df, value_col):
    return dict(df.select("id", value_col).collect())


def test_numbered(table, by):
    numbered_df = RangedWindow(table, ["amount", "id"], by).numbered("place")
    assert collect_by_id(numbered_df, "place") == {
        row_id: pos for row_id, pos, _ in places(by)
    }


def test_at(table, by):
    selected_df = RangedWindow(table, ["amount", "id"], by).at(
        lambda n: F.array(F.lit(3), n - 1), "place", "size"
    )
    assert collect_by_id(selected_df, F.struct("place", "size")) == {
        row_id: (pos, len(group))
        for row_id, pos, group in places(by)
        if pos in (3, len(group) - 1)
    }


def test_accumulated(table, by):
    sums_df = RangedWindow(table, ["amount", "id"], by).accumulated("amount", "sums")
    assert collect_by_id(sums_df, "sums") == {
        row_id: (
            pos,
            sum(amount for amount, _ in group[: pos + 1]),
            sum(amount for amount, _ in group),
        )
        for row_id, pos, group in places(by)
    }


def test_ranked(table, by):
    def get_stats(pos, group):
        amounts = [amount for amount, _ in group]
        return amounts.index(amounts[pos]) + 1, len(amounts), sum(amounts)

    ranked_df = RangedWindow(table, ["amount", "id"], by).ranked("amount", "standing")
    assert collect_by_id(ranked_df, "standing") == {
        row_id: get_stats(pos, group) for row_id, pos, group in places(by)
    }


@pytest.mark.parametrize("length", [1, 10])
def test_with_history(table, by, length):
    history_df = RangedWindow(table, ["amount", "id"], by).with_history(
        ["amount", "id"], length, "earlier"
    )
    assert collect_by_id(history_df, "earlier") == {
        row_id: group[max(pos - length, 0) : pos] for row_id, pos, group in places(by)
    }


def test_skewed_group_of_ties_is_partitioned_evenly(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS grp", "1 AS amount"
    )
    with configured(spark, {TASK_MAX_ROWS.key: 3_000}):
        ranked_df = RangedWindow(skewed_df, ["amount", "id"], ["grp"]).ranked(
            "amount", "standing"
        )
    row_counts = Counter(
        tuple(row)
        for row in ranked_df.select(F.spark_partition_id(), "standing.rank").collect()
    )
    assert {rank for _, rank in row_counts} == {1}
    assert max(row_counts.values()) < 4_500


def test_planning_scales_to_thousands_of_ranges(spark):
    with configured(spark, {TASK_MAX_ROWS.key: 1}):
        window = RangedWindow(
            spark.range(5_000).selectExpr("id", "id % 2 AS grp"), ["grp", "id"], ["grp"]
        )
    start_time = time.perf_counter()
    for result_df in (
        window.ranked("id", "standing"),
        window.with_history(["id"], 2, "earlier"),
    ):
        assert "), 5000)" in get_query_plan(result_df)
    assert time.perf_counter() - start_time < 60


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, tiny_limits):
    numbered_rdd = (
        RangedWindow(spark.range(60), [F.negative("id"), "id"]).numbered("place").rdd
    )
    collected_rows = []
    for partition in range(numbered_rdd.getNumPartitions()):
        collected_rows += spark.sparkContext.runJob(numbered_rdd, list, [partition])
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collected_rows == [(59 - pos, pos) for pos in range(60)]


def test_groups_within_task_limit_use_plain_window(spark):
    uniform_df = spark.range(60_000).selectExpr("id", "id % 500 AS grp")
    assert "Join" not in get_query_plan(
        RangedWindow(uniform_df, ["id"], ["grp"]).numbered("place")
    )


def test_running_sum_of_doubles_is_monotonic_and_ends_at_total(spark, tiny_limits):
    amounts_df = spark.range(300).selectExpr("id", "pow(1.3, 200 - id) AS amount")
    sums = column(
        RangedWindow(amounts_df, ["id"]).accumulated("amount", "sums"),
        "sums",
        order_by="id",
    )
    running_sums = [row.running for row in sums]
    assert running_sums == sorted(running_sums)
    assert running_sums[-1] == sums[-1].total


def test_detects_hot_key_when_duplicates_fill_a_range(spark, tiny_limits):
    assert RangedWindow(
        spark.range(90).selectExpr("least(id, 60) AS id"), ["id"]
    ).has_hot_key
    assert not RangedWindow(spark.range(90), ["id"]).has_hot_key


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, 30_000])
def test_counts_boundaries_below_key(spark, n_cuts):
    keys = [-1, 0, 1, 10, 11, 69, 70, 71, 123_456, 10**9]
    keys_df = spark.createDataFrame([[key] for key in keys], "key bigint")
    result_df = count_boundaries_below(
        keys_df, "key", [str(10 * index) for index in range(n_cuts)], "below"
    )
    assert column(result_df, "below", "key") == [
        sum(10 * index < key for index in range(n_cuts)) for key in keys
    ]


@pytest.mark.parametrize("spread", [300, 10**7, 2**62])
@pytest.mark.parametrize(
    "wanted",
    [[], [0, 199, 77, 77], list(range(0, 200, 3))],
    ids=["none", "few", "many"],
)
def test_position_lookup_handles_dense_and_sparse_ids(spark, spread, wanted):
    ids = sorted(random.Random(spread).sample(range(-spread // 2, spread // 2), 200))
    positions = Positions(
        spark.createDataFrame([[value] for value in ids], "id bigint").checkpoint(),
        "id",
    )
    assert positions.at(wanted) == [ids[pos] for pos in wanted]


def test_rejects_out_of_range_position(spark):
    with pytest.raises(ValueError):
        Positions(spark.range(3), "id").at([3])


def test_rejects_null_positions(spark):
    with pytest.raises(ValueError, match="null"):
        Positions(spark.range(3).selectExpr("nullif(id, 1) AS id"), "id")
