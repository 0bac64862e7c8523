"""Test lookup joins, which broadcast a table only if its measured size is small and otherwise salt hot keys."""

import pytest
from pyspark.sql import functions as F

from quayside.operators.lookup import Lookup
from quayside.settings import BROADCAST_MAX_BYTES, TASK_MAX_ROWS, configured
from tests.support import rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have join key 0 and another third have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(400).selectExpr("int(id) AS key", "-id AS found")


@pytest.mark.parametrize(("text_length", "is_small"), [(1, True), (10_000, False)])
def test_size_is_measured_in_bytes(spark, text_length, is_small):
    with configured(spark, {BROADCAST_MAX_BYTES.key: 5_000}):
        lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), text_length))
        assert Lookup.measured(lookup_df, "id").is_small == is_small


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("is_small", [True, False])
def test_broadcast_and_salted_joins_match_regular_join(
    spark, skewed, table, how, is_small
):
    with configured(spark, {TASK_MAX_ROWS.key: 50}):
        joined_df = Lookup(table, "key", is_small).join(skewed, how, spread_by="id")
    assert rows(joined_df, "id") == rows(skewed.join(table, "key", how), "id")


def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed, table):
    with configured(spark, {TASK_MAX_ROWS.key: 50, **NO_BROADCAST_CONF}):
        joined_df = Lookup(table, "key", is_small=False).join(
            skewed, "left", spread_by="id"
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("found"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 2_000
