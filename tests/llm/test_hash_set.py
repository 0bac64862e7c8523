import pytest
from pyspark.sql import functions as F

from quayside.llm.hash_set import bloom_prefilter
from quayside.settings import BROADCAST_MAX_BYTES, configured


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(32_768, 500), (4_096, 25_000), (-1, 99_000)]
)
def test_bloom_filter_keeps_each_member_once_at_any_size_limit(
    spark, max_bytes, most_others
):
    with configured(spark, {BROADCAST_MAX_BYTES.key: max_bytes}):
        candidates = bloom_prefilter(
            spark.range(100_000),
            F.xxhash64("id"),
            spark.range(1_000).select(F.xxhash64("id")),
        )
    [[n_members, n_false_positives]] = candidates.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).collect()
    assert (
        candidates.columns == ["id"]
        and n_members == 1_000
        and n_false_positives <= most_others
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        bloom_prefilter(spark.range(10), F.xxhash64("id"), spark.range(0)).collect()
        == []
    )
