"""Tests for operator behaviour on a cluster: Python workers on executors, text shuffles and executor loss."""

import re

import pytest

from quayside.llm import queries
from quayside.llm.lm_scoring import TRIE_TOKENS
from quayside.settings import configured
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.benchmark_overlap, queries.source_mix]
)
def test_query_needs_no_python_workers_and_avoids_text_shuffle_for_small_results(
    spark, tables, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    result = query(spark, tables)
    assert not re.search(r"\) Exchange", get_query_plan(result))
    assert (
        len(result.collect())
        == spark.read.parquet(f"{tables}/documents.parquet").count()
    )


def test_ngram_scores_are_consistent_after_shuffle_output_loss(spark, tables):
    multi_partition_conf = {
        TRIE_TOKENS.key: 20_000,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    }
    with configured(spark, multi_partition_conf):
        scores, collected_rows = queries.ngram_scores(spark, tables), []
        for partition in range(scores.rdd.getNumPartitions()):
            collected_rows += spark.sparkContext.runJob(scores.rdd, list, [partition])
            spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(collected_rows, scores.collect())
