from collections import Counter

import pytest

from quayside.llm.mixing import emit_mix, plan_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def create_corpus_df(spark, docs_per_source):
    """Create a corpus with the given number of two-word documents per source."""
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return spark.createDataFrame(
        [(doc_id, f"word\t{doc_id} ", name) for doc_id, name in enumerate(sources)],
        SCHEMA,
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, any_scale):
    # Of 10,000 words, Z is allocated 3,846 but capped at 600. That raises null from 3,846 to 5,875, over its 4,800 cap.
    docs = create_corpus_df(spark, {"a": 3_000, "Z": 100, None: 800, "é": 1_100})
    plan = plan_mix(docs, (5, 2, 1)).collect()
    targets = {"Z": 600, "a": 4_600 * 2 / 3, "é": 4_600 / 3, None: 4_800}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * row.n_copies
        assert row.n_copies - int(row.rate) in (0, 1) and row.n_copies <= 3
    assert sampled_sizes == pytest.approx(targets, rel=0.06)


def test_mix_contains_every_planned_copy_regardless_of_partitioning(spark):
    docs = create_corpus_df(spark, {"a": 40, "b": 200, "unweighted": 10})
    weights = {"a": 1, "b": 1.5}
    plan = plan_mix(docs, weights).collect()
    mix = (
        emit_mix(plan_mix(docs.repartition(5), weights))
        .select("doc_id", "copy_no")
        .collect()
    )
    assert sorted(mix) == sorted(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.n_copies)
    )
    assert {row.source: row.rate for row in plan} == pytest.approx(
        {"a": 2.5, "b": 0.75, "unweighted": 0}
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (None, "a b", None),
        *[(3, "w " * 99_999, None)] * 2,
    ]
    plan = plan_mix(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), (5, 2, 1)
    ).collect()
    assert_conflicting_columns_preserved(plan)
    assert sorted(
        (row.size, row.source_size, row.target, row.n_copies) for row in plan
    ) == [
        *[(0, 0, 0.0, 0)] * 2,
        (2, 200_000, 200_000.0, 1),
        *[(99_999, 200_000, 200_000.0, 1)] * 2,
    ]


def test_empty_input_and_invalid_weights(spark):
    assert emit_mix(plan_mix(create_corpus_df(spark, {}), (1,))).collect() == []
    with pytest.raises(ValueError, match="weight"):
        plan_mix(create_corpus_df(spark, {"a": 1}), {"a": -1})
