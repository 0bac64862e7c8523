import math

import numpy as np
import pytest

from quayside.llm.embedding_dedup import PStableLSH, group_similar_embeddings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def table(spark, vectors, labels):
    return spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels)), SCHEMA
    )


def test_link_counts_and_components_match_brute_force(spark, any_scale):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((12, 16))[np.minimum(rng.integers(0, 20, 90), 11)]
    noise = rng.choice([0, 0.1, 0.3], (90, 1)) * rng.standard_normal((90, 16))
    vectors = (centroids + noise) * rng.choice([1, 8], (90, 1))
    labels = rng.integers(0, 2, 90)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = brute_force_components(90, lambda a, b: adjacency[a, b])
    groups = group_similar_embeddings(
        table(spark, vectors, labels.tolist()), within="label", recall=0.9999
    )
    assert sorted(
        groups.select("vec_id", "n_links", "component_id", "kept").collect()
    ) == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(90)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(9)
    bases = np.linalg.qr(rng.standard_normal((1_000, 64, 2)))[0]
    cosines = np.where(np.arange(1_000) < 800, 0.93001, 0.92999)[:, None]
    neighbors = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    groups = group_similar_embeddings(
        table(spark, np.vstack([bases[:, :, 0], neighbors]), [0] * 2_000)
    )
    n_links = [row.n_links for row in groups.orderBy("vec_id").take(1_000)]
    assert sum(n_links[:800]) >= 0.97 * 800
    assert max(n_links) == 1 and not any(n_links[800:])


@pytest.mark.parametrize("n_vectors", [10**5, 10**9])
def test_lsh_limits_collisions_and_preserves_recall_as_input_grows(n_vectors):
    vectors, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((1_000, 64, 2))
    )[0].transpose(2, 0, 1)
    lsh = PStableLSH(math.sqrt(2 - 2 * 0.93), 0.99, n_vectors, seed=0)
    buckets = lsh.buckets(vectors)
    neighbors = 0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal
    assert (buckets == lsh.buckets(neighbors)).any(axis=1).mean() >= 0.97
    assert (buckets == lsh.buckets(orthogonal)).mean() * n_vectors < 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unlinked = [(index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)]
    unlinked += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    linked = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(unlinked + linked, SCHEMA))
    result = group_similar_embeddings(vectors, within="label").collect()
    assert_conflicting_columns_preserved(result)
    assert_same_rows(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result],
        [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in linked],
    )


def test_handles_empty_input(spark):
    assert (
        group_similar_embeddings(
            spark.createDataFrame([], SCHEMA), within="label"
        ).collect()
        == []
    )
