import random

import pytest

from quayside.llm.components import connected_components
from tests.llm.support import brute_force_components

RNG = random.Random(1)
SHUFFLED = RNG.sample(range(120), 120)
GRAPHS = {
    "none": [],
    "loops_and_repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "path": list(zip(SHUFFLED, SHUFFLED[1:])),
    "hub_that_is_greatest": [(119, node) for node in range(60)],
    "sparse": [(RNG.randrange(120), RNG.randrange(120)) for _ in range(80)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_brute_force(spark, name):
    edges = set(GRAPHS[name])
    component_ids = brute_force_components(
        120, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = connected_components(
        spark.createDataFrame(GRAPHS[name], "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(component_ids) if node != root
    ]
