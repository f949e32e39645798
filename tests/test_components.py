"""Connected components on graphs that need many steps."""

from __future__ import annotations

import random

from tallyspark.operators.components import connected_components


def test_long_chain_in_random_order_is_one_component(spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (1000, 1001), (1001, 1001), (1001, 1000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in nodes} | {1000: 1000, 1001: 1000}
