"""Connected components of made-up links, also where one node has most of them."""

import random

from tankbooks.llm.components import components


def test_components_have_their_smallest_node(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(60)] + [(5000, i) for i in range(100, 2600)]  # a path and a star
    pairs += [(a, a + rng.randrange(3)) for a in range(7000, 7100)] + [(9, 9)]
    group = {node: node for pair in pairs for node in pair if pair[0] != pair[1]}
    for _ in range(70):
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == group
