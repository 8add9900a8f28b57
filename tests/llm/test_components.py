"""Components of linked pairs against a search over plain sets."""

import random

import pytest

from crashlens.llm.components import smallest_linked


def expected(links):
    """The smallest node each node reaches, by merging sets."""
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items() if node != min(members)}


def shapes():
    rng = random.Random(5)
    ids = rng.sample(range(-10**12, 10**12), 400)
    yield "chain", list(zip(ids[:60], ids[1:60]))
    yield "star around a middle node", [(sorted(ids)[200], other) for other in ids]
    yield "random", [tuple(rng.sample(ids, 2)) for _ in range(260)]
    yield "repeated, reversed and to itself", [(1, 2), (2, 1), (1, 2), (3, 3), (5, 4)]
    yield "none", []


@pytest.mark.parametrize("min_heavy", [100_000, 65])
@pytest.mark.parametrize("links", [pytest.param(links, id=name) for name, links in shapes()])
def test_smallest_linked(spark, links, min_heavy):
    found = smallest_linked(spark.createDataFrame(links, "a long, b long"), min_heavy=min_heavy).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["smallest"] for row in found} == expected(links)
