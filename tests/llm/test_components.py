"""Connected components against plain Python."""

from __future__ import annotations

import random

import pytest

from feedloom.llm.components import components, look_up


def smallest_reachable(links):
    label = {k: k for link in links for k in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


_random = random.Random(5)
GRAPHS = {
    "none": [],
    "star": [(500, k) for k in range(300)],
    "chain": [(k * 37 % 1009, (k + 1) * 37 % 1009) for k in range(400)],
    "random": [(_random.randrange(200), _random.randrange(-200, 200)) for _ in range(150)],
    "repeated": [(1, 2), (1, 2), (2, 1), (3, 3)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    links = GRAPHS[name]
    found = components(spark.createDataFrame(links, "a long, b long"), max_rounds=12).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.label for r in found} == smallest_reachable(links)


def test_look_up_keeps_every_row(spark):
    rows = spark.createDataFrame([(k, k % 3) for k in range(50)] + [(None, 0), (7, None), (7, 1)],
                                 "id long, key long")
    table = spark.createDataFrame([(0, "a"), (1, "b")], "key long, name string")
    found = look_up(rows, "key", table, "id").collect()
    assert len(found) == 53
    assert all(r.name == {0: "a", 1: "b"}.get(r.key) for r in found)
