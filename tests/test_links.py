"""Links shortened within tasks join the same nodes as before."""

from __future__ import annotations

from feedloom.functions import links as L
from feedloom.operators import topics as T


def test_links_of_one_task_lead_straight_to_the_smallest_node(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)], "a long, b long").coalesce(1)
    found = {(r.a, r.b) for r in L.shortened(chain).collect()}
    assert found == {(0, k) for k in range(1, 301)}


def test_groups_and_chunks_stay_apart(spark):
    rows = [("u", "b", "a"), ("u", "c", "b"), ("v", "c", "b"), ("v", "d", "d"), ("w", "e", "e")]
    links = spark.createDataFrame(rows, "universe string, a string, b string").coalesce(1)
    found = {tuple(r) for r in L.shortened(links, "universe").collect()}
    assert found == {("u", "a", "b"), ("u", "a", "c"), ("v", "b", "c"), ("v", "d", "d"),
                     ("w", "e", "e")}


def test_a_chain_within_one_task_takes_one_round(spark):
    keys = [f"{k * 37 % 1009:04d}" for k in range(400)]
    links = spark.createDataFrame([("u", a, b) for a, b in zip(keys, keys[1:])],
                                  "universe string, a string, b string").coalesce(1)
    nodes = spark.createDataFrame([("u", k) for k in keys], "universe string, article_key string")
    found = T.connected_components(nodes, links, max_rounds=1).collect()
    assert len(found) == 400 and {r.label for r in found} == {"0000"}
