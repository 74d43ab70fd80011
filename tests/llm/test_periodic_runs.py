"""Periodic runs against a comparison at every distance; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import periodic_runs as P

_random = random.Random(11)


def brute(words: list) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), from the definition."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)     # the smallest period comes first
            at = end + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(size: int, letters: int) -> list[int]:
    """Random words with stretches that repeat, one after the other and inside each other."""
    words = []
    while len(words) < size:
        piece = _random.choices(range(letters), k=_random.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))
        if _random.random() < 0.3:
            piece = piece * 4 + piece[:1]
        words += (piece * _random.randint(1, 6))[:_random.randint(1, 300)]
    return words[:size]


@pytest.mark.parametrize("size, letters", [(6, 1), (30, 2), (200, 2), (200, 50), (900, 3), (900, 99)])
def test_runs_equal_the_definition(size, letters):
    for _ in range(40):
        words = repetitive(size, letters)
        assert [tuple(r) for r in P.runs_of(np.array(words), size).tolist()] == brute(words)


@pytest.mark.parametrize("period", [1, 2, 7, 8, 9, 15, 16, 31, 32, 33, 100, 255, 256, 257])
def test_the_shortest_run_of_each_period(period):
    rare = list(range(10, 10 + period))
    for length in (max(6, 4 * period) - 1, max(6, 4 * period)):
        words = [1, 2, 3] + [rare[i % period] for i in range(length)] + [4, 5]
        found = P.runs_of(np.array(words), len(words)).tolist()
        assert found == ([[3, length, period]] if length >= max(6, 4 * period) else [])


def collapse(words: list) -> str:
    gone = {i for a, n, q in brute(words) for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_a_table(spark):
    texts = [None, "", " \n ", "one", "no " * 5, "no " * 6, "Ha ha Ha ha Ha ha Ha ha", "a b c d " * 30_000,
             "é\x85x y " * 9, "same same same"] + [
        " ".join(f"w{w}" for w in repetitive(_random.randint(1, 400), 4)) for _ in range(60)]
    # Equal neighbours: a run must not go on from one text to the next.
    texts += ["same same same"] * 5
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs string").repartition(3)
    rows = P.find_runs(docs).withColumn("best", P.strongest(F.col("runs"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w for w in re.split("[ \t-\r]+", r.text or "") if w]
        if len(words) > 1000:
            assert [tuple(x) for x in r.runs] == [(0, len(words), 4)] and r.collapsed == "a b c d"
            continue
        want = brute(words)
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == collapse(words)
        best = max(want, key=lambda x: x[1] / x[2], default=None)
        assert (r.best and tuple(r.best)) == best
    assert P.find_runs(docs.limit(0)).count() == 0
