"""Transfers of least cost against exhaustive search, and shards on disk; rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from feedloom.llm import resharding as R
from feedloom.session import fresh_dir

_random = random.Random(5)


def test_transfers_cost_as_little_as_any():
    for _ in range(60):
        old, new = _random.randint(1, 4), _random.randint(1, 4)
        sizes = [0] * old
        for _ in range(6):
            sizes[_random.randrange(old)] += 1
        room = [0] * new
        for _ in range(_random.randint(6, 7)):
            room[_random.randrange(new)] += 1
        costs = np.array([[_random.randint(0, 9) for _ in range(new)] for _ in range(old)])
        flow = R.least_transfers(sizes, room, costs)
        assert flow.sum(axis=1).tolist() == sizes and (flow.sum(axis=0) <= room).all()
        units = [i for i, n in enumerate(sizes) for _ in range(n)]
        seats = [j for j, n in enumerate(room) for _ in range(n)]
        best = min(sum(costs[i, j] for i, j in zip(units, p)) for p in permutations(seats, 6))
        assert (flow * costs).sum() == best


def test_only_the_surplus_moves():
    sizes = [_random.randrange(10**12) for _ in range(60)]
    room = R.even_capacities(sum(sizes), 90)
    flow = R.least_transfers(sizes, room)
    assert flow.sum() - np.trace(flow) == sum(max(0, s - r) for s, r in zip(sizes, room))
    with pytest.raises(ValueError):
        R.least_transfers([5], [4])


def contents(stored):
    rows = stored.rows().collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(r.size == len((r.doc.text or "").encode()) + 8 for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    return Counter(tuple(r.doc) for r in rows), sizes, rows


def test_shards_keep_every_row_and_get_their_sizes(spark):
    hot = "the same text in a third of all rows"
    texts = [hot if k % 3 == 0 else f"é{k % 500} " * _random.randint(0, 60) for k in range(3000)]
    table = [(k, t, "a", k % 7) for k, t in enumerate(texts)] + [(None, None, None, None)] * 5
    docs = spark.createDataFrame(table, "doc_id long, text string, shard string, file int").repartition(5)
    stored = R.write_shards(docs, fresh_dir(spark, "shards"), 5)
    rows, first, _ = contents(stored)
    assert rows == Counter(table)
    for shards in (5, 8, 3):
        before = {r.file for r in stored.files().collect()}
        stored = R.reshard(stored, shards=shards)
        rows, sizes, placed = contents(stored)
        assert rows == Counter(table)
        assert set(sizes) == set(range(shards))
        mean = sum(sizes.values()) / shards
        assert max(abs(s - mean) for s in sizes.values()) < 0.04 * mean
        homes = defaultdict(set)
        for r in placed:
            homes[r.doc.text].add(r.shard)
        assert sum(len(h) > 1 for t, h in homes.items() if t != hot) <= shards
        if shards == 5:      # most files stay where they are
            assert before & {r.file for r in stored.files().collect()}
    again = R.Shards(spark, stored.folder)
    assert contents(again)[0] == Counter(table)
    assert R.reshard(again, [10**9] * 3).generations == again.generations


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    stored = R.reshard(R.write_shards(docs, fresh_dir(spark, "shards"), 4), shards=7)
    assert stored.rows().count() == 0
