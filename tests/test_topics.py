"""Topic detection checked stage by stage against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import reference as R
from feedloom.operators import history as H
from feedloom.operators.topics import connected_components
from feedloom.plans import jobs
from feedloom.plans.topics import TopicRefresh

UTC = timezone.utc
AS_OF = datetime(2026, 9, 3, tzinfo=UTC)


@pytest.fixture(scope="module")
def refresh(spark, sf001):
    return TopicRefresh(H.append_history(jobs._history(spark, sf001)), AS_OF)


@pytest.fixture(scope="module")
def window(refresh):
    return {(r.universe, r.article_key): r for r in refresh.window.collect()}


@pytest.fixture(scope="module")
def expected(window):
    """The whole pipeline in plain Python over the same window."""
    summaries = {k: R.summarize(r.content) for k, r in window.items()}
    by_universe = defaultdict(dict)
    for (u, key), r in window.items():
        by_universe[u][key] = r.title + " " + summaries[(u, key)]
    vectors, pairs, labels = {}, {}, {}
    for u, docs in by_universe.items():
        vec = R.tfidf(docs)
        vectors.update({(u, k): v for k, v in vec.items()})
        ps = R.pairs(vec)
        pairs.update({(u, a, b): c for (a, b), c in ps.items()})
        labels.update({(u, k): c for k, c in R.components(sorted(docs), ps).items()})
    return {"summaries": summaries, "vectors": vectors, "pairs": pairs, "labels": labels}


def test_window_bounds(window):
    for r in window.values():
        assert AS_OF - timedelta(days=7) < R.as_utc(r.event_at) <= AS_OF


def test_summaries(refresh, expected):
    got = {(r.universe, r.article_key): r.summary for r in refresh.summaries.collect()}
    assert got == expected["summaries"]


def test_tfidf(refresh, expected):
    got = defaultdict(dict)
    for r in refresh.vectors.collect():
        got[(r.universe, r.article_key)][r.term] = r.weight
    want = {k: v for k, v in expected["vectors"].items() if v}
    assert set(got) == set(want)
    for k, v in want.items():
        assert set(got[k]) == set(v)
        assert all(R.within(got[k][t], w, 1e-9) for t, w in v.items())


def test_similar_pairs_find_every_pair(refresh, expected):
    got = {(r.universe, r.a, r.b): r.cosine for r in refresh.pairs.collect()}
    assert set(got) == set(expected["pairs"])
    assert all(abs(got[k] - c) <= 1e-6 for k, c in expected["pairs"].items())


def test_clusters_are_full_components(refresh, expected):
    members = refresh.members.collect()
    got = {(r.universe, r.article_key): r.cluster_id for r in members}
    assert got == expected["labels"]
    sizes = defaultdict(int)
    for label in expected["labels"].items():
        sizes[(label[0][0], label[1])] += 1
    assert all(r.size == sizes[(r.universe, r.cluster_id)] for r in members)


def test_centroids_keywords_scores(refresh, expected, window):
    sums = defaultdict(lambda: defaultdict(float))
    for (u, key), c in expected["labels"].items():
        for t, w in expected["vectors"][(u, key)].items():
            sums[(u, c)][t] += w
    got = defaultdict(dict)
    for r in refresh.centroids.collect():
        got[(r.universe, r.cluster_id)][r.term] = r.weight
    for k, s in sums.items():
        norm = math.sqrt(sum(v * v for v in s.values()))
        want = {t: v / norm for t, v in s.items() if v != 0}
        assert set(got.get(k, {})) == set(want)
        assert all(R.within(got[k][t], w, 1e-9) for t, w in want.items())
    keywords = {(r.universe, r.cluster_id): list(r.keywords) for r in refresh.keywords.collect()}
    for k, cen in got.items():
        ranked = sorted(cen.items(), key=lambda x: (-round(x[1], 6), x[0]))[:5]
        assert keywords[k] == [t for t, _ in ranked]
    newest = defaultdict(lambda: None)
    size = defaultdict(int)
    for (u, key), c in expected["labels"].items():
        ev = R.as_utc(window[(u, key)].event_at)
        size[(u, c)] += 1
        newest[(u, c)] = ev if newest[(u, c)] is None else max(ev, newest[(u, c)])
    for r in refresh.scores.collect():
        k = (r.universe, r.cluster_id)
        age = R.days_between(AS_OF, newest[k])
        assert R.within(r.score, math.log(1 + size[k]) * 0.5 ** (age / 3), 1e-9)


def test_cluster_summary(refresh, expected):
    centroids = defaultdict(dict)
    for r in refresh.centroids.collect():
        centroids[(r.universe, r.cluster_id)][r.term] = r.weight
    sentences = defaultdict(set)
    for (u, key), c in expected["labels"].items():
        for s in R.SENT.findall(expected["summaries"][(u, key)]):
            if s.strip():
                sentences[(u, c)].add(s.strip())
    got = {(r.universe, r.cluster_id): r.summary for r in refresh.summary.collect()}
    for k, sents in sentences.items():
        cen = centroids[k]
        scored = sorted(((-round(sum(cen.get(t, 0.0) for t in set(R.WORD.findall(s.lower()))), 6),
                          s) for s in sents))
        assert got[k] == " ".join(s for _, s in scored[:2])


def test_trends(refresh, expected, window):
    daily = defaultdict(int)
    for (u, key), c in expected["labels"].items():
        daily[(u, c, R.as_utc(window[(u, key)].event_at).date())] += 1
    from feedloom.operators.topics import view_trends
    got = {(r.universe, r.cluster_id, r.day): (r["count"], r.baseline)
           for r in view_trends(refresh.members).collect()}
    for (u, c, d), n in daily.items():
        base = sum(daily.get((u, c, d - timedelta(days=i)), 0) for i in range(1, 8)) / 7
        assert got[(u, c, d)][0] == n and R.within(got[(u, c, d)][1], base)
    assert len(got) == len(daily)


def test_long_chain_of_links_is_one_component(spark):
    keys = [f"{k * 37 % 1009:04d}" for k in range(400)]
    links = [("u", a, b) for a, b in zip(keys, keys[1:])] + [("v", "0001", "0000")]
    found = connected_components(
        spark.createDataFrame([("u", k) for k in keys] + [("v", "0000"), ("v", "0001"), ("v", "2")],
                              "universe string, article_key string"),
        spark.createDataFrame(links, "universe string, a string, b string"), max_rounds=12)
    assert sorted((r.universe, r.article_key, r.label) for r in found.collect()) == sorted(
        [("u", k, "0000") for k in keys] + [("v", "0000", "0000"), ("v", "0001", "0000"), ("v", "2", "2")])
