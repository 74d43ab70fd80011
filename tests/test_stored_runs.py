"""Stored parts that are replaced, late runs and later articles; all rows are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import reference as R
from conftest import rows_of
from feedloom.operators import history as H
from feedloom.operators import topics as T
from feedloom.plans import jobs
from feedloom.plans.topics import TopicRefresh, read_topics
from feedloom.session import fresh_dir
from feedloom.sinks import files as S

RUN = ["universe", "run_id"]


def test_parts_are_replaced_even_by_nothing(spark):
    path, schema = fresh_dir(spark, "parts"), "universe string, run_id string, n int"
    df = lambda *rows: spark.createDataFrame(list(rows), schema)
    read = lambda: sorted(tuple(r) for r in S.read_current(spark, path, schema, RUN).collect())
    assert read() == []
    first = df(("a", "1", 1), ("a", "2", 2), ("b", "1", 3))
    S.replace_parts(first, first.select(*RUN), path, RUN)
    S.replace_parts(df(("a", "2", 9)), df(("a", "1", 0), ("a", "2", 0)).select(*RUN), path, RUN)
    assert read() == [("a", "2", 9), ("b", "1", 3)]
    S.replace_parts(df(), first.select(*RUN), path, RUN)
    assert read() == []


def test_a_clean_rerun_shows_no_old_errors(spark):
    path = fresh_dir(spark, "errors")
    runs = spark.createDataFrame([("u", "1"), ("u", "2")], "universe string, run_id string")
    schema = "universe string, run_id string, url string, error string, entries bigint"
    bad = spark.createDataFrame([("u", "1", "https://a.example/", 'a, "b"\nc', 0)], schema)
    layout = "url string, error string, entries bigint"
    S.write_errors_csv(bad, runs, path)
    assert rows_of(S.read_csv_table(spark, path, layout).select("url", "error", "entries").collect()) \
        == [("https://a.example/", 'a, "b"\nc', 0)]
    S.write_errors_csv(bad.limit(0), runs, path)
    assert S.read_csv_table(spark, path, layout).count() == 0


def test_runs_without_articles_get_a_header(spark):
    path = fresh_dir(spark, "csv")
    runs = spark.createDataFrame([("u", "1"), ("u", "2")], "universe string, run_id string")
    S.write_articles_csv(runs.limit(0), runs, path)
    files = spark.read.text(path).collect()
    assert [r.value for r in files] == [",".join(S.ARTICLE_CSV_COLUMNS)] * 2
    layout = ", ".join(f"{c} string" for c in S.ARTICLE_CSV_COLUMNS)
    assert S.read_csv_table(spark, path, layout).count() == 0


def test_topics_of_a_rerun_replace_all_old_ones(spark, sf001):
    store, history = fresh_dir(spark, "topics"), jobs._history(spark, sf001)
    assert TopicRefresh(history, jobs.TOPIC_AS_OF).write(store).count() > 0
    one = history.select("universe").first()[0]
    rerun = TopicRefresh(history.filter(history.universe != one), jobs.TOPIC_AS_OF).write(store)
    assert one not in {r.universe for r in rerun.collect()}
    assert TopicRefresh(history.limit(0), jobs.TOPIC_AS_OF).write(store).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_run(spark, data_root, folder):
    tables = str(data_root / folder)
    rows = jobs._history(spark, tables).select("universe", "run_id", "hist_id").distinct()
    keyed = {(r.universe, r.run_id, r.hist_id): r.article_key
             for r in H.keyed(jobs._history(spark, tables)).collect()}
    runs = defaultdict(set)
    for r in rows.collect():
        runs[r.universe].add(r.run_id)
    want = {}
    for late in (False, True):      # the late run comes after all others
        for (universe, run, hist_id), key in sorted(keyed.items(), key=lambda kv: (kv[0][1], kv[0][2])):
            second = (sorted(runs[universe]) + [None])[1]
            if (run == second and len(runs[universe]) > 1) == late:
                want.setdefault((universe, key), (run, hist_id))
    path = fresh_dir(spark, "late")
    got = jobs.append_late_run(spark, tables, path)
    assert {(r.universe, r.article_key): (r.run_id, r.hist_id) for r in got.collect()} == want
    assert got.count() == len(want)

    # Again, and a run of which every article is known already.
    universe = next(u for u in sorted(runs) if len(runs[u]) > 1)
    second = sorted(runs[universe])[1]
    batch = H.keyed(jobs._history(spark, tables)).filter(
        (F.col("universe") == universe) & (F.col("run_id") == second))
    again = H.append_run(batch, path)
    assert rows_of(again.select("universe", "article_key", "run_id", "hist_id").collect()) \
        == sorted(((*k, *v) for k, v in want.items()), key=repr)
    copy = batch.withColumn("run_id", F.lit("99990101T000000Z"))
    assert H.append_run(copy, path).count() == len(want)


def test_later_articles_find_the_closest_stored_topic(spark, sf001):
    store, start, end = fresh_dir(spark, "topics"), jobs.utc(2026, 8, 8), jobs.utc(2026, 8, 15)
    got = {(r.universe, r.article_key): (r.cluster_id, r.cosine)
           for r in jobs.assign_to_topics(spark, sf001, store).collect()}
    centroids, members, vectors = (read_topics(spark, store, n).collect()
                                   for n in ("centroids", "members", "vectors"))
    topics, size, holding = defaultdict(lambda: defaultdict(dict)), defaultdict(int), defaultdict(int)
    for r in centroids:
        topics[r.universe][r.cluster_id][r.term] = r.weight
    for r in members:
        size[r.universe] += 1
    for r in vectors:
        holding[r.universe, r.term] += 1
    articles = [r for r in H.append_history(jobs._history(spark, sf001)).collect()
                if start < R.as_utc(r.published_at or r.fetched_at) <= end]
    assert got.keys() == {(r.universe, r.article_key) for r in articles}
    matched = 0
    for r in articles:
        u, counts = r.universe, defaultdict(int)
        for term in R.WORD.findall((r.title + " " + R.summarize(r.content)).lower()):
            counts[term] += 1
        w = {t: n * (math.log((1 + size[u]) / (1 + holding[u, t])) + 1)
             for t, n in counts.items() if holding[u, t]}
        norm = math.sqrt(sum(x * x for x in w.values()))
        best = min(((-round(sum(x / norm * c.get(t, 0) for t, x in w.items()), 6), k)
                    for k, c in topics[u].items()), default=(0, None)) if w else (0, None)
        cluster, cosine = got[u, r.article_key]
        if -best[0] >= 0.3:
            assert cluster == best[1] and abs(cosine + best[0]) < 2e-6
            matched += 1
        else:
            assert cluster is None and cosine is None
    assert matched
    before = rows_of(read_topics(spark, store, "clusters").collect())
    jobs.assign_new_articles(store, jobs._history(spark, sf001), start, end)
    assert rows_of(read_topics(spark, store, "clusters").collect()) == before


def vectors_of(spark, count, seed):
    """Unit vectors over few terms, one of them in every vector, with many exact copies."""
    pick = random.Random(seed)
    made = {}
    for k in range(count):
        terms = {"all": 1.0 + pick.random()} | {f"t{pick.randrange(40)}": pick.random() * 3
                                                for _ in range(pick.randint(0, 4))}
        if k % 3 == 0:
            terms = {"all": 1.0, "copy": 2.0}
        norm = math.sqrt(sum(w * w for w in terms.values()))
        made[f"{seed}-{k:03d}"] = {t: w / norm for t, w in terms.items()}
    rows = [("u", k, t, w) for k, v in made.items() for t, w in v.items()]
    return made, spark.createDataFrame(rows, "universe string, id string, term string, weight double")


@pytest.mark.parametrize("threshold, tile", [(0.3, 1000), (0.6, 7), (0.95, 7)])
def test_close_pairs_equal_brute_force(spark, monkeypatch, threshold, tile):
    monkeypatch.setattr(T, "TILE", tile)
    (a, left), (b, right) = vectors_of(spark, 90, 1), vectors_of(spark, 60, 2)
    dot = lambda x, y: round(sum(w * y.get(t, 0) for t, w in x.items()), 6)
    got = {(r.a, r.b) for r in T.close_pairs(left, right, threshold).collect()}
    assert got == {(i, j) for i in a for j in b if dot(a[i], b[j]) >= threshold}
    articles = left.withColumnRenamed("id", "article_key")
    pairs = {(r.a, r.b) for r in T.similar_pairs(articles, threshold).collect()}
    assert pairs == {(i, j) for i in a for j in a if i < j and dot(a[i], a[j]) >= threshold}
    links = [(r.universe, r.a, r.b) for r in T.topic_links(articles, threshold).collect()]
    assert len(links) < len(pairs)
    assert R.components(sorted(a), {(i, j): 1 for _, i, j in links}) \
        == R.components(sorted(a), {p: 1 for p in pairs})


def test_topics_are_matched_by_mutual_best(spark):
    (a, left), (b, right) = vectors_of(spark, 40, 3), vectors_of(spark, 50, 4)
    got = {r.cluster_id: r for r in T.match_clusters(
        left.withColumnRenamed("id", "cluster_id"), right.withColumnRenamed("id", "cluster_id"),
        "run").collect()}
    dot = lambda x, y: round(sum(w * y.get(t, 0) for t, w in x.items()), 6)
    for i in a:
        best = min(b, key=lambda j: (-dot(a[i], b[j]), j))
        back = min(a, key=lambda k: (-dot(a[k], b[best]), k))
        matched = back == i and dot(a[i], b[best]) >= 0.3
        assert got[i].matched == matched
        assert (got[i].topic_id == best) == matched
    assert len({r.topic_id for r in got.values()}) == len(a)
