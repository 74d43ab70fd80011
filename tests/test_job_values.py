"""Values of jobs that combine several operators, worked out again in plain Python."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import reference as R
from conftest import rows_of
from feedloom.operators import language as L
from feedloom.plans import jobs, pipeline
from feedloom.plans.topics import TopicRefresh, read_topics
from feedloom.session import fresh_dir
from feedloom.sources.fetch import Response


def test_validators_are_attached_to_listed_feeds(spark, data_root):
    tables = str(data_root / "sf0.1")     # in the smaller tables the last state cannot be read
    state = {(r.universe, r.url): (r.etag or None, r.modified or None)
             for r in jobs.read_feed_state(spark, tables).collect()}
    feeds = jobs.dedupe_urls(spark, tables).collect()
    got = {(r.universe, r.url): (r.if_none_match, r.if_modified_since)
           for r in jobs.attach_validators(spark, tables).collect()}
    assert got == {(f.universe, f.url): state.get((f.universe, f.url), (None, None)) for f in feeds}
    assert any(a or b for a, b in got.values())


def test_one_universe_is_selected_with_or_without_suffix(spark, sf001):
    lists = Counter(r["universe"] for r in R.rows(sf001, "universe_lines", "universe"))
    longest = min(lists, key=lambda u: (-lists[u], u))
    want = {(f.url, f.feed_pos) for f in jobs.dedupe_urls(spark, sf001).collect()
            if f.universe == longest}
    for name in (None, longest, f"{longest}.txt"):
        got = jobs.select_universe(spark, sf001, name).collect()
        assert {(r.url, r.feed_pos) for r in got} == want and {r.universe for r in got} == {longest}


def test_exported_rows_are_counted_by_run(spark, sf001):
    rows = {tuple(map(str, r.values())) for r in R.rows(sf001, "article_history")}
    columns = list(R.rows(sf001, "article_history")[0])
    u, run = columns.index("universe"), columns.index("run_id")
    got = jobs.export_articles_csv(spark, sf001).collect()
    assert {(r.universe, r.run_id): r.rows for r in got} == Counter((r[u], r[run]) for r in rows)


def test_languages_of_articles(spark, sf001):
    model = L.train_language_model(spark.read.parquet(f"{sf001}/lang_samples.parquet"))
    titles = {(r.universe, r.run_id, r.article_key): (r.lang, round(r.lang_score, 9))
              for r in L.detect_language(jobs.ingest_from_items(spark, sf001), model).collect()}
    got = jobs.ingest_with_language(spark, sf001).collect()
    assert {(r.universe, r.run_id, r.article_key): (r.lang, round(r.lang_score, 9)) for r in got} == titles
    by_id = {r.hist_id: r.lang for r in jobs.language_of_titles(spark, sf001).collect()}
    universe = {r["hist_id"]: r["universe"] for r in R.rows(sf001, "article_history")}
    counts = Counter((universe[k], lang) for k, lang in by_id.items())
    totals = Counter(universe.values())
    assert rows_of(jobs.language_mix(spark, sf001).collect()) == sorted(
        ((u, lang, n, round(n / totals[u], 9)) for (u, lang), n in counts.items()), key=repr)


def test_topics_are_stored_ranked_and_found_again(spark, sf001):
    store = fresh_dir(spark, "topics")
    refresh = TopicRefresh(jobs._history(spark, sf001), jobs.TOPIC_AS_OF)
    score = {(r.universe, r.cluster_id): (r.size, r.score) for r in refresh.scores.collect()}
    stored = refresh.write(store).collect()
    assert {(r.universe, r.cluster_id): (r.size, r.score) for r in stored} == score
    words = {(r.universe, r.cluster_id): (r.keywords, r.summary) for r in stored}
    ranked = defaultdict(list)
    for (u, c), (size, s) in sorted(score.items(), key=lambda kv: (-kv[1][1], kv[0][1])):
        ranked[u].append((u, len(ranked[u]) + 1, c, size, s, *words[u, c]))
    assert rows_of(jobs.view_clusters(spark, sf001).collect()) == rows_of(
        r for rows in ranked.values() for r in rows[:10])

    first, second = jobs.utc(2026, 7, 10), jobs.utc(2026, 8, 8)
    at = jobs.clusters_as_of(spark, sf001, store, jobs.utc(2026, 8, 20), (first, second))
    alone = TopicRefresh(jobs._history(spark, sf001), second).clusters
    assert rows_of(at.collect()) == rows_of(alone.select(*at.columns).collect()) != []
    assert {r.as_of.month for r in read_topics(spark, store, "clusters").collect()} == {8, 9} | {
        7 for _ in TopicRefresh(jobs._history(spark, sf001), first).clusters.take(1)}


# Tasks receive the made-up servers by value; this folder is not on the workers' path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
BODY = "A long enough story about a quiet harbour town. " * 6
FEED = (f"<rss version='2.0'><channel><title>Harbour</title><item><title>One</title><link>https://a.example/1"
        f"</link><description>{BODY}</description></item><item><title>One</title><description>{BODY}"
        f"</description></item><item><title>Short</title><description>x</description></item></channel></rss>")


class Answers:
    """Made-up servers: a feed, an unchanged feed, a broken server and a body that is missing."""

    def get(self, request, timeout):
        if "gone" in request["url"]:
            raise OSError("no route")
        if request["if_none_match"] == "v1":
            return Response(304, b"", None, "v1", None)
        if "empty" in request["url"]:
            return Response(200, None)
        return Response(200, FEED.encode(), "text/xml", "v2", None)


def test_a_universe_is_ingested_end_to_end(spark, sf001):
    urls = ["https://a.example/feed", "https://b.example/same", "https://gone.example/",
            "https://empty.example/", "ftp://no.example/", "https://a.example/feed"]
    lines = spark.createDataFrame([(k, "sea", k, u) for k, u in enumerate(urls)],
                                  "line_id long, universe string, line_no int, line string")
    cache = spark.createDataFrame([(1, "sea", jobs.utc(2026, 1, 1), "p",
                                    '{"https://b.example/same": {"etag": "v1", "modified": null}}')],
                                  "file_id long, universe string, saved_at timestamp, path string, body string")
    model = L.train_language_model(spark.read.parquet(f"{sf001}/lang_samples.parquet"))
    out = fresh_dir(spark, "sea")
    with pytest.raises(ValueError):
        pipeline.ingest_universe(lines, cache, "sea", Answers, "R", out, detect_lang=True)
    run = pipeline.ingest_universe(lines, cache, "sea.txt", Answers, "20260101T000000Z", out,
                                   detect_lang=True, model=model)
    assert [(r.title, r.feed_source, r.link, bool(r.lang)) for r in run.articles.collect()] == [
        ("One", "Harbour", "https://a.example/1", True)]
    assert {(r.url, r.entries) for r in run.errors.collect()} == {(urls[2], 0), (urls[3], 0)}
    stats = run.stats.first().asDict()
    assert {k: v for k, v in stats.items() if isinstance(v, int) and v} == {
        "urls_invalid": 1, "urls_duplicate": 1, "feeds_total": 4, "feeds_ok": 2, "feeds_error": 2,
        "items_total": 3, "items_kept": 1, "items_skip_short": 1, "items_duplicate": 1}
    assert {(r.url, r.etag) for r in run.state.collect()} == {(urls[0], "v2"), (urls[1], "v1")}
    # The same run again, now with nothing to read.
    again = pipeline.ingest_universe(lines.filter(F.col("line_no") == 2), cache, "sea", Answers,
                                     "20260101T000000Z", out)
    assert again.articles.count() == 0 and again.errors.count() == 1
