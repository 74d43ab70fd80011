"""Jobs checked against plain-Python restatements of their definitions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

import reference as R
from feedloom.plans import jobs

UTC = timezone.utc
FOLDERS = ["sf0.01", "odd"]


def utc(dt):
    return None if dt is None else R.as_utc(dt)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return str(data_root / request.param)


def test_read_feed_state(spark, folder):
    got = {(r.universe, r.url): (r.etag, r.modified)
           for r in jobs.read_feed_state(spark, folder).collect()}
    assert got == R.saved_state(folder)


def test_merge_feed_state(spark, folder):
    final, _, _ = R.state_versions(folder)
    got = {(r.universe, r.url): (r.etag, r.modified)
           for r in jobs.merge_feed_state(spark, folder).collect()}
    assert got == final


def test_write_feed_state_versions(spark, folder, tmp_path):
    _, after, _ = R.state_versions(folder)
    want = {(u, run, url): v for (u, run), st in after.items() for (_, url), v in st.items()}
    got = {(r.universe, r.run_id, r.url): (r.etag, r.modified)
           for r in jobs.write_feed_state(spark, folder, str(tmp_path / "state")).collect()}
    assert got == want


def test_conditional_hit_rate(spark, folder):
    _, _, before = R.state_versions(folder)
    fetches = R.rows(folder, "fetch_log", "universe, run_id, url, status")
    sent, hits = defaultdict(int), defaultdict(int)
    runs = {(r["universe"], r["run_id"]) for r in fetches}
    for r in fetches:
        v = before[(r["universe"], r["run_id"])].get((r["universe"], r["url"]))
        if v and (v[0] or v[1]):
            sent[(r["universe"], r["run_id"])] += 1
            hits[(r["universe"], r["run_id"])] += r["status"] == 304
    got = {(r.universe, r.run_id): (r.sent, r.hits, r.hit_rate)
           for r in jobs.conditional_hit_rate(spark, folder).collect()}
    want = {k: (sent[k], hits[k], hits[k] / sent[k] if sent[k] else None) for k in runs}
    assert got == want


def test_ingest_from_items(spark, folder, tmp_path):
    want = R.articles(folder, R.parsed_texts(spark, folder))
    got = {(r.universe, r.run_id, r.article_key): r
           for r in jobs.ingest_from_items(spark, folder, str(tmp_path / "a")).collect()}
    assert set(got) == set(want)
    for k, a in want.items():
        g = got[k]
        assert (g.title, g.content, g.date_iso, g.authors, g.feed_source, g.link) == \
            (a["title"], a["content"], a["date_iso"], a["authors"], a["feed_source"], a["link"])
        assert utc(g.published_at) == a["published_at"]
    csv_rows = spark.read.option("header", True).csv(str(tmp_path / "a" / "csv"))
    assert csv_rows.columns[:8] == ["title", "content", "date_iso", "authors", "feed_source",
                                    "link", "lang", "lang_score"]


def test_dedupe_articles_and_stats(spark, folder):
    items = R.rows(folder, "feed_items")
    fields = {it["item_id"]: R.entry_fields(it, R.parsed_texts(spark, folder)) for it in items}
    dd = {r.item_id: r for r in jobs.dedupe_articles(spark, folder).collect()}
    kept = [it for it in items if fields[it["item_id"]]["disposition"] == "kept"]
    assert set(dd) == {it["item_id"] for it in kept}
    first = {}
    for it in sorted(kept, key=lambda it: (it["feed_pos"], it["entry_pos"], it["item_id"])):
        first.setdefault((it["universe"], it["run_id"], fields[it["item_id"]]["article_key"]),
                         it["item_id"])
    for it in kept:
        k = (it["universe"], it["run_id"], fields[it["item_id"]]["article_key"])
        assert dd[it["item_id"]].first_item_id == first[k]
        assert dd[it["item_id"]].is_first == (first[k] == it["item_id"])
    stats = jobs.ingest_stats(spark, folder).collect()
    for s in stats:
        assert s.feeds_total == s.feeds_ok + s.feeds_error
        assert s.items_total == (s.items_skip_empty + s.items_skip_short + s.items_skip_long
                                 + s.items_duplicate + s.items_kept)
        mine = [it for it in items if (it["universe"], it["run_id"]) == (s.universe, s.run_id)]
        assert s.items_total == len(mine)
        assert s.items_kept == sum(1 for it in mine if first.get(
            (it["universe"], it["run_id"], fields[it["item_id"]]["article_key"])) == it["item_id"])


def test_gate_and_truncation(spark, folder):
    items = R.rows(folder, "feed_items")
    fields = {it["item_id"]: R.entry_fields(it, R.parsed_texts(spark, folder)) for it in items}
    gate = {r.item_id: (r.n_chars, r.disposition)
            for r in jobs.gate_entries(spark, folder).collect()}
    assert gate == {i: (len(f["content"]), f["disposition"]) for i, f in fields.items()}
    cut = {r.item_id: (r.content, r.n_chars) for r in jobs.truncate_long(spark, folder).collect()}
    want = {i: (f["content"][:5000].strip(), len(f["content"][:5000].strip()))
            for i, f in fields.items() if len(f["content"]) > 5000}
    assert cut == want


def test_new_entries_per_run(spark, folder):
    items = R.rows(folder, "feed_items")
    keys = defaultdict(set)
    entries = defaultdict(int)
    for it in items:
        k = (it["universe"], it["url"], it["run_id"])
        entries[k] += 1
        keys[k].add(R.entry_fields(it, R.parsed_texts(spark, folder))["article_key"])
    want = {}
    for (u, url, run), ks in keys.items():
        earlier = set().union(*[v for (u2, url2, r2), v in keys.items()
                                if (u2, url2) == (u, url) and r2 < run])
        want[(u, url, run)] = (entries[(u, url, run)], len(ks - earlier))
    got = {(r.universe, r.url, r.run_id): (r.entries, r.new_keys)
           for r in jobs.new_entries_per_run(spark, folder).collect()}
    assert got == want


def test_feed_format_and_outcomes(spark, folder):
    fetches = R.rows(folder, "fetch_log")
    counts = defaultdict(int)
    for it in R.rows(folder, "feed_items", "fetch_id"):
        counts[it["fetch_id"]] += 1
    formats = {r.fetch_id: r.format for r in jobs.feed_format(spark, folder).collect()}
    assert set(formats) == {f["fetch_id"] for f in fetches if f["status"] == 200}
    outcomes = {r.fetch_id: r for r in jobs.classify_feeds(spark, folder).collect()}
    for f in fetches:
        o = outcomes[f["fetch_id"]]
        assert o.entries == counts[f["fetch_id"]]
        if f["status"] is None or f["status"] >= 400:
            assert o.outcome == "error"
        elif f["status"] == 304:
            assert o.outcome == "not_modified"
        if f["status"] == 200 and not (f["body"] or b"").strip():
            assert o.malformed and formats[f["fetch_id"]] == "empty"
        if o.malformed and o.entries == 0:
            assert o.outcome == "error"
    errors = {r.fetch_id: r for r in jobs.feed_errors(spark, folder).collect()}
    for fid, o in outcomes.items():
        bad = o.outcome == "error" or o.malformed
        assert (fid in errors) == bad
        if bad:
            assert errors[fid].error and errors[fid].entries == o.entries


def test_feed_health(spark, folder):
    outcomes = {r.fetch_id: r.outcome for r in jobs.classify_feeds(spark, folder).collect()}
    per_feed = defaultdict(list)
    for f in R.rows(folder, "fetch_log", "fetch_id, universe, url, fetched_at"):
        per_feed[(f["universe"], f["url"])].append(
            (R.as_utc(f["fetched_at"]), f["fetch_id"], outcomes[f["fetch_id"]]))
    got = {(r.universe, r.url): r for r in jobs.feed_health(spark, folder).collect()}
    assert set(got) == set(per_feed)
    for k, fl in per_feed.items():
        fl.sort()
        trailing = 0
        for _, _, o in reversed(fl):
            if o != "error":
                break
            trailing += 1
        oks = [t for t, _, o in fl if o != "error"]
        g = got[k]
        assert (g.fetches, g.failures, g.trailing_failures) == (
            len(fl), sum(o == "error" for *_, o in fl), trailing)
        assert g.not_modified == sum(o == "not_modified" for *_, o in fl)
        assert utc(g.last_ok_at) == (max(oks) if oks else None)


def test_stale_feeds(spark, folder):
    cutoff = datetime(2026, 12, 1, tzinfo=UTC)
    newest = {}
    for it in R.rows(folder, "feed_items"):
        when = R.entry_fields(it, R.parsed_texts(spark, folder))["published_at"]
        k = (it["universe"], it["url"])
        if when is not None and (k not in newest or newest[k] is None or when > newest[k]):
            newest[k] = when
    feeds = {(f["universe"], f["url"]) for f in R.rows(folder, "fetch_log", "universe, url")}
    want = {k for k in feeds if newest.get(k) is None or newest[k] < cutoff}
    got = {(r.universe, r.url) for r in jobs.stale_feeds(spark, folder).collect()}
    assert got == want


def test_language_accuracy(spark, folder):
    labels = {r["sample_id"]: (r["lang"], r["text"]) for r in R.rows(folder, "lang_samples")}
    got = jobs.detect_language(spark, folder).collect()
    assert {r.sample_id for r in got} == {i for i in labels if i % 5 == 0}
    judged = [(r, labels[r.sample_id]) for r in got if labels[r.sample_id][1].strip()]
    for r, (_, text) in [(r, labels[r.sample_id]) for r in got]:
        if not text.strip():
            assert (r.lang, r.lang_score) == ("", 0.0)
        else:
            assert 0.0 < r.lang_score <= 1.0
    right = sum(r.lang == lang for r, (lang, _) in judged)
    assert right >= 0.95 * len(judged)


def test_distinct_articles_approx(spark, folder):
    exact = defaultdict(set)
    for h in R.rows(folder, "article_history"):
        key = R.hashlib.sha256((h["title"] + "|" + h["feed_source"] + "|" + h["date_iso"])
                               .lower().strip().encode()).hexdigest()
        exact[(h["universe"], R.as_utc(h["fetched_at"]).strftime("%Y-%m"))].add(key)
    got = {(r.universe, r.month): r.approx_articles
           for r in jobs.distinct_articles_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.02 * len(keys)


def test_latency_quantiles(spark, folder):
    per_host = defaultdict(list)
    for f in R.rows(folder, "fetch_log", "url, elapsed_ms"):
        if f["elapsed_ms"] is not None:
            auth = f["url"].split("://", 1)[1].split("/")[0].split("?")[0].split("#")[0]
            per_host[auth.lower().rsplit("@", 1)[-1].split(":")[0]].append(f["elapsed_ms"])
    got = {r.host: r for r in jobs.fetch_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(per_host)
    for h, vals in per_host.items():
        vals.sort()
        n = len(vals)
        g = got[h]
        assert (g.n, g.max_ms) == (n, vals[-1])
        for q, v in ((0.5, g.p50_ms), (0.95, g.p95_ms)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= max(1, 0.01 * n) for p in positions)
