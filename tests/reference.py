"""Plain-Python restatements of job definitions, used as brute-force checks.

Each function reads rows with DuckDB and computes its answer with ordinary
loops, independent of the Spark code under test.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import timedelta, timezone
from functools import lru_cache

import duckdb

from feedloom.operators import entries as E

UTC = timezone.utc


def rows(folder: str, table: str, columns: str = "*") -> list[dict]:
    rel = duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')")
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()]


# ---------------------------------------------------------------- entry fields

@lru_cache
def parsed_texts(spark, folder: str) -> dict:
    """Item id -> (clean title, clean body, instant), from the functions that have tests of their own."""
    items = spark.read.parquet(f"{folder}/feed_items.parquet")
    parsed = E.with_dates(E.with_content(E.with_title(items)))
    return {r.item_id: (r.title_clean, r.content_text,
                        None if r.published_at is None else as_utc(r.published_at))
            for r in parsed.select("item_id", "title_clean", "content_text", "published_at")
            .collect()}


def entry_fields(item: dict, parsed: dict) -> dict:
    """Fields, gate decision and key of an entry, from its parsed texts."""
    title, body, when = parsed[item["item_id"]]
    source = item["feed_title"] if item["feed_title"] else item["url"]
    date_iso = when.isoformat() if when else ""
    names = [a["name"] for a in (item["authors"] or []) if a["name"]]
    authors = ", ".join(names) if names else (item["author"] or "")
    n = len(body)
    disposition = ("empty" if n == 0 else "short" if n < 200 else "long" if n > 5000
                   else "kept")
    key = hashlib.sha256((title + "|" + source + "|" + date_iso).lower().strip()
                         .encode()).hexdigest()
    return {"title": title, "content": body, "date_iso": date_iso,
            "published_at": when, "authors": authors, "feed_source": source,
            "link": item["link"] or item["guid"] or "", "article_key": key,
            "disposition": disposition}


def articles(folder: str, parsed: dict) -> dict:
    """(universe, run_id, key) -> article, first kept entry by feed_pos, entry_pos, item_id."""
    best = {}
    for it in rows(folder, "feed_items"):
        f = entry_fields(it, parsed)
        if f["disposition"] != "kept":
            continue
        k = (it["universe"], it["run_id"], f["article_key"])
        order = (it["feed_pos"], it["entry_pos"], it["item_id"])
        if k not in best or order < best[k][0]:
            best[k] = (order, dict(f, fetched_at=it["fetched_at"]))
    return {k: v[1] for k, v in best.items()}


# ---------------------------------------------------------------- validator state

def saved_state(folder: str) -> dict:
    latest = {}
    for f in rows(folder, "cache_files"):
        k = (f["saved_at"], f["file_id"])
        if f["universe"] not in latest or k > latest[f["universe"]][0]:
            latest[f["universe"]] = (k, f["body"])
    state = {}
    for universe, (_, body) in latest.items():
        try:
            obj = json.loads(body) if body else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        for url, entry in obj.items():
            entry = entry if isinstance(entry, dict) else {}
            pick = [entry.get(n) if isinstance(entry.get(n), str) else None
                    for n in ("etag", "modified")]
            state[(universe, url)] = tuple(pick)
    return state


def _apply(state: dict, fetches: list) -> dict:
    current = dict(state)
    for r in sorted(fetches, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        etag, modified = r["etag"] or None, r["modified"] or None
        if etag or modified:
            current[(r["universe"], r["url"])] = (etag, modified)
    return current


def state_versions(folder: str):
    """(final state, {(universe, run_id): state after run}, {(universe, run_id): state before})."""
    state = saved_state(folder)
    fetches = rows(folder, "fetch_log",
                   "universe, run_id, url, fetched_at, fetch_id, etag, modified, status")
    final = _apply(state, fetches)
    after, before = {}, {}
    for universe in {r["universe"] for r in fetches}:
        mine = [r for r in fetches if r["universe"] == universe]
        start = {k: v for k, v in state.items() if k[0] == universe}
        for run in {r["run_id"] for r in mine}:
            after[(universe, run)] = _apply(start, [r for r in mine if r["run_id"] <= run])
            before[(universe, run)] = _apply(start, [r for r in mine if r["run_id"] < run])
    return final, after, before


# ---------------------------------------------------------------- topics

WORD = re.compile(r"[^\W_]{2,}")
SENT = re.compile(r"[^.!?]+[.!?]*")


def summarize(content: str, k: int = 3, prefix: int = 2000) -> str:
    text = content[:prefix]
    sents = [s.strip() for s in SENT.findall(text)]
    sents = [s for s in sents if s]
    freq = defaultdict(int)
    for w in WORD.findall(text.lower()):
        freq[w] += 1
    scored = []
    for i, s in enumerate(sents):
        ws = WORD.findall(s.lower())
        score = round(sum(freq[w] for w in ws) / len(ws), 6) if ws else 0.0
        scored.append((-score, i, s))
    best = sorted(sorted(scored)[:k], key=lambda x: x[1])
    return " ".join(s for _, _, s in best)


def tfidf(docs: dict, max_df: float = 0.5) -> dict:
    """docs: key -> text; returns key -> {term: weight}."""
    tfs = {k: defaultdict(int) for k in docs}
    for k, text in docs.items():
        for w in WORD.findall(text.lower()):
            tfs[k][w] += 1
    n = len(docs)
    df = defaultdict(int)
    for tf in tfs.values():
        for w in tf:
            df[w] += 1
    out = {}
    for k, tf in tfs.items():
        raw = {w: c * (math.log((1 + n) / (1 + df[w])) + 1) for w, c in tf.items()
               if df[w] <= max_df * n}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[k] = {w: v / norm for w, v in raw.items()} if norm else {}
    return out


def pairs(vectors: dict, min_cosine: float = 0.3) -> dict:
    keys = sorted(vectors)
    out = {}
    for i, a in enumerate(keys):
        va = vectors[a]
        for b in keys[i + 1:]:
            vb = vectors[b]
            cos = round(sum(w * vb[t] for t, w in va.items() if t in vb), 6)
            if cos >= min_cosine:
                out[(a, b)] = cos
    return out


def components(nodes: list, edges) -> dict:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def within(a: float, b: float, tol: float = 1e-9) -> bool:
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def as_utc(dt):
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def days_between(later, earlier) -> float:
    return (as_utc(later) - as_utc(earlier)) / timedelta(days=1)
