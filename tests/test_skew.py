"""Hot keys and small inputs: results must not depend on how rows are spread."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Row

from feedloom.operators import ingest as I
from feedloom.session import spread

BODY = "word " * 60   # 300 characters, inside the default 200..5000 gate


def _items(spark, data_root, rows):
    schema = spark.read.parquet(str(data_root / "sf0.01" / "feed_items.parquet")).schema
    base = {f.name: None for f in schema.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(Row(**{f.name: d[f.name] for f in schema.fields}))
    return spark.createDataFrame(full, schema)


def _entry(item_id, feed_pos, entry_pos, title, body, run_id="20261001T000000Z"):
    return {"item_id": item_id, "fetch_id": feed_pos, "universe": "u", "run_id": run_id,
            "feed_pos": feed_pos, "url": "https://wire.example/rss",
            "fetched_at": datetime(2026, 10, 1), "entry_pos": entry_pos, "feed_title": "Wire",
            "title": title, "summary": body, "published": ""}


def test_dedupe_with_one_hot_key(spark, data_root):
    # Untitled, undated entries of one source all share a key: a hot key.
    rows = [_entry(1000 + i, 1 + i % 7, i, "", BODY) for i in range(400)]
    # Copies too short for the gate claim no key, even when they come first.
    rows += [_entry(1, 0, 0, "", "short"), _entry(2, 0, 1, None, None)]
    # Ordinary entries, one repeated in the same run and once in another run.
    rows += [_entry(10, 2, 500, "Story A", BODY), _entry(11, 1, 501, "Story A", BODY),
             _entry(12, 3, 502, "Story B", BODY),
             _entry(13, 0, 503, "Story A", BODY, run_id="20261002T000000Z")]
    got = {r.item_id: r for r in I.dedupe_articles(I.prepare_entries(
        _items(spark, data_root, rows))).collect()}
    assert 1 not in got and 2 not in got
    hot = [r for r in rows if r["item_id"] >= 1000]
    hot_first = min(hot, key=lambda r: (r["feed_pos"], r["entry_pos"], r["item_id"]))["item_id"]
    assert all(got[r["item_id"]].first_item_id == hot_first for r in hot)
    assert [i for i, r in got.items() if r.is_first and i >= 1000] == [hot_first]
    assert got[10].first_item_id == 11 and got[11].is_first and not got[10].is_first
    assert got[12].is_first and got[13].is_first
    assert len(got) == 404


def test_spread_keeps_every_row(spark):
    one = spark.range(0, 1000, 1, 1)
    spread_out = spread(one)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    many = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many
