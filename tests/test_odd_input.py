"""Input that must not stop a job: odd feeds, dates and state files; late stream rows."""

from __future__ import annotations

import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_feed_date
from feedloom.functions.text import clean_html
from feedloom.sources import feeds as FD
from feedloom.sources.feed_state import read_feed_state
from feedloom.streaming import jobs as streams

RSS = ("<rss version='2.0'><channel><title>T</title><item><title>é one</title>"
       "<link>http://a.example/?x=1</link></item></channel></rss>")
ATOM = ('<feed xmlns="http://www.w3.org/2005/Atom"><title>T</title><entry><title>é one</title>'
        "</entry></feed>")
# Feeds made up for the test: all but the last four are valid.
FEEDS = {
    "newlines": (b"\n" * 1_000_000 + RSS.encode(), "rss2", True),
    "comment": (f"<!--{'x' * 70_000}<html>-->{RSS}".encode(), "rss2", True),
    "doctype": (f'<?xml version="1.0"?><!DOCTYPE rss [<!ENTITY a "b>">]>{RSS}'.encode(), "rss2", True),
    "utf-16": (f'<?xml version="1.0" encoding="utf-16"?>{ATOM}'.encode("utf-16"), "atom", True),
    "bom": (b"\xef\xbb\xbf" + ATOM.encode(), "atom", True),
    "shift_jis": ('<?xml version="1.0" encoding="Shift_JIS"?>'
                  + RSS.replace("é", "日本")).encode("shift_jis"),
    "hex": (f'<?xml version="1.0" encoding="hex"?>{RSS}'.encode(), "rss2", False),
    "unknown": (f'<?xml version="1.0" encoding="no-such"?>{RSS}'.encode(), "rss2", False),
    "page": (b"\n<!DOCTYPE html><html></html>", "html", False),
    "nested": (("<a>" * 200_000).encode(), "other", False),
}
FEEDS["shift_jis"] = (FEEDS["shift_jis"], "rss2", True)


def test_odd_feeds(spark):
    rows = [(name, 200, bytearray(body)) for name, (body, *_) in FEEDS.items()]
    frame = spark.createDataFrame(rows, "name string, status int, body binary")
    for row in FD.inspect_snapshots(frame, repair=False).collect():
        _, kind, fine = FEEDS[row["name"]]
        assert (row["format"], row["doc"]["well_formed"]) == (kind, fine), row["name"]
        assert len(row["doc"]["entries"]) == (1 if fine else 0)


def test_repair_keeps_cdata_skips_comments_and_completes_the_last_entry():
    broken = ("<rss><channel><title>A & B</title><!-- <item><title>no</title></item> -->"
              "<item><title>one</title><link><![CDATA[http://a.example/?x=1&y=2]]></link></item>"
              "<item><title>two</title><link>http://b.example/</link><description>cut o").encode()
    title, entries = FD.repair_document(broken, "rss2")
    assert title == "A & B"
    assert [(e["title"], e["link"], e["description"]) for e in entries] == [
        ("one", "http://a.example/?x=1&y=2", None), ("two", "http://b.example/", None)]


@pytest.mark.parametrize("raw, want", [
    ("Tue, 06 Jan 2026 10:30:00 +0130", "2026-01-06T09:00:00"),
    ("6 January 26 10:30 EST", "2026-01-06T15:30:00"),
    ("06-Jan-2026 10:30:05 nowhere", "2026-01-06T10:30:05"),
    ("Wed Dec 24 14:00:00 2025", "2025-12-24T14:00:00"),
    ("1 Jan 69 00:00:00 GMT", "1969-01-01T00:00:00"),
    ("2026-01-06T10:30:00-08:00", "2026-01-06T18:30:00"),
    ("2026-01-06 10:30:00.25Z", "2026-01-06T10:30:00"),
    ("31 Feb 2026 10:00:00 GMT", None), ("1 Jan 2026 10:00:60 GMT", None), ("TBD", None), ("", None),
    ("1 Jan 20250000000 10:00:00 GMT", None), ("1 Jan 2025 10:00:00 +99999999999", None),
    ("1 Jan 2025 10:00:00 +2500", None), ("2025-01-01T10:00:00+25:00", None),
])
def test_dates(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "raw string").select(
        F.unix_seconds(parse_feed_date(F.col("raw"))["published_at"]).alias("at")).first()
    expected = want and int(datetime.fromisoformat(want).replace(tzinfo=timezone.utc).timestamp())
    assert row["at"] == expected


@pytest.mark.parametrize("raw, want", [
    ("<p>a&nbsp;<b>b</b></p>\n c", "a b c"), ("a &lt; b &gt; c", "a c"), (None, ""), ("", ""),
    ("<script>x < 1</script>y<STYLE a=1>p{}</STYLE>", "y"), ("&amp;amp; &eacute;", "&amp; é"),
    ("1 < 2", "1 < 2"),
])
def test_clean_html(spark, raw, want):
    frame = spark.createDataFrame([(raw,)], "raw string")
    assert frame.select(clean_html(F.col("raw")).alias("t")).first()["t"] == want


def test_unreadable_state_files_are_empty(spark):
    good = '{"http://a.example/": {"etag": "x", "modified": "\\ud800"}}'
    bodies = {"deep": "[" * 100_000, "nan": '{"http://a.example/": NaN}', "half": good}
    frame = spark.createDataFrame(
        [(k, u, datetime(2026, 1, 1), b) for k, (u, b) in enumerate(bodies.items())],
        "file_id long, universe string, saved_at timestamp, body string")
    rows = read_feed_state(frame).collect()
    assert [tuple(r) for r in rows] == [("half", "http://a.example/", "x", None)]


@pytest.mark.parametrize("table, stream", [("fetch_log", streams.fetch_error_stream),
                                           ("article_history", streams.activity_stream)])
def test_late_files_count(spark, sf001, tmp_path, table, stream):
    """Newest rows first, then a restart with the older ones, equals one batch."""
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    middle = rows.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    for part, chosen in (("new", F.col("fetched_at") > middle), ("old", F.col("fetched_at") <= middle)):
        rows.filter(chosen).coalesce(1).write.parquet(f"{tmp_path}/{part}")
    target = tmp_path / "tables" / f"{table}.parquet"
    target.mkdir(parents=True)
    for part in ("new", "old"):
        for file in (tmp_path / part).glob("*.parquet"):
            shutil.copy(file, target / f"{part}-{file.name}")
        result = stream(spark, str(tmp_path / "tables"), str(tmp_path / "out"))
    whole = stream(spark, sf001, str(tmp_path / "whole"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, whole.collect()))
