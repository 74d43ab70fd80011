"""Edge cases of the per-entry rules on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_feed_date, with_feed_date
from feedloom.functions.keys import article_key
from feedloom.functions.text import clean_html
from feedloom.functions.urls import host, is_fetchable_url
from feedloom.operators import entries as E

HTML_CASES = [
    (None, ""), ("", ""), ("<p> </p>", ""),
    ("un<b>break</b>able", "un break able"),
    ("a&nbsp;&nbsp;b", "a b"),
    ("a &lt; b &gt; c", "a c"),
    ("&amp;lt;", "&lt;"),
    ("1 < 2", "1 < 2"),
    ("a<script>x()</script>b", "a b"),
    ("a<STYLE type='x'>p{}</Style>b", "a b"),
    ("caf&eacute; &#233; &#xE9; &copy", "café é é ©"),
    ("tab\there and nbsp", "tab here and nbsp"),
]


@pytest.mark.parametrize("raw,expected", HTML_CASES)
def test_clean_html(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(clean_html(F.col("t"))).first()[0] == expected


def test_clean_html_keeps_script_bodies_when_asked(spark):
    df = spark.createDataFrame([("a<script>x()</script>b",)], "t string")
    assert df.select(clean_html(F.col("t"), drop_script_style=False)).first()[0] == "a x() b"


DATE_CASES = [
    ("Wed, 24 Dec 2025 14:00:00 GMT", "2025-12-24T14:00:00+00:00"),
    ("24 Dec 2025 14:00:00 +0100", "2025-12-24T13:00:00+00:00"),
    ("24 December 2025 14:00", "2025-12-24T14:00:00+00:00"),
    ("Wednesday, 24-Dec-25 14:00:00 GMT", "2025-12-24T14:00:00+00:00"),
    ("Wed Dec 24 14:00:00 2025", "2025-12-24T14:00:00+00:00"),
    ("1 Jul 2025 12:00:00 EST", "2025-07-01T17:00:00+00:00"),
    ("1 Jul 2025 12:00:00 PDT", "2025-07-01T19:00:00+00:00"),
    ("1 Jul 2025 12:00:00 CEST", "2025-07-01T12:00:00+00:00"),
    ("1 Jul 99 12:00:00 GMT", "1999-07-01T12:00:00+00:00"),
    ("1 Jul 68 12:00:00 GMT", "2068-07-01T12:00:00+00:00"),
    ("31 Feb 2025 00:00:00 GMT", ""),
    ("31 Dec 2025 23:59:60 GMT", ""),
    ("31 Dec 9999 23:00:00 -0500", ""),
    ("TBD", ""), ("", ""), (None, ""),
    ("2025-12-24T14:00:00Z", "2025-12-24T14:00:00+00:00"),
    ("2025-12-24T14:00:00+02:00", "2025-12-24T12:00:00+00:00"),
    ("2025-12-24T14:00:00", "2025-12-24T14:00:00+00:00"),
]


@pytest.mark.parametrize("raw,expected", DATE_CASES)
def test_parse_feed_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d string")
    got = df.select(parse_feed_date(F.col("d")).alias("p")).first()["p"]
    assert got["date_iso"] == expected
    assert (got["published_at"] is None) == (expected == "")


@pytest.mark.parametrize("accept_iso", [True, False])
def test_staged_date_parse_equals_the_single_column_form(spark, accept_iso):
    raws = [(r,) for r, _ in DATE_CASES] + [("  tue, 01-sep-2026 10:00 est trailing",),
                                             ("Sun Sep  6 12:00:00 2026",),
                                             ("2026-09-01T10:00:00.123Z",)]
    df = spark.createDataFrame(raws, "d string")
    staged = with_feed_date(df, F.col("d"), accept_iso).select("d", "date_iso", "published_at")
    p = parse_feed_date(F.col("d"), accept_iso)
    single = df.select("d", p["date_iso"].alias("date_iso"),
                       p["published_at"].alias("published_at"))
    assert sorted(staged.collect(), key=repr) == sorted(single.collect(), key=repr)
    assert staged.columns == ["d", "date_iso", "published_at"]


def test_iso_dates_can_be_refused(spark):
    df = spark.createDataFrame([("2025-12-24T14:00:00Z",)], "d string")
    got = df.select(parse_feed_date(F.col("d"), accept_iso=False).alias("p")).first()["p"]
    assert got["date_iso"] == ""


def test_date_fields_do_not_fall_back_after_a_bad_value(spark):
    df = spark.createDataFrame([("junk", "Wed, 24 Dec 2025 14:00:00 GMT", None)],
                               "published string, updated string, pubdate string")
    assert E.with_dates(df).first()["date_iso"] == ""


URL_CASES = [
    ("HTTP://example.com/x", True), ("https://example.com/a b", True),
    ("ftp://example.com", False), ("example.com/rss", False), ("http:///x", False),
    ("http://[bad/x", False), ("htp://a.example/x", False), ("http://[::1]/x", True),
]


@pytest.mark.parametrize("url,valid", URL_CASES)
def test_fetchable_urls(spark, url, valid):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(is_fetchable_url(F.col("u"))).first()[0] is valid


def test_host_drops_user_port_and_case(spark):
    df = spark.createDataFrame([("https://User@News.Example:8443/feed",)], "u string")
    assert df.select(host(F.col("u"))).first()[0] == "news.example"


AUTHOR_SCHEMA = "authors array<struct<name:string,email:string>>, author string"


def test_authors_keep_order_and_repeats(spark):
    df = spark.createDataFrame([([("A", None), ("", None), ("A", None)], None),
                                ([], "B"), (None, None)], AUTHOR_SCHEMA)
    got = [r[0] for r in df.select(E.authors_text(F.col("authors"), F.col("author"))).collect()]
    assert got == ["A, A", "B", ""]


ITEM_SCHEMA = ("title string, content array<struct<value:string,type:string>>, "
               "summary string, description string")


def test_body_choice_is_made_on_raw_values(spark):
    rows = [("t", [("<p></p>", None)], "a good summary", None),
            ("t", [("", None), ("second", None)], "the summary", None),
            ("t", None, None, "desc"),
            ("t", [], None, None)]
    df = E.with_content(spark.createDataFrame(rows, ITEM_SCHEMA))
    got = [(r.source_field, r.content_text) for r in df.collect()]
    assert got == [("content", ""), ("summary", "the summary"),
                   ("description", "desc"), ("none", "")]


def test_gate_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in (0, 199, 200, 5000, 5001)], "n long")
    got = [r[0] for r in df.select(E.disposition(F.col("n"))).collect()]
    assert got == ["empty", "short", "kept", "kept", "long"]


def test_truncation_strips_after_cutting(spark):
    text = "x" * 4999 + " " + "y"
    df = spark.createDataFrame([(text,)], "t string")
    cut = df.select(E.truncated(F.col("t"), 5000).alias("c")).first()["c"]
    assert len(cut) == 4999


def test_invalid_gate_options_are_rejected():
    with pytest.raises(ValueError):
        E.check_gate_options(-1, 5000, "skip")
    with pytest.raises(ValueError):
        E.check_gate_options(200, 5000, "drop")


def test_keys_ignore_title_case(spark):
    df = spark.createDataFrame([("Hello World", "Feed", "2025-01-01T00:00:00+00:00"),
                                ("hello world", "Feed", "2025-01-01T00:00:00+00:00"),
                                ("", "Feed", ""), ("", "Feed", "")],
                               "t string, s string, d string")
    keys = [r[0] for r in df.select(article_key(F.col("t"), F.col("s"), F.col("d"))).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[0] != keys[2]
    assert len(keys[0]) == 64
