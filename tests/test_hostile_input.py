"""Single bad values never stop a job or slow it down out of proportion.

All feeds, dates and pages here are made up for the tests.
"""

from __future__ import annotations

import io
import time

import pytest

from feedloom.functions.dates import parse_feed_date
from feedloom.functions.text import clean_html, unescape
from feedloom.sources.feeds import repair_document
from feedloom.sources.fetch import read_until


@pytest.mark.parametrize("text, decoded", [
    ("a &#" + "9" * 5000 + "; b", "a � b"),
    ("&#" + "0" * 5000 + "65;", "A"),
    ("&#" + "0" * 20 + ";", "�"),
    ("&#x" + "f" * 5000 + ";", "�"),
    ("&#1114112; &#38;amp; &eacute;", "� &amp; é"),
    ("no reference", "no reference"),
])
def test_character_references_of_any_length(text, decoded):
    assert unescape(text) == decoded


def test_cleaning_survives_a_long_reference(spark):
    df = spark.createDataFrame([("<p>x &#" + "7" * 5000 + "; y</p>",)], "t string")
    assert df.select(clean_html(df.t)).first()[0] == "x � y"


@pytest.mark.parametrize("zone, iso", [
    ("-2147483648", ""), ("+2147483647", ""), ("-99999999999999999999", ""),
    ("-0130", "2026-07-01T11:30:00+00:00"),
])
def test_dates_survive_any_zone(spark, zone, iso):
    df = spark.createDataFrame([(f"Wed, 01 Jul 2026 10:00:00 {zone}",)], "d string")
    assert df.select(parse_feed_date(df.d)["date_iso"]).first()[0] == iso


CUT = ('<rss version="2.0"><channel><title>T</title><item><title>One</title>'
       '<link>https://a.example/1</link><description><![CDATA[see <link>https://b.example/</link>'
       ' and <title>other</title>')


def test_cut_off_entry_takes_no_field_from_quoted_text():
    _, entries = repair_document(CUT.encode(), "rss2")
    assert [(e["title"], e["link"], e["description"]) for e in entries] == [
        ("One", "https://a.example/1", None)]


def test_cut_off_entry_keeps_only_its_own_complete_fields():
    feed = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><source><title>Source</title></source>'
            '<title>Own</title><link href="https://a.example/2"/><summary>cut <b>off')
    _, entries = repair_document(feed.encode(), "atom")
    assert [(e["title"], e["link"], e["summary"]) for e in entries] == [
        ("Own", "https://a.example/2", None)]


@pytest.mark.parametrize("filler", ["<b>", "<x", "</b>", "<link>", "word "])
def test_repair_takes_linear_time(filler):
    feed = CUT.replace("<![CDATA[", "") + filler * (1_000_000 // len(filler))
    start = time.monotonic()
    repair_document(feed.encode(), "rss2")
    assert time.monotonic() - start < 5


def test_a_slow_response_ends_at_the_deadline():
    body = io.BytesIO(b"x" * 200_000)
    assert read_until(body, time.monotonic() + 60) == b"x" * 200_000
    body.seek(0)
    with pytest.raises(TimeoutError):
        read_until(body, time.monotonic() - 1)


def test_repair_keeps_an_entry_with_an_impossible_reference():
    feed = ('<rss><channel><item><title>a &#' + "9" * 5000 + '; &#1;b &#38; c & d</title></item>'
            '</channel></rss>')
    _, entries = repair_document(feed.encode(), "rss2")
    assert [e["title"] for e in entries] == ["a � b & c & d"]
