"""Per-entry normalisation: body, title, date, authors, source, link, key and length gate.

Each function adds columns to a DataFrame of feed entries (the ``feed_items``
layout) and keeps every row; filtering happens in the gate and deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import with_entry_date
from feedloom.functions.keys import article_key
from feedloom.functions.text import clean_html, first_nonempty, nonempty, strip_ws

LONG_ACTIONS = ("skip", "truncate")


def check_gate_options(min_chars: int, max_chars: int, long_action: str) -> None:
    """Reject invalid length-gate options before any data is read."""
    for name, value in (("min_chars", min_chars), ("max_chars", max_chars)):
        if not isinstance(value, int) or isinstance(value, bool) or value < 0:
            raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
    if long_action not in LONG_ACTIONS:
        raise ValueError(f"long_action must be one of {LONG_ACTIONS}, got {long_action!r}")


def first_content_value(content: Column) -> Column:
    """Value of the first content block, null when the list is null or empty."""
    return F.get(content, 0)["value"]


def with_content(df: DataFrame, drop_script_style: bool = True) -> DataFrame:
    """Add ``source_field`` and cleaned ``content_text``.

    The body is the first of the first content block, summary and description
    that is neither null nor '', judged on raw values: '<p></p>' is chosen and
    cleans to '', and an empty first block falls through to the summary.
    """
    first = first_content_value(F.col("content"))
    source = (F.when(nonempty(first), F.lit("content"))
              .when(nonempty(F.col("summary")), F.lit("summary"))
              .when(nonempty(F.col("description")), F.lit("description"))
              .otherwise(F.lit("none")))
    raw = first_nonempty(first, F.col("summary"), F.col("description"))
    return (df.withColumn("source_field", source)
              .withColumn("content_text", clean_html(raw, drop_script_style)))


def with_title(df: DataFrame, drop_script_style: bool = True) -> DataFrame:
    """Add ``title_clean``: the title as plain text, '' for null."""
    return df.withColumn("title_clean", clean_html(F.col("title"), drop_script_style))


def with_dates(df: DataFrame, accept_iso: bool = True) -> DataFrame:
    """Add ``date_iso`` and ``published_at`` from published, updated or pubDate."""
    return with_entry_date(df, accept_iso)


def authors_text(authors: Column, author: Column) -> Column:
    """Non-empty author names joined by ', ' in order, repeats kept; else ``author``; else ''."""
    names = F.filter(F.transform(authors, lambda a: a["name"]), lambda n: nonempty(n))
    return (F.when(F.coalesce(F.size(names), F.lit(0)) > 0, F.array_join(names, ", "))
            .when(nonempty(author), author)
            .otherwise(F.lit("")))


def feed_source(feed_title: Column, url: Column) -> Column:
    """Feed title when neither null nor '', else the feed URL; not cleaned."""
    return F.when(nonempty(feed_title), feed_title).otherwise(url)


def resolved_link(link: Column, guid: Column) -> Column:
    """Link, else the entry id, else ''; not validated."""
    return first_nonempty(link, guid)


def with_key(df: DataFrame, drop_script_style: bool = True, accept_iso: bool = True) -> DataFrame:
    """Add ``title_clean``, ``feed_source``, ``date_iso``, ``published_at`` and ``article_key``."""
    if "title_clean" not in df.columns:
        df = with_title(df, drop_script_style)
    if "date_iso" not in df.columns:
        df = with_dates(df, accept_iso)
    return (df.withColumn("feed_source", feed_source(F.col("feed_title"), F.col("url")))
              .withColumn("article_key", article_key(F.col("title_clean"), F.col("feed_source"),
                                                     F.col("date_iso"))))


def disposition(n_chars: Column, min_chars: int = 200, max_chars: int = 5000,
                long_action: str = "skip") -> Column:
    """'empty', 'short', 'long', 'truncated' or 'kept', first that applies."""
    check_gate_options(min_chars, max_chars, long_action)
    verdict = F.when(n_chars == 0, F.lit("empty"))
    if min_chars > 0:
        verdict = verdict.when(n_chars < min_chars, F.lit("short"))
    if max_chars > 0:
        verdict = verdict.when(n_chars > max_chars,
                               F.lit("long" if long_action == "skip" else "truncated"))
    return verdict.otherwise(F.lit("kept"))


def with_gate(df: DataFrame, min_chars: int = 200, max_chars: int = 5000,
              long_action: str = "skip") -> DataFrame:
    """Add ``n_chars`` (code points of the cleaned body) and ``disposition``."""
    n = F.length(F.col("content_text")).cast("long")
    return (df.withColumn("n_chars", n)
              .withColumn("disposition", disposition(F.col("n_chars"), min_chars, max_chars,
                                                     long_action)))


def truncated(text: Column, max_chars: int) -> Column:
    """The first ``max_chars`` code points, even mid-word, then stripped."""
    return strip_ws(F.substring(text, 1, max_chars))


def quarantine_reason(df: DataFrame) -> Column:
    """'no_identity' without title, link and guid; 'no_text' without any body field."""
    no_identity = ~(nonempty(F.col("title")) | nonempty(F.col("link")) | nonempty(F.col("guid")))
    return (F.when(no_identity, F.lit("no_identity"))
             .when(F.col("source_field") == "none", F.lit("no_text")))
