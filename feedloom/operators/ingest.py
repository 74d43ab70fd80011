"""From entries to articles: gate, in-run deduplication, projection and run counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import entries as E
from feedloom.session import shared_dir

ARTICLE_COLUMNS = ["universe", "run_id", "article_key", "title", "content", "date_iso",
                   "authors", "feed_source", "link", "published_at", "fetched_at"]


def prepare_entries(items: DataFrame, *, min_chars: int = 200, max_chars: int = 5000,
                    long_action: str = "skip", accept_iso: bool = True,
                    drop_script_style: bool = True) -> DataFrame:
    """Clean the body, gate it, and key every entry. One row per input row."""
    E.check_gate_options(min_chars, max_chars, long_action)
    df = E.with_content(items, drop_script_style)
    df = E.with_gate(df, min_chars, max_chars, long_action)
    return E.with_key(df, drop_script_style, accept_iso)


def dedupe_articles(prepared: DataFrame) -> DataFrame:
    """Mark the first candidate per (universe, run_id, article_key).

    Candidates are entries the gate kept (or truncated); rejected entries claim
    no key. Order is feed_pos, entry_pos, item_id, so the result does not depend
    on partitioning or arrival order. One row per candidate with ``item_id``,
    ``universe``, ``run_id``, ``article_key``, ``is_first`` and ``first_item_id``.

    The first copy per key is an aggregate (reduced map-side) joined back to the
    candidates, so a key with very many copies is never gathered into one task
    (adaptive execution splits a skewed join partition). The narrow candidate
    list is checkpointed first, so entries are cleaned once, not once per side
    of the join.
    """
    keys = ["universe", "run_id", "article_key"]
    shared_dir(prepared.sparkSession)
    cand = (prepared.filter(F.col("disposition").isin("kept", "truncated"))
            .select("item_id", *keys, "feed_pos", "entry_pos").checkpoint())
    firsts = (cand.groupBy(*keys)
              .agg(F.min(F.struct("feed_pos", "entry_pos", "item_id"))["item_id"]
                   .alias("first_item_id")))
    is_first = (F.col("item_id") == F.col("first_item_id")).alias("is_first")
    return cand.join(firsts, keys).select("item_id", *keys, is_first, "first_item_id")


def build_articles(prepared: DataFrame, max_chars: int = 5000) -> DataFrame:
    """One article per (universe, run_id, article_key): the first surviving entry.

    The choice is an aggregate (minimum by order struct), so a key repeated by
    many feeds is reduced map-side before the shuffle. The gate is applied
    inside the aggregate rather than as a filter, so the cleaned body is
    computed once per entry instead of once for the filter and again for the
    output.
    """
    passed = F.col("disposition").isin("kept", "truncated")
    content = (F.when(F.col("disposition") == "truncated",
                      E.truncated(F.col("content_text"), max_chars))
               .otherwise(F.col("content_text")))
    payload = F.struct(
        "feed_pos", "entry_pos", "item_id",
        F.col("title_clean").alias("title"), content.alias("content"), "date_iso",
        E.authors_text(F.col("authors"), F.col("author")).alias("authors"),
        "feed_source", E.resolved_link(F.col("link"), F.col("guid")).alias("link"),
        "published_at", "fetched_at")
    firsts = (prepared.groupBy("universe", "run_id", "article_key")
              .agg(F.min(F.when(passed, payload)).alias("a"))
              .filter(F.col("a").isNotNull()))
    return firsts.select("universe", "run_id", "article_key",
                         *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS[3:]])


def item_counters(prepared: DataFrame) -> DataFrame:
    """Entry counters per (universe, run_id), in one pass over the entries.

    Counts per key first (reduced map-side, so a hot key costs nothing extra),
    then per run: a key with any gate-passing copy is one kept item and its
    other passing copies are duplicates.
    """
    passed = F.col("disposition").isin("kept", "truncated")
    per_key = (prepared.groupBy("universe", "run_id", "article_key")
               .agg(F.count("*").alias("n"), F.count_if(passed).alias("copies"),
                    *[F.count_if(F.col("disposition") == d).alias(d)
                      for d in ("empty", "short", "long", "truncated")]))
    return (per_key.groupBy("universe", "run_id")
            .agg(F.sum("n").alias("items_total"),
                 F.sum("empty").alias("items_skip_empty"),
                 F.sum("short").alias("items_skip_short"),
                 F.sum("long").alias("items_skip_long"),
                 F.sum("truncated").alias("items_truncated"),
                 F.count_if(F.col("copies") > 0).alias("items_kept"),
                 F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("items_duplicate")))


def feed_counters(feed_outcomes: DataFrame) -> DataFrame:
    """Fetch counters per (universe, run_id)."""
    return (feed_outcomes.groupBy("universe", "run_id")
            .agg(F.count("*").alias("feeds_total"),
                 F.count_if(F.col("outcome").isin("ok", "not_modified")).alias("feeds_ok"),
                 F.count_if(F.col("outcome") == "error").alias("feeds_error")))


STATS_COLUMNS = ["urls_invalid", "urls_duplicate", "feeds_total", "feeds_ok", "feeds_error",
                 "items_total", "items_kept", "items_skip_empty", "items_skip_short",
                 "items_skip_long", "items_truncated", "items_duplicate"]


def ingest_stats(url_stats: DataFrame, feed_outcomes: DataFrame,
                 prepared: DataFrame) -> DataFrame:
    """The twelve run counters, one row per (universe, run_id) of the fetches.

    ``url_stats`` has one row per universe, ``feed_outcomes`` one per fetch with
    ``outcome``, ``prepared`` one per entry with ``disposition`` and ``article_key``.
    """
    return run_counters(url_stats, feed_counters(feed_outcomes), item_counters(prepared))


def run_counters(url_stats: DataFrame, feeds: DataFrame, items: DataFrame) -> DataFrame:
    """The twelve counters from those of lists, fetches and entries; missing ones are 0."""
    out = (feeds.join(url_stats.select("universe", "urls_invalid", "urls_duplicate"),
                      "universe", "left")
                .join(items, ["universe", "run_id"], "left"))
    return out.select("universe", "run_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in STATS_COLUMNS])
