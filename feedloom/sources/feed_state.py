"""HTTP validator state: loading saved files, lookups, merging responses, versions.

State is keyed by (universe, url) and never shared between universes.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedloom.functions.text import nonempty
from feedloom.sinks.files import read_written, write_partitioned

STATE_ENTRY = StructType([StructField("url", StringType()), StructField("etag", StringType()),
                          StructField("modified", StringType())])


def _not_json(name):
    raise ValueError(f"{name} is not JSON")


def _plain(value):
    """A validator as stored text; null if it is no string or holds half a character."""
    if isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value):
        return value
    return None


def _entries(body):
    try:
        obj = (json.loads(body, parse_constant=_not_json) if isinstance(body, str) and body
               else None)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for url, entry in obj.items():
        entry = entry if isinstance(entry, dict) else {}
        if _plain(url) is not None:
            out.append({"url": url, "etag": _plain(entry.get("etag")),
                        "modified": _plain(entry.get("modified"))})
    return out


def _parse_state_body(bodies: pd.Series) -> pd.Series:
    """A saved state document to its entries; null when it is not a JSON object.

    A key written twice keeps its last value; non-string validators are null.
    """
    return bodies.map(_entries)


# Deterministic in fact; marked otherwise so the optimizer never evaluates it twice.
parse_state_body = pandas_udf(_parse_state_body, ArrayType(STATE_ENTRY)).asNondeterministic()


def read_feed_state(cache_files: DataFrame) -> DataFrame:
    """Validators from each universe's latest saved file (by saved_at, then file_id).

    An unreadable latest file means empty state for that universe; older files
    are not consulted.
    """
    latest = (cache_files.groupBy("universe")
              .agg(F.max(F.struct("saved_at", "file_id", "body")).alias("f")))
    parsed = latest.select("universe", parse_state_body(F.col("f.body")).alias("entries"))
    # Outer explode, then drop the null row: a plain explode lets the optimizer
    # infer a filter on the parsed value and run the parser a second time.
    return (parsed.select("universe", F.explode_outer("entries").alias("e"))
            .filter(F.col("e").isNotNull())
            .select("universe", "e.url", "e.etag", "e.modified"))


def attach_validators(feeds: DataFrame, state: DataFrame) -> DataFrame:
    """Add the conditional-request headers to the fetch list.

    Feeds without state keep their row with both headers null; state for URLs
    no longer listed is ignored.
    """
    s = state.select("universe", "url",
                     F.nullif(F.col("etag"), F.lit("")).alias("if_none_match"),
                     F.nullif(F.col("modified"), F.lit("")).alias("if_modified_since"))
    return (feeds.join(s, ["universe", "url"], "left")
            .select("universe", "url", "feed_pos", "if_none_match", "if_modified_since"))


def validator_updates(fetches: DataFrame) -> DataFrame:
    """Fetches that carry a validator, with '' read as missing."""
    etag = F.nullif(F.col("etag"), F.lit(""))
    modified = F.nullif(F.col("modified"), F.lit(""))
    return (fetches.filter(nonempty(F.col("etag")) | nonempty(F.col("modified")))
            .select("universe", "run_id", "url", "fetched_at", "fetch_id",
                    etag.alias("etag"), modified.alias("modified")))


def merge_feed_state(state: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fold responses into the state in fetch order (fetched_at, then fetch_id).

    A response with either validator replaces both; others change nothing.
    Entries are never deleted and new URLs are added.
    """
    last = (validator_updates(fetches).groupBy("universe", "url")
            .agg(F.max(F.struct("fetched_at", "fetch_id", "etag", "modified")).alias("u")))
    merged = state.join(last, ["universe", "url"], "full_outer")
    has_update = F.col("u").isNotNull()
    return merged.select(
        "universe", "url",
        F.when(has_update, F.col("u.etag")).otherwise(F.col("etag")).alias("etag"),
        F.when(has_update, F.col("u.modified")).otherwise(F.col("modified")).alias("modified"))


def state_timeline(state: DataFrame, fetches: DataFrame) -> DataFrame:
    """State before and after every run, one row per (universe, run_id, url).

    The state after run R applies, in fetch order, every response of the runs
    up to R; the state before R those of the earlier runs (the saved state for
    the first run). Per URL and run only the latest response matters, and a
    running maximum over runs picks the latest one up to each run, so a late
    row of an earlier run still loses to a newer response. Rows exist only
    once a URL is known.
    """
    runs = fetches.select("universe", "run_id").distinct()
    per_run = (validator_updates(fetches).groupBy("universe", "url", "run_id")
               .agg(F.max(F.struct("fetched_at", "fetch_id", "etag", "modified")).alias("upd")))
    init = state.select("universe", "url", F.struct("etag", "modified").alias("init"))
    urls = per_run.select("universe", "url").union(init.select("universe", "url")).distinct()
    grid = (urls.join(runs, "universe")
            .join(per_run, ["universe", "url", "run_id"], "left")
            .join(init, ["universe", "url"], "left"))
    order = Window.partitionBy("universe", "url").orderBy("run_id")
    upto = F.max("upd").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.max("upd").over(order.rowsBetween(Window.unboundedPreceding, -1))

    def pair(latest):
        return F.when(latest.isNotNull(), F.struct(latest["etag"].alias("etag"),
                                                   latest["modified"].alias("modified")))

    out = (grid.withColumn("after", F.coalesce(pair(upto), F.col("init")))
           .withColumn("before", F.coalesce(pair(earlier), F.col("init")))
           .filter(F.col("after").isNotNull()))
    return out.select("universe", "run_id", "url",
                      F.col("after.etag").alias("etag"), F.col("after.modified").alias("modified"),
                      F.col("before.etag").alias("before_etag"),
                      F.col("before.modified").alias("before_modified"))


def write_feed_state(state: DataFrame, fetches: DataFrame, path: str) -> DataFrame:
    """Write one full state version per (universe, run_id) partition and read it back.

    Partition overwrite is dynamic, so rerunning one run rewrites only its own
    version.
    """
    versions = state_timeline(state, fetches).select("universe", "run_id", "url", "etag",
                                                     "modified")
    write_partitioned(versions, path, ["universe", "run_id"])
    return read_written(fetches.sparkSession, path, versions.schema)


def conditional_hit_rate(state: DataFrame, fetches: DataFrame) -> DataFrame:
    """Share of conditional requests answered 304, per (universe, run_id).

    A fetch was conditional when its URL had a non-empty validator in the
    state before its run: from the newest response of earlier runs that carried
    one, or else from the saved state.
    """
    carried = nonempty(F.col("etag")) | nonempty(F.col("modified"))
    per_run = (fetches.groupBy("universe", "url", "run_id")
               .agg(F.count("*").alias("fetches"),
                    F.count_if(F.col("status") == 304).alias("unchanged"),
                    F.max(carried).alias("carried")))
    earlier = (Window.partitionBy("universe", "url").orderBy("run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    saved = state.filter(carried).select("universe", "url", F.lit(True).alias("saved"))
    conditional = F.coalesce("had", "saved", F.lit(False))
    sent = (per_run.withColumn("had", F.nullif(F.max("carried").over(earlier), F.lit(False)))
            .join(saved, ["universe", "url"], "left")
            .groupBy("universe", "run_id")
            .agg(F.sum(F.when(conditional, F.col("fetches")).otherwise(0)).alias("sent"),
                 F.sum(F.when(conditional, F.col("unchanged")).otherwise(0)).alias("hits")))
    return sent.withColumn("hit_rate", F.when(F.col("sent") > 0, F.col("hits") / F.col("sent")))
