"""The append-only article history and the reports built on it.

History rows are keyed by ``(universe, article_key)``, the key computed from
title, feed source and date as for entries. ``event_at`` is the publication
time, else the fetch time. Times such as ``as_of`` are always arguments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import utc_day, utc_month
from feedloom.functions.keys import article_key
from feedloom.functions.text import WS, strip_ws
from feedloom.sinks.files import read_current, replace_parts

HISTORY_COLUMNS = ["universe", "article_key", "run_id", "hist_id", "title", "content",
                   "date_iso", "authors", "feed_source", "link", "published_at", "fetched_at"]


def event_at() -> Column:
    return F.coalesce(F.col("published_at"), F.col("fetched_at"))


def keyed(history: DataFrame) -> DataFrame:
    """Add ``article_key`` to stored history rows."""
    return history.withColumn("article_key", article_key(F.col("title"), F.col("feed_source"),
                                                         F.col("date_iso")))


def append_history(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replay of all runs into an empty history: per key, the row of the earliest run.

    Copies inside that run (a run appended twice) collapse to the smallest
    hist_id. Computed as one aggregate, which equals replaying runs in
    run_id order and appending only keys no other run holds; appending a run a
    second time changes nothing. ``columns`` names the columns to keep besides
    the key, run_id and hist_id; no other is read or shuffled.
    """
    wanted = HISTORY_COLUMNS if columns is None else ["run_id", "hist_id", *columns]
    rest = [c for c in HISTORY_COLUMNS if c in wanted and c not in ("universe", "article_key")]
    best = (keyed(history).groupBy("universe", "article_key")
            .agg(F.min(F.struct(*rest)).alias("r")))
    return best.select("universe", "article_key", *[F.col(f"r.{c}").alias(c) for c in rest])


HISTORY_SCHEMA = ("universe string, article_key string, run_id string, hist_id bigint, "
                  "title string, content string, date_iso string, authors string, "
                  "feed_source string, link string, published_at timestamp, fetched_at timestamp")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history."""
    return read_current(spark, path, HISTORY_SCHEMA, ["universe", "run_id"])


def write_history(rows: DataFrame, path: str, runs: DataFrame | None = None) -> DataFrame:
    """Write history rows as one partition per (universe, run_id) and read all back.

    Replaces only ``runs``, by default those in ``rows``.
    """
    runs = (rows if runs is None else runs).select("universe", "run_id")
    replace_parts(rows.select(*HISTORY_COLUMNS), runs, path, ["universe", "run_id"])
    return read_history(rows.sparkSession, path)


def append_run(batch: DataFrame, path: str) -> DataFrame:
    """Append runs to the stored history under ``path``, in whatever order they arrive.

    ``batch`` holds keyed rows, at most one run of each universe. An article enters unless
    another stored run, earlier or later, has its key; of copies the smallest hist_id enters.
    Stored rows of other runs are neither read whole nor changed, and appending a run again
    changes nothing.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in ("universe", "article_key")]
    firsts = (batch.groupBy("universe", "article_key")
              .agg(F.min(F.struct(*rest)).alias("r"))
              .select("universe", "article_key", *[F.col(f"r.{c}").alias(c) for c in rest]))
    # The run's keys are few beside the history's: matching them first lets Spark broadcast
    # them, and the history is then not shuffled.
    mine = firsts.select("universe", "article_key", F.col("run_id").alias("this_run"))
    held = (read_history(batch.sparkSession, path).select("universe", "run_id", "article_key")
            .join(mine, ["universe", "article_key"]).filter(F.col("run_id") != F.col("this_run"))
            .select("universe", "article_key"))
    return write_history(firsts.join(held, ["universe", "article_key"], "left_anti"), path, batch)


def active_window(hist: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """History rows with ``as_of - days < event_at <= as_of``."""
    ev = event_at()
    upper = F.lit(as_of).cast("timestamp")
    return (hist.withColumn("event_at", ev)
            .filter((F.col("event_at") > upper - F.expr(f"INTERVAL {int(days)} DAYS"))
                    & (F.col("event_at") <= upper)))


def sliding_windows(dated: DataFrame, days: int = 7) -> DataFrame:
    """Each row once for every midnight (UTC) ``as_of`` whose active window holds it.

    ``dated`` has ``event_at``. Filtered by one ``as_of``, the result is that of
    :func:`active_window`; a row is repeated ``days`` times and nothing is shuffled.
    """
    day = 86_400_000_000
    first = F.ceil(F.unix_micros("event_at") / day)
    return (dated.withColumn("as_of", F.explode(F.sequence(first, first + days - 1)))
            .withColumn("as_of", F.timestamp_micros(F.col("as_of") * day)))


def recent_history(history: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """:func:`active_window` of the appended history.

    The window's rows are chosen by keys and times alone; only their texts are
    read into the aggregate.
    """
    times = append_history(history, ["published_at", "fetched_at"])
    chosen = active_window(times, as_of, days).select("universe", "run_id", "hist_id")
    rows = history.join(chosen, ["universe", "run_id", "hist_id"], "left_semi")
    return active_window(append_history(rows), as_of, days)


def run_time(run_id: Column) -> Column:
    """A run id 'YYYYMMDDTHHMMSSZ' as a UTC timestamp."""
    return F.to_timestamp(F.concat(run_id, F.lit("+0000")), "yyyyMMdd'T'HHmmss'Z'Z")


def history_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Each universe's latest run at or before ``at``; its rows, exact repeats once."""
    runs = (history.select("universe", "run_id").distinct()
            .filter(run_time(F.col("run_id")) <= F.lit(at).cast("timestamp"))
            .groupBy("universe").agg(F.max("run_id").alias("run_id")))
    return history.join(runs, ["universe", "run_id"], "left_semi").distinct()


def view_recent(hist: DataFrame, n: int = 20) -> DataFrame:
    """Per universe the n newest articles by event_at, ties by article_key."""
    w = Window.partitionBy("universe").orderBy(F.col("event_at").desc(), F.col("article_key"))
    return (hist.withColumn("event_at", event_at())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("universe", F.col("rank").cast("int"), "article_key", "title",
                    "feed_source", "event_at"))


def late_articles(hist: DataFrame, days: int = 7) -> DataFrame:
    """Articles first stored more than ``days`` after publication."""
    lag = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("published_at"))) / 86400e6
    return (hist.filter(F.col("published_at").isNotNull())
            .withColumn("lag_days", lag).filter(F.col("lag_days") > days)
            .select("universe", "article_key", "published_at", "fetched_at", "lag_days"))


def distinct_articles_approx(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct article keys per universe and UTC month of fetch."""
    return (keyed(history).groupBy("universe", utc_month(F.col("fetched_at")).alias("month"))
            .agg(F.approx_count_distinct("article_key", rsd).cast("double")
                 .alias("approx_articles")))


def top_authors(hist: DataFrame, k: int = 10) -> DataFrame:
    """Per universe the k authors naming the most distinct articles."""
    names = (hist.select("universe", "article_key",
                         F.explode(F.split("authors", ", ")).alias("author"))
             .withColumn("author", strip_ws(F.col("author")))
             .filter(F.col("author") != "").distinct())
    counts = names.groupBy("universe", "author").agg(F.count("*").alias("articles"))
    w = Window.partitionBy("universe").orderBy(F.col("articles").desc(), F.col("author"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("universe", F.col("rank").cast("int"), "author", "articles"))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Runs in which some hist_id occurs more than once (appended twice)."""
    per_id = history.groupBy("universe", "run_id", "hist_id").agg(F.count("*").alias("n"))
    return (per_id.groupBy("universe", "run_id")
            .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_ids"),
                 F.max("n").alias("most"))
            .filter(F.col("most") > 1).drop("most"))


def articles_per_source_daily(hist: DataFrame) -> DataFrame:
    """Articles per universe, feed source and UTC day of event_at."""
    return (hist.groupBy("universe", "feed_source", utc_day(event_at()).alias("day"))
            .agg(F.count("*").alias("articles")))


def syndicated_stories(hist: DataFrame) -> DataFrame:
    """Stories several feeds of a universe carry under the same title and date."""
    title_norm = strip_ws(F.regexp_replace(F.lower(F.col("title")), f"{WS}+", " "))
    return (hist.filter(F.col("title") != "")
            .groupBy("universe", title_norm.alias("title_norm"), "date_iso")
            .agg(F.count_distinct("feed_source").alias("n_sources"),
                 F.sort_array(F.collect_set("feed_source")).alias("sources"))
            .filter(F.col("n_sources") >= 2))
