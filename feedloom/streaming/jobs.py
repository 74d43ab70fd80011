"""Structured Streaming forms of ingestion, state and monitoring.

Every stream reads a Parquet table as a file stream with a declared schema
and runs with ``trigger(availableNow=True)``, so one call processes what is
there and stops; a later call resumes from the checkpoint. Sinks are written
per micro-batch under the batch id with partition overwrite, so a batch that
is retried after a failure replaces its own output and nothing is counted
twice. Final tables are compactions of those per-batch outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators import entries as E
from feedloom.operators import fetches as FX
from feedloom.operators import history as H
from feedloom.operators import ingest as I
from feedloom.session import fresh_dir, limit_batches, shared_dir, spread
from feedloom.sinks.files import read_written, write_partitioned
from feedloom.sources import feed_state as ST
from feedloom.sources import feeds as FD
from feedloom.sources import universes as U


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A table read as a file stream (the schema is taken from the table once)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    limit_batches(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob lets the file source accept a single-file table as well as a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _batch_schema(df: DataFrame) -> StructType:
    """Layout of ``df`` as :func:`_write_batch` stores it."""
    return df.withColumn("batch_id", F.lit(0)).schema


def _empty_like(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """An empty batch DataFrame with the stream's columns, for planning output layouts."""
    return spark.createDataFrame([], stream.schema)


# ---------------------------------------------------------------- monitoring

def fetch_error_stream(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Fetches and errors per universe and UTC hour from the snapshot stream.

    Each micro-batch stores its own counts under the batch id and the result is
    their sum, so late rows count however late they are and no state is kept.
    """
    fetches = (stream_table(spark, tables_dir, "fetch_log")
               .select("universe", "fetched_at", "status").withWatermark("fetched_at", "1 day"))

    def counts(batch: DataFrame) -> DataFrame:
        failed = F.col("status").isNull() | (F.col("status") >= 400)
        return (batch.groupBy("universe", F.window("fetched_at", "1 hour").alias("w"))
                .agg(F.count("*").alias("fetches"), F.count_if(failed).alias("errors"))
                .select("universe", F.col("w.start").alias("hour_start"), "fetches", "errors"))

    _run(fetches, f"{out}/checkpoint",
         lambda batch, batch_id: _write_batch(counts(batch), f"{out}/counts", batch_id))
    schema = _batch_schema(counts(_empty_like(spark, fetches)))
    return (read_written(spark, f"{out}/counts", schema).groupBy("universe", "hour_start")
            .agg(F.sum("fetches").alias("fetches"), F.sum("errors").alias("errors")))


def activity_stream(spark: SparkSession, tables_dir: str, out: str, days: int = 7) -> DataFrame:
    """Distinct articles per universe in sliding windows over the history stream.

    Windows are ``days`` long and start at every UTC midnight. Each micro-batch
    stores only (universe, window, key) triples no earlier batch stored, so late
    rows count, and re-appearances and restarts never count twice.
    """
    hist = H.keyed(stream_table(spark, tables_dir, "article_history"))
    events = (hist.select("universe", "article_key", H.event_at().alias("event_at"))
              .withWatermark("event_at", "2 days"))
    triples = (events.select("universe", "article_key", "event_at",
                             F.window("event_at", f"{days} days", "1 day").alias("w"))
               .select("universe", "article_key", "event_at",
                       F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))
    seen_path = f"{out}/seen"

    def keys(batch: DataFrame) -> DataFrame:
        return batch.select("universe", "window_start", "window_end", "article_key").distinct()

    seen_schema = _batch_schema(keys(_empty_like(spark, triples)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = keys(batch)
        if batch_id > 0:   # batch 0 has no earlier batches, even when it is retried
            seen = (read_written(spark, seen_path, seen_schema)
                    .filter(F.col("batch_id") < batch_id)
                    .select("universe", "window_start", "article_key"))
            fresh = fresh.join(seen, ["universe", "window_start", "article_key"], "left_anti")
        _write_batch(fresh, seen_path, batch_id)

    _run(triples, f"{out}/checkpoint", handle)
    return (read_written(spark, seen_path, seen_schema)
            .groupBy("universe", "window_start", "window_end")
            .agg(F.count("*").alias("articles")))


# ---------------------------------------------------------------- validator state

def feed_state_stream(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Upsert validator state from the snapshot stream, one full version per batch.

    Starts from the saved state. Each micro-batch folds its responses into the
    previous version; a response replaces a stored one only when it is later
    by (fetched_at, fetch_id), so late rows never override newer responses.
    """
    initial = ST.read_feed_state(spark.read.parquet(f"{tables_dir.rstrip('/')}/cache_files.parquet"))
    base = initial.select("universe", "url", "etag", "modified",
                          F.lit(None).cast("timestamp").alias("fetched_at"),
                          F.lit(None).cast("long").alias("fetch_id"))
    state_path = f"{out}/state"
    state_schema = _batch_schema(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = (ST.validator_updates(batch).groupBy("universe", "url")
                   .agg(F.max(F.struct("fetched_at", "fetch_id", "etag", "modified")).alias("u")))
        prev = base
        if batch_id > 0:   # batch 0 starts from the saved state, even when it is retried
            stored = (read_written(spark, state_path, state_schema)
                      .filter(F.col("batch_id") < batch_id))
            last = stored.agg(F.max("batch_id")).first()[0]
            if last is not None:
                prev = stored.filter(F.col("batch_id") == last).drop("batch_id")
        merged = prev.join(updates, ["universe", "url"], "full_outer")
        newer = F.col("u").isNotNull() & (
            F.col("fetched_at").isNull()
            | (F.struct("u.fetched_at", "u.fetch_id") > F.struct("fetched_at", "fetch_id")))
        pick = {c: F.when(newer, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
                for c in ("etag", "modified", "fetched_at", "fetch_id")}
        _write_batch(merged.select("universe", "url", *pick.values()), state_path, batch_id)

    _run(stream_table(spark, tables_dir, "fetch_log"), f"{out}/checkpoint", handle)
    stored = read_written(spark, state_path, state_schema)
    last = stored.agg(F.max("batch_id")).first()[0]
    current = base if last is None else stored.filter(F.col("batch_id") == last)
    return current.select("universe", "url", "etag", "modified")


# ---------------------------------------------------------------- articles

ARTICLE_ORDER = ["run_id", "feed_pos", "entry_pos", "item_id"]


def entry_minima(prepared: DataFrame) -> DataFrame:
    """Per (universe, run_id, key) the first gate-passing entry, as struct ``a``."""
    cand = prepared.filter(F.col("disposition").isin("kept", "truncated"))
    payload = F.struct(*ARTICLE_ORDER, F.col("title_clean").alias("title"),
                       F.col("content_text").alias("content"), "date_iso",
                       E.authors_text(F.col("authors"), F.col("author")).alias("authors"),
                       "feed_source", E.resolved_link(F.col("link"), F.col("guid")).alias("link"),
                       "published_at", "fetched_at")
    return (cand.groupBy("universe", "run_id", "article_key").agg(F.min(payload).alias("a"))
            .select("universe", "article_key", "a"))


def run_articles(minima: DataFrame) -> DataFrame:
    """The article table of the runs whose stored minima are given."""
    return (minima.groupBy("universe", F.col("a.run_id").alias("run_id"), "article_key")
            .agg(F.min("a").alias("a"))
            .select("universe", "run_id", "article_key",
                    *[F.col(f"a.{c}").alias(c) for c in I.ARTICLE_COLUMNS[3:]]))


def store_layouts(spark: SparkSession, items: DataFrame) -> tuple[StructType, StructType]:
    """Stored layouts of the minima and article tables for entries shaped like ``items``."""
    minima = entry_minima(I.prepare_entries(_empty_like(spark, items)))
    return _batch_schema(minima), run_articles(minima).schema


def absorb_entries(spark: SparkSession, items: DataFrame, out: str, batch_id: int) -> None:
    """Fold one micro-batch of entries into the article store.

    Per (universe, run_id, key) the batch keeps its first gate-passing entry;
    the per-batch minima are stored under the batch id, and every run the
    batch touched gets its articles partition rewritten from all minima of
    that run, so a run split across batches ends up as one batch would make it.
    """
    minima = entry_minima(I.prepare_entries(spread(items)))
    _write_batch(minima, f"{out}/minima", batch_id)
    stored = (read_written(spark, f"{out}/minima", _batch_schema(minima))
              .withColumn("run_id", F.col("a.run_id")))
    # Runs this batch touched, read from what it just wrote, so entries are cleaned once.
    touched = (stored.filter(F.col("batch_id") == batch_id)
               .select("universe", "run_id").distinct())
    runs = (stored.filter(F.col("batch_id") <= batch_id)
            .join(touched, ["universe", "run_id"], "left_semi").drop("run_id"))
    write_partitioned(run_articles(runs), f"{out}/articles", ["universe", "run_id"])


def first_articles(minima: DataFrame) -> DataFrame:
    """The history: per (universe, key) the article of the earliest run holding it."""
    best = minima.groupBy("universe", "article_key").agg(F.min("a").alias("a"))
    return best.select("universe", "article_key", F.col("a.run_id").alias("run_id"),
                       *[F.col(f"a.{c}").alias(c) for c in I.ARTICLE_COLUMNS[3:]])


def item_stream(spark: SparkSession, tables_dir: str, out: str,
                max_files: int | None = None) -> DataFrame:
    """Parsed entries read as a stream into articles and a duplicate-free history."""
    items = stream_table(spark, tables_dir, "feed_items", max_files)
    minima_schema, _ = store_layouts(spark, items)
    _run(items, f"{out}/checkpoint", lambda b, i: absorb_entries(spark, b, out, i))
    return first_articles(read_written(spark, f"{out}/minima", minima_schema))


@dataclass
class SnapshotResults:
    """What a snapshot stream has produced so far, as one batch over all snapshots would."""

    articles: DataFrame
    errors: DataFrame
    stats: DataFrame
    state: DataFrame
    history: DataFrame


def snapshot_entries(inspected: DataFrame) -> DataFrame:
    """Entries of parsed snapshots in the ``feed_items`` layout."""
    return (FD.explode_entries(inspected)
            .withColumn("item_id", F.xxhash64("fetch_id", "entry_pos"))
            .withColumn("pubdate", F.lit(None).cast("string")))


def snapshot_parts(batch: DataFrame) -> dict[str, DataFrame]:
    """The outputs of one batch of snapshots, each in a form that adds up over batches.

    ``minima`` holds the first entry of each article, ``errors`` one row a failed fetch,
    ``feeds`` and ``items`` sums of counters, ``updates`` the newest validators of each feed.
    """
    inspected = FD.inspect_snapshots(spread(FX.passing_fetches(batch)), repair=True).checkpoint()
    prepared = I.prepare_entries(snapshot_entries(inspected)).checkpoint()
    classified = FX.classify_feeds(batch, inspected, FX.entry_counts(prepared))
    items = (I.item_counters(prepared)
             .withColumn("items_passed", F.col("items_kept") + F.col("items_duplicate"))
             .drop("items_kept", "items_duplicate"))
    updates = (ST.validator_updates(batch).groupBy("universe", "url")
               .agg(F.max(F.struct("fetched_at", "fetch_id", "etag", "modified")).alias("u"))
               .select("universe", "url", "u.*"))
    return {"minima": entry_minima(prepared), "errors": FX.feed_errors(classified),
            "feeds": I.feed_counters(classified), "items": items, "updates": updates}


def snapshot_results(spark: SparkSession, tables_dir: str, out: str) -> SnapshotResults:
    """Everything that the complete batches of a snapshot stream add up to."""
    snapshots = stream_table(spark, tables_dir, "fetch_log")
    done = read_written(spark, f"{out}/complete", "batch_id int")
    parts = {name: read_written(spark, f"{out}/{name}", _batch_schema(df))
             .join(done, "batch_id", "left_semi").drop("batch_id")
             for name, df in snapshot_parts(_empty_like(spark, snapshots)).items()}
    run = ["universe", "run_id"]
    total = lambda df: df.groupBy(*run).agg(*[F.sum(c).alias(c) for c in df.columns if c not in run])
    kept = (parts["minima"].groupBy("universe", F.col("a.run_id").alias("run_id"))
            .agg(F.count_distinct("article_key").alias("items_kept")))
    items = (total(parts["items"]).join(kept, run, "left").fillna(0, "items_kept")
             .withColumn("items_duplicate", F.col("items_passed") - F.col("items_kept")))
    table = lambda name: spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return SnapshotResults(
        run_articles(parts["minima"]).select(*I.ARTICLE_COLUMNS), parts["errors"],
        I.run_counters(U.url_list_stats(table("universe_lines")), total(parts["feeds"]), items),
        ST.merge_feed_state(ST.read_feed_state(table("cache_files")),
                            parts["updates"].withColumn("run_id", F.lit(None).cast("string"))),
        first_articles(parts["minima"]))


def snapshot_stream(spark: SparkSession, tables_dir: str, out: str,
                    max_files: int | None = None) -> SnapshotResults:
    """Fetch snapshots read as a stream into articles, errors, counters, state and history.

    Each micro-batch parses its documents once and stores its outputs under the batch id.
    Only then is the batch marked complete, and readers take complete batches alone, so the
    outputs always belong together. A batch that is repeated after a stop replaces its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, part in snapshot_parts(batch).items():
            _write_batch(part, f"{out}/{name}", batch_id)
        _write_batch(spark.range(1).drop("id").withColumn("done", F.lit(True)), f"{out}/complete",
                     batch_id)

    shared_dir(spark)
    _run(stream_table(spark, tables_dir, "fetch_log", max_files), f"{out}/checkpoint", handle)
    return snapshot_results(spark, tables_dir, out)


# ---------------------------------------------------------------- registered jobs

def stream_fetch_errors(spark, tables_dir, out_dir=None):
    """Fetch failures per universe and hour from the snapshot stream."""
    return fetch_error_stream(spark, tables_dir, out_dir or fresh_dir(spark, "fetch_errors"))


def stream_activity(spark, tables_dir, out_dir=None):
    """Distinct articles per universe in sliding seven-day windows of the history stream."""
    return activity_stream(spark, tables_dir, out_dir or fresh_dir(spark, "activity"))


def stream_feed_state(spark, tables_dir, out_dir=None):
    """Validator state upserted continuously from the snapshot stream."""
    return feed_state_stream(spark, tables_dir, out_dir or fresh_dir(spark, "state_stream"))


def stream_ingest_items(spark, tables_dir, out_dir=None):
    """History kept complete and duplicate-free from the entry stream."""
    return item_stream(spark, tables_dir, out_dir or fresh_dir(spark, "item_stream"))


def stream_ingest(spark, tables_dir, out_dir=None):
    """Articles of every run from the snapshot stream, resumable.

    :func:`snapshot_stream` also gives errors, counters, validator state and history.
    """
    return snapshot_stream(spark, tables_dir,
                           out_dir or fresh_dir(spark, "snapshot_stream")).articles
