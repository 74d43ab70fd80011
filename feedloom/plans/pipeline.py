"""The whole ingestion of one feed list, from list lines to stored articles and state.

Order of writes: snapshots (once), then articles, errors and counters, and the
new validator state last, so a run that fails midway never records feeds as
seen whose articles were not stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import entries as E
from feedloom.operators import fetches as FX
from feedloom.operators import ingest as I
from feedloom.operators import language as L
from feedloom.session import shared_dir
from feedloom.sinks import files as S
from feedloom.sources import feed_state as ST
from feedloom.sources import feeds as FD
from feedloom.sources import universes as U
from feedloom.sources.fetch import fetch_feeds


@dataclass
class IngestRun:
    articles: DataFrame
    errors: DataFrame
    stats: DataFrame
    state: DataFrame
    snapshots: DataFrame


def ingest_universe(lines: DataFrame, cache_files: DataFrame, name: str,
                    make_transport: Callable, run_id: str, out: str, *,
                    min_chars: int = 200, max_chars: int = 5000, long_action: str = "skip",
                    timeout: float = 10.0, accept_iso: bool = True,
                    drop_script_style: bool = True, detect_lang: bool = False,
                    model=None, requests_extra: Callable[[DataFrame], DataFrame] | None = None
                    ) -> IngestRun:
    """Fetch, parse (with repair), clean, gate, deduplicate and store one universe's run.

    Snapshots that break a snapshot rule are reported but not parsed. With ``detect_lang``
    articles also carry the language of their title. Everything is stored below ``out`` for
    this universe and run, and a rerun replaces it, also where it finds nothing.
    ``requests_extra`` may add columns the transport needs to the request rows.
    Options are checked before anything is read or written.
    """
    E.check_gate_options(min_chars, max_chars, long_action)
    if detect_lang and model is None:
        raise ValueError("language detection is on but no model was given")
    if timeout <= 0:
        raise ValueError("timeout must be positive")
    universe = U.universe_name(name)
    mine = lines.filter(F.col("universe") == universe)
    feeds = U.dedupe_urls(U.validate_urls(U.read_universes(mine)))
    state = ST.read_feed_state(cache_files.filter(F.col("universe") == universe))
    requests = ST.attach_validators(feeds, state)
    if requests_extra is not None:
        requests = requests_extra(requests)
    snaps = fetch_feeds(requests, make_transport, run_id, f"{out}/snapshots", timeout)

    spark = lines.sparkSession
    run = ["universe", "run_id"]
    this = spark.range(1).select(F.lit(universe).alias("universe"), F.lit(run_id).alias("run_id"))

    def store(df: DataFrame, name: str) -> DataFrame:
        """Replace this run's part of a stored table, also by nothing, and read it back."""
        S.replace_parts(df, this, f"{out}/{name}", run)
        return S.read_current(spark, f"{out}/{name}", df.schema, run).filter(
            (F.col("universe") == universe) & (F.col("run_id") == run_id))

    docs = store(FD.inspect_snapshots(FX.passing_fetches(snaps), repair=True).drop("body"),
                 "documents")
    entries = (FD.explode_entries(docs)
               .withColumn("item_id", F.xxhash64("fetch_id", "entry_pos"))
               .withColumn("pubdate", F.lit(None).cast("string")))
    # Checkpointed: articles and counters both read it, and cleaning is the costly part.
    shared_dir(spark)
    prepared = I.prepare_entries(entries, min_chars=min_chars, max_chars=max_chars,
                                 long_action=long_action, accept_iso=accept_iso,
                                 drop_script_style=drop_script_style).checkpoint()
    articles = I.build_articles(prepared, max_chars)
    cols = list(I.ARTICLE_COLUMNS)
    if detect_lang:
        articles = L.detect_language(articles, model, "title")
        cols += ["lang", "lang_score"]
    stored = store(articles.select(*cols), "articles")
    S.write_articles_csv(stored, this, f"{out}/articles_csv")

    classified = FX.classify_feeds(snaps, docs, FX.entry_counts(entries))
    errors = store(FX.feed_errors(classified), "errors")
    S.write_errors_csv(errors, this, f"{out}/errors_csv")
    stats = store(I.ingest_stats(U.url_list_stats(mine), classified, prepared), "stats")
    new_state = ST.merge_feed_state(state, snaps).withColumn("run_id", F.lit(run_id))
    return IngestRun(stored, errors, stats, store(new_state, "state"), snaps)
