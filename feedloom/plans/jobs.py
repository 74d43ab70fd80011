"""Ready-made jobs over a folder of tables, one function per report or pipeline step.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per table (``universe_lines``, ``cache_files``, ``fetch_log``,
``feed_items``, ``article_history``, ``lang_samples``). Jobs that store
results write below ``out_dir`` when given, else below a fresh folder in the
session's shared checkpoint folder, and return what they wrote, read back.
Parameters default to the values the reports are defined with.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import with_entry_date
from feedloom.functions.text import clean_html as clean_expr
from feedloom.operators import entries as E
from feedloom.operators import fetches as FX
from feedloom.operators import history as H
from feedloom.operators import ingest as I
from feedloom.operators import language as L
from feedloom.plans.topics import TopicRefresh, assign_new_articles
from feedloom.plans.topics import clusters_as_of as stored_clusters_as_of
from feedloom.session import fresh_dir, limit_batches, shared_dir, spread
from feedloom.sinks import files as S
from feedloom.sources import feed_state as ST
from feedloom.sources import feeds as FD
from feedloom.sources import universes as U


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


TOPIC_AS_OF = utc(2026, 9, 3)
TOPIC_REFRESHES = (utc(2026, 7, 10), utc(2026, 8, 8), utc(2026, 9, 3))
CLUSTERS_AT = utc(2026, 8, 20)
HISTORY_AT = utc(2026, 8, 15)
STALE_AS_OF = utc(2026, 12, 31)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, name)


# ---------------------------------------------------------------- feed lists and state

def read_universes(spark, tables_dir):
    """URL lines of every feed list, without blank and comment lines."""
    return U.read_universes(table(spark, tables_dir, "universe_lines"))


def validate_urls(spark, tables_dir):
    """Every listed URL flagged valid or invalid for fetching."""
    return U.validate_urls(read_universes(spark, tables_dir))


def dedupe_urls(spark, tables_dir):
    """The fetch list: first copy of each valid URL per feed list."""
    return U.dedupe_urls(validate_urls(spark, tables_dir))


def url_list_stats(spark, tables_dir):
    """Invalid, duplicate and distinct URL counts per feed list."""
    return U.url_list_stats(table(spark, tables_dir, "universe_lines"))


def select_universe(spark, tables_dir, name: str | None = None):
    """The fetch list of one named universe (defaults to the longest list, as 'NAME.txt')."""
    lines = table(spark, tables_dir, "universe_lines")
    if name is None:
        top = (lines.groupBy("universe").count()
               .orderBy(F.col("count").desc(), F.col("universe")).first())
        name = f"{top['universe']}.txt" if top else ""
    feeds = U.dedupe_urls(U.validate_urls(U.read_universes(lines)))
    return U.select_universe(feeds, name).select("universe", "url", "feed_pos")


def universe_overlap(spark, tables_dir):
    """Feeds listed in several universes."""
    return U.universe_overlap(dedupe_urls(spark, tables_dir))


def read_feed_state(spark, tables_dir):
    """Validators from each universe's latest saved state file."""
    return ST.read_feed_state(table(spark, tables_dir, "cache_files"))


def attach_validators(spark, tables_dir):
    """The fetch list with its conditional-request headers."""
    return ST.attach_validators(dedupe_urls(spark, tables_dir), read_feed_state(spark, tables_dir))


def merge_feed_state(spark, tables_dir):
    """Saved state with every fetch response folded in."""
    return ST.merge_feed_state(read_feed_state(spark, tables_dir),
                               table(spark, tables_dir, "fetch_log"))


def write_feed_state(spark, tables_dir, out_dir=None):
    """One stored state version per universe and run."""
    path = _out(spark, out_dir, "feed_state")
    return ST.write_feed_state(read_feed_state(spark, tables_dir),
                               table(spark, tables_dir, "fetch_log"), path)


def conditional_hit_rate(spark, tables_dir):
    """Share of conditional requests answered 304 per universe and run."""
    return ST.conditional_hit_rate(read_feed_state(spark, tables_dir),
                                   table(spark, tables_dir, "fetch_log"))


# ---------------------------------------------------------------- snapshots

def feed_format(spark, tables_dir):
    """Feed format of every status-200 response."""
    fl = table(spark, tables_dir, "fetch_log").filter(F.col("status") == 200)
    return fl.select("fetch_id", FD.feed_format(F.col("body")).alias("format"))


def _snapshots(spark, tables_dir):
    """The fetch log, spread over all cores for document parsing."""
    return spread(table(spark, tables_dir, "fetch_log"))


def _classified(spark, tables_dir):
    fl = _snapshots(spark, tables_dir)
    inspected = FD.inspect_snapshots(fl, repair=False)
    counts = FX.entry_counts(table(spark, tables_dir, "feed_items"))
    return FX.classify_feeds(fl, inspected, counts)


def classify_feeds(spark, tables_dir):
    """Outcome of every fetch: ok, not_modified or error."""
    return _classified(spark, tables_dir).select(*FX.OUTCOME_COLUMNS)


def feed_errors(spark, tables_dir, out_dir=None):
    """Raised, failed and malformed fetches; also written as CSV per universe and run."""
    path = _out(spark, out_dir, "feed_errors")
    shared_dir(spark)
    # Checkpointed, so the documents are parsed once for the files and the result.
    errors = FX.feed_errors(_classified(spark, tables_dir)).checkpoint()
    S.write_errors_csv(errors, table(spark, tables_dir, "fetch_log"), path)
    return errors


def parse_feed_bodies(spark, tables_dir):
    """Entries of well-formed feed documents, in document order."""
    inspected = FD.inspect_snapshots(_snapshots(spark, tables_dir), repair=False)
    good = inspected.filter(F.col("doc.well_formed"))
    return FD.explode_entries(good).select("fetch_id", "entry_pos", "title", "link", "guid",
                                           "published", "updated")


def repair_malformed_feeds(spark, tables_dir):
    """Entries recovered from malformed feed documents."""
    inspected = FD.inspect_snapshots(_snapshots(spark, tables_dir), repair=True)
    bad = inspected.filter(~F.col("doc.well_formed"))
    return (FD.explode_entries(bad.withColumn("problem", F.col("doc.problem")), ("problem",))
            .select("fetch_id", "entry_pos", "problem", "title", "link", "guid", "published",
                    "updated"))


def feed_health(spark, tables_dir):
    """Per feed fetch history: attempts, failures, last success, failure streak."""
    return FX.feed_health(_classified(spark, tables_dir))


def host_error_summary(spark, tables_dir):
    """Daily fetch and error counts per host."""
    return FX.host_error_summary(table(spark, tables_dir, "fetch_log"))


def fetch_latency_quantiles(spark, tables_dir):
    """Approximate median and 95th percentile latency per host."""
    return FX.fetch_latency_quantiles(table(spark, tables_dir, "fetch_log"))


def validate_fetch_log(spark, tables_dir, out_dir=None):
    """Snapshot rows breaking a snapshot rule, written to a quarantine table."""
    checked = FX.validate_fetch_log(table(spark, tables_dir, "fetch_log"))
    path = _out(spark, out_dir, "fetch_quarantine")
    bad = checked.filter(F.col("reason").isNotNull()).drop("body")
    bad.write.mode("overwrite").parquet(path)
    return S.read_written(spark, path, bad.schema).select("fetch_id", "reason")


def stale_feeds(spark, tables_dir, as_of: datetime = STALE_AS_OF, days: int = 30):
    """Feeds with nothing parseable published in the last ``days`` days."""
    items = _items(spark, tables_dir)
    dated = with_entry_date(items.select("universe", "url", "published", "updated", "pubdate"))
    dated = dated.select("universe", "url", "published_at")
    return FX.stale_feeds(table(spark, tables_dir, "fetch_log"), dated, as_of, days)


# ---------------------------------------------------------------- entries

def _items(spark, tables_dir):
    """Feed entries, spread over all cores for text cleaning and date parsing."""
    return spread(table(spark, tables_dir, "feed_items"))


def clean_html(spark, tables_dir):
    """First content block of every entry as plain text."""
    return _items(spark, tables_dir).select(
        "item_id", clean_expr(E.first_content_value(F.col("content"))).alias("text"))


def select_content(spark, tables_dir):
    """Body of every entry: which field was chosen, and its plain text."""
    return (E.with_content(_items(spark, tables_dir))
            .select("item_id", "source_field", F.col("content_text").alias("text")))


def clean_title(spark, tables_dir):
    """Title of every entry as plain text."""
    return _items(spark, tables_dir).select("item_id", clean_expr(F.col("title")).alias("title"))


def normalize_dates(spark, tables_dir):
    """Publication date of every entry as a UTC ISO string and timestamp."""
    return E.with_dates(_items(spark, tables_dir)).select("item_id", "date_iso", "published_at")


def flatten_authors(spark, tables_dir):
    """Author names of every entry joined into one string."""
    return table(spark, tables_dir, "feed_items").select(
        "item_id", E.authors_text(F.col("authors"), F.col("author")).alias("authors"))


def label_source(spark, tables_dir):
    """Feed label of every entry: feed title, else feed URL."""
    return table(spark, tables_dir, "feed_items").select(
        "item_id", E.feed_source(F.col("feed_title"), F.col("url")).alias("feed_source"))


def resolve_link(spark, tables_dir):
    """Link of every entry, else its id."""
    return table(spark, tables_dir, "feed_items").select(
        "item_id", E.resolved_link(F.col("link"), F.col("guid")).alias("link"))


def article_key(spark, tables_dir):
    """Deduplication key of every entry."""
    return E.with_key(_items(spark, tables_dir)).select("item_id", "article_key")


def gate_entries(spark, tables_dir, min_chars=200, max_chars=5000, long_action="skip"):
    """Length-gate decision for every entry."""
    E.check_gate_options(min_chars, max_chars, long_action)
    df = E.with_gate(E.with_content(_items(spark, tables_dir)), min_chars, max_chars, long_action)
    return df.select("item_id", "n_chars", "disposition")


def truncate_long(spark, tables_dir, max_chars=5000):
    """Over-long bodies cut to ``max_chars`` instead of dropped."""
    df = E.with_content(_items(spark, tables_dir))
    df = df.filter(F.length("content_text") > max_chars)
    cut = E.truncated(F.col("content_text"), max_chars)
    return df.select("item_id", cut.alias("content"), F.length(cut).cast("long").alias("n_chars"))


def dedupe_articles(spark, tables_dir):
    """First entry per key within each run, among entries the gate kept."""
    return (I.dedupe_articles(I.prepare_entries(_items(spark, tables_dir)))
            .select("item_id", "universe", "run_id", "article_key", "is_first", "first_item_id"))


def quarantine_entries(spark, tables_dir, out_dir=None):
    """Entries without identity or text, set aside in a side table."""
    df = E.with_content(_items(spark, tables_dir))
    q = (df.withColumn("reason", E.quarantine_reason(df)).filter(F.col("reason").isNotNull())
         .select("item_id", "fetch_id", "universe", "run_id", "reason"))
    path = _out(spark, out_dir, "entry_quarantine")
    q.write.mode("overwrite").parquet(path)
    return S.read_written(spark, path, q.schema).select("item_id", "fetch_id", "reason")


def ingest_from_items(spark, tables_dir, out_dir=None, *, min_chars=200, max_chars=5000,
                      long_action="skip", accept_iso=True, drop_script_style=True,
                      detect_lang=False, model=None):
    """Clean, deduplicated articles of every run, stored as Parquet and CSV.

    Options are checked before anything is read or written.
    """
    E.check_gate_options(min_chars, max_chars, long_action)
    if detect_lang and model is None:
        raise ValueError("language detection is on but no model was given")
    items = _items(spark, tables_dir)
    prepared = I.prepare_entries(items, min_chars=min_chars, max_chars=max_chars,
                                 long_action=long_action, accept_iso=accept_iso,
                                 drop_script_style=drop_script_style)
    articles = I.build_articles(prepared, max_chars)
    cols = list(I.ARTICLE_COLUMNS)
    if detect_lang:
        articles = L.detect_language(articles, model, "title")
        cols += ["lang", "lang_score"]
    base = _out(spark, out_dir, "articles")
    out = articles.select(*cols)
    runs = ["universe", "run_id"]
    S.replace_parts(out, table(spark, tables_dir, "feed_items").select(*runs), f"{base}/parquet",
                    runs)
    stored = S.read_current(spark, f"{base}/parquet", out.schema, runs)
    S.write_articles_csv(stored, table(spark, tables_dir, "feed_items"), f"{base}/csv")
    return stored


def ingest_with_language(spark, tables_dir, out_dir=None):
    """Articles of every run tagged with the language of their titles."""
    model = L.train_language_model(table(spark, tables_dir, "lang_samples"))
    return ingest_from_items(spark, tables_dir, out_dir, detect_lang=True, model=model)


def ingest_stats(spark, tables_dir, out_dir=None):
    """The twelve run counters per universe and run, stored as a table."""
    stats = I.ingest_stats(url_list_stats(spark, tables_dir), _classified(spark, tables_dir),
                           I.prepare_entries(_items(spark, tables_dir)))
    path = _out(spark, out_dir, "ingest_stats")
    S.write_partitioned(stats, path, ["universe"])
    return S.read_written(spark, path, stats.schema).select("universe", "run_id",
                                                            *I.STATS_COLUMNS)


def new_entries_per_run(spark, tables_dir):
    """Per feed and run, entries whose key the feed never showed before."""
    return FX.new_entries_per_run(E.with_key(_items(spark, tables_dir)))


def entry_field_coverage(spark, tables_dir):
    """Per feed, how often each entry field is present."""
    return FX.entry_field_coverage(table(spark, tables_dir, "feed_items"))


def feed_title_collisions(spark, tables_dir):
    """Feeds of one universe sharing a label."""
    return FX.feed_title_collisions(table(spark, tables_dir, "feed_items"))


# ---------------------------------------------------------------- history

def _history(spark, tables_dir):
    return table(spark, tables_dir, "article_history")


def _deduped(spark, tables_dir, *columns):
    """One row per article, with the named columns or all."""
    return H.append_history(_history(spark, tables_dir), list(columns) or None)


def append_history(spark, tables_dir, out_dir=None):
    """The complete history: per key, the row of the earliest run; one partition per run."""
    path = _out(spark, out_dir, "history")
    return H.write_history(_deduped(spark, tables_dir), path)


def append_late_run(spark, tables_dir, out_dir=None):
    """The history after each universe's second run arrived last, when all others were stored."""
    hist = _history(spark, tables_dir)
    runs = hist.select("universe", "run_id").distinct()
    second = Window.partitionBy("universe").orderBy("run_id")
    late = runs.withColumn("n", F.row_number().over(second)).filter("n = 2").drop("n")
    path = _out(spark, out_dir, "late_history")
    H.write_history(H.append_history(hist.join(late, ["universe", "run_id"], "left_anti")), path)
    return H.append_run(H.keyed(hist.join(late, ["universe", "run_id"], "left_semi")), path)


def active_window(spark, tables_dir, as_of: datetime = TOPIC_AS_OF, days: int = 7):
    """History articles of the recent window that feeds topic detection."""
    return (H.recent_history(_history(spark, tables_dir), as_of, days)
            .select("universe", "article_key", "hist_id", "title", "content", "event_at"))


def history_as_of(spark, tables_dir, at: datetime = HISTORY_AT):
    """The history as it stood at ``at``: each universe's latest run then."""
    columns = ["universe", "run_id", "hist_id", "title", "feed_source"]
    return H.history_as_of(_history(spark, tables_dir).select(*columns), at).select(*columns)


def view_recent(spark, tables_dir, n: int = 20):
    """Most recent articles of each universe."""
    return H.view_recent(_deduped(
        spark, tables_dir, "title", "feed_source", "published_at", "fetched_at"), n)


def late_articles(spark, tables_dir):
    """Articles first stored more than a week after publication."""
    return H.late_articles(_deduped(
        spark, tables_dir, "published_at", "fetched_at"))


def distinct_articles_approx(spark, tables_dir):
    """Estimated distinct articles per universe and month."""
    return H.distinct_articles_approx(_history(spark, tables_dir))


def top_authors(spark, tables_dir, k: int = 10):
    """Most prolific authors of each universe."""
    return H.top_authors(_deduped(
        spark, tables_dir, "authors"), k)


def history_duplicates(spark, tables_dir):
    """Runs appended to the history more than once."""
    return H.history_duplicates(_history(spark, tables_dir))


def articles_per_source_daily(spark, tables_dir):
    """Articles per source and day."""
    return H.articles_per_source_daily(_deduped(
        spark, tables_dir, "feed_source", "published_at", "fetched_at"))


def syndicated_stories(spark, tables_dir):
    """Stories carried by several feeds of one universe."""
    return H.syndicated_stories(_deduped(
        spark, tables_dir, "title", "date_iso", "feed_source"))


def export_articles_csv(spark, tables_dir, out_dir=None):
    """Stored articles as eight-column CSV, one folder per universe and run."""
    hist = _history(spark, tables_dir).distinct()
    path = _out(spark, out_dir, "articles_csv")
    S.write_articles_csv(hist, hist.select("universe", "run_id"), path)
    back = S.read_csv_table(spark, path, ", ".join(f"{c} STRING" for c in S.ARTICLE_CSV_COLUMNS))
    return back.groupBy("universe", "run_id").agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------- language

def detect_language(spark, tables_dir):
    """Held-out language predictions: train on 4 in 5 samples, predict the rest."""
    samples = table(spark, tables_dir, "lang_samples")
    model = L.train_language_model(samples.filter(F.col("sample_id") % 5 != 0))
    held = samples.filter(F.col("sample_id") % 5 == 0).select("sample_id", "text")
    return L.detect_language(held, model, "text").select("sample_id", "lang", "lang_score")


def language_of_titles(spark, tables_dir):
    """Language of every stored article's title."""
    model = L.train_language_model(table(spark, tables_dir, "lang_samples"))
    titles = _history(spark, tables_dir).groupBy("hist_id").agg(F.min("title").alias("title"))
    return L.detect_language(titles, model, "title").select("hist_id", "lang", "lang_score")


def language_mix(spark, tables_dir):
    """Share of each title language among stored articles, per universe."""
    langs = language_of_titles(spark, tables_dir)
    arts = _history(spark, tables_dir).select("hist_id", "universe").distinct()
    per = arts.join(langs, "hist_id").groupBy("universe", "lang").agg(F.count("*").alias("n"))
    totals = per.groupBy("universe").agg(F.sum("n").alias("total"))
    return per.join(totals, "universe").select("universe", "lang", "n",
                                               (F.col("n") / F.col("total")).alias("share"))


# ---------------------------------------------------------------- topics

def _topics(spark, tables_dir, as_of=TOPIC_AS_OF):
    return TopicRefresh(_history(spark, tables_dir), as_of)


def summarize(spark, tables_dir):
    """Extractive summary of each recent article."""
    return _topics(spark, tables_dir).summaries.select("universe", "article_key", "summary")


def tfidf(spark, tables_dir):
    """Normalised TF-IDF vectors of recent articles."""
    return _topics(spark, tables_dir).vectors


def similar_pairs(spark, tables_dir):
    """All similar enough pairs of recent articles per universe."""
    return _topics(spark, tables_dir).pairs


def cluster_articles(spark, tables_dir):
    """Topic membership of every recent article."""
    return _topics(spark, tables_dir).members


def cluster_centroids(spark, tables_dir):
    """Normalised centroid vector of every topic."""
    return _topics(spark, tables_dir).centroids


def cluster_keywords(spark, tables_dir):
    """Top centroid terms of every topic."""
    return _topics(spark, tables_dir).keywords


def cluster_summary(spark, tables_dir):
    """Summary sentences of every topic."""
    return _topics(spark, tables_dir).summary


def score_clusters(spark, tables_dir):
    """Size-and-recency score of every topic."""
    return _topics(spark, tables_dir).scores


def view_clusters(spark, tables_dir, n: int = 10):
    """Top topics of each universe."""
    from feedloom.operators.topics import view_clusters as view
    t = _topics(spark, tables_dir)
    return view(t.scores, t.keywords, t.summary, n)


def view_trends(spark, tables_dir):
    """Daily article count of each topic against its previous-week mean."""
    from feedloom.operators.topics import view_trends as trends
    return trends(_topics(spark, tables_dir).members).select(
        "universe", "cluster_id", "day", "count", "baseline", "trend")


def topic_refresh(spark, tables_dir, out_dir=None, as_of: datetime = TOPIC_AS_OF):
    """Run topic detection for one as_of and store vectors, members, centroids, clusters."""
    store = _out(spark, out_dir, "topics")
    return _topics(spark, tables_dir, as_of).write(store)


def clusters_as_of(spark, tables_dir, out_dir=None, at: datetime = CLUSTERS_AT,
                   refreshes=TOPIC_REFRESHES):
    """Topics as stored at ``at``, after running the given refreshes."""
    store = _out(spark, out_dir, "topics")
    hist = _history(spark, tables_dir)
    for as_of in refreshes:
        TopicRefresh(hist, as_of).write(store)
    return stored_clusters_as_of(spark, store, at)


def assign_to_topics(spark, tables_dir, out_dir=None, refreshed: datetime = utc(2026, 8, 8),
                     until: datetime = utc(2026, 8, 15)):
    """Articles of the week after a topic refresh placed into its stored topics."""
    store = _out(spark, out_dir, "topics")
    hist = _history(spark, tables_dir)
    TopicRefresh(hist, refreshed).write(store)
    return assign_new_articles(store, hist, refreshed, until)


def match_clusters(spark, tables_dir, previous: datetime = utc(2026, 8, 8),
                   current: datetime = TOPIC_AS_OF):
    """Topic ids of the current refresh carried over from the previous one."""
    from feedloom.operators.topics import match_clusters as match
    hist = _history(spark, tables_dir)
    new = TopicRefresh(hist, current).centroids
    old = TopicRefresh(hist, previous).centroids
    return match(new, old, current.strftime("%Y%m%dT%H%M%SZ"))
