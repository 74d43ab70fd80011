"""One topic refresh: the recent window of the history turned into stored topics."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import history as H
from feedloom.operators import topics as T
from feedloom.session import shared_dir
from feedloom.sinks.files import read_current, read_written, replace_parts


class TopicRefresh:
    """Lazily built stages of topic detection for one ``as_of``.

    ``history`` is the stored history; of repeated articles the first row counts.
    Stages reused by several later stages are checkpointed once.
    """

    def __init__(self, history: DataFrame, as_of: datetime, days: int = 7, k: int = 3,
                 prefix: int = 2000, max_df: float = 0.5, min_cosine: float = 0.3,
                 half_life_days: float = 3.0, keywords_k: int = 5, summary_n: int = 2):
        self.history, self.as_of, self.days = history, as_of, days
        self.k, self.prefix, self.max_df, self.min_cosine = k, prefix, max_df, min_cosine
        self.half_life_days, self.keywords_k, self.summary_n = half_life_days, keywords_k, summary_n
        shared_dir(history.sparkSession)

    @cached_property
    def window(self) -> DataFrame:
        # Checkpointed: it is small, while recomputing it re-aggregates the whole history.
        return H.recent_history(self.history, self.as_of, self.days).checkpoint()

    @cached_property
    def summaries(self) -> DataFrame:
        return T.summarize(self.window, self.k, self.prefix).checkpoint()

    @cached_property
    def vectors(self) -> DataFrame:
        return T.tfidf(self.summaries, self.max_df).checkpoint()

    @cached_property
    def terms(self) -> DataFrame:
        """Weight of each term of the vectors by its rarity, per universe."""
        return T.rarity(self.vectors, self.window)

    @cached_property
    def pairs(self) -> DataFrame:
        return T.similar_pairs(self.vectors, self.min_cosine)

    @cached_property
    def members(self) -> DataFrame:
        links = T.topic_links(self.vectors, self.min_cosine)
        return T.cluster_articles(self.window, links).checkpoint()

    @cached_property
    def centroids(self) -> DataFrame:
        return T.cluster_centroids(self.members, self.vectors).checkpoint()

    @cached_property
    def keywords(self) -> DataFrame:
        return T.cluster_keywords(self.centroids, self.keywords_k)

    @cached_property
    def summary(self) -> DataFrame:
        return T.cluster_summary(self.members, self.summaries, self.centroids, self.summary_n)

    @cached_property
    def scores(self) -> DataFrame:
        return T.score_clusters(self.members, self.as_of, self.half_life_days)

    @cached_property
    def clusters(self) -> DataFrame:
        """One row per topic: size, score, keywords, summary and the refresh time."""
        return (self.scores.join(self.keywords, ["universe", "cluster_id"], "left")
                .join(self.summary, ["universe", "cluster_id"], "left")
                .select("universe", "cluster_id", F.lit(self.as_of).cast("timestamp").alias("as_of"),
                        "size", "score",
                        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
                        F.coalesce("summary", F.lit("")).alias("summary")))

    def write(self, store: str) -> DataFrame:
        """Store vectors, members, centroids, term weights and clusters under ``store``.

        Each table is partitioned by universe and as_of. Rerunning one as_of replaces all
        that was stored for it, also for universes that have no topics any more, and nothing
        else. A refresh without topics is recorded too.
        """
        spark = self.history.sparkSession
        stamp = F.lit(self.as_of).cast("timestamp").alias("as_of")
        tables = {
            "vectors": self.vectors.select("universe", stamp, "article_key", "term", "weight"),
            "members": self.members.select("universe", stamp, "cluster_id", "article_key",
                                           "event_at"),
            "centroids": self.centroids.select("universe", stamp, "cluster_id", "term", "weight"),
            "terms": self.terms.select("universe", stamp, "term", "idf"),
            "clusters": self.clusters,
        }
        this = spark.range(1).select(stamp)
        for name, df in tables.items():
            replace_parts(df, this, f"{store}/{name}", ["universe", "as_of"])
        return read_topics(spark, store, "clusters").filter(
            F.col("as_of") == F.lit(self.as_of).cast("timestamp"))


#: Layouts of the stored tables.
STORED = {
    "vectors": "universe string, as_of timestamp, article_key string, term string, weight double",
    "members": "universe string, as_of timestamp, cluster_id string, article_key string, "
               "event_at timestamp",
    "centroids": "universe string, as_of timestamp, cluster_id string, term string, weight double",
    "terms": "universe string, as_of timestamp, term string, idf double",
    "clusters": "universe string, cluster_id string, as_of timestamp, size bigint, score double, "
                "keywords array<string>, summary string",
}


def read_topics(spark, store: str, name: str) -> DataFrame:
    """One of the ``STORED`` tables, with the rows of every refresh."""
    return read_current(spark, f"{store}/{name}", STORED[name], ["as_of"])


def clusters_as_of(spark, store: str, at: datetime) -> DataFrame:
    """Topics of the latest stored refresh at or before ``at``.

    A universe without topics in that refresh gives no rows; older refreshes
    are not used for it.
    """
    latest = (read_written(spark, f"{store}/clusters/_current", "as_of timestamp, version string")
              .filter(F.col("as_of") <= F.lit(at).cast("timestamp"))
              .agg(F.max("as_of").alias("as_of")))
    return read_topics(spark, store, "clusters").join(latest, "as_of", "left_semi").select(
        "universe", "cluster_id", "as_of", "size", "score", "keywords", "summary")


def assign_new_articles(store: str, history: DataFrame, as_of: datetime,
                        until: datetime, min_cosine: float = 0.3) -> DataFrame:
    """Place articles that came after a refresh into the topics stored for it.

    Takes the articles of ``history`` dated after ``as_of`` and up to ``until``. Results are
    stored as ``assignments``; doing the same again replaces them. Topics do not change.
    """
    spark = history.sparkSession
    stamp = lambda at: F.lit(at).cast("timestamp")
    stored = lambda name: read_topics(spark, store, name).filter(F.col("as_of") == stamp(as_of))
    dated = H.recent_history(history, until, (until - as_of).days + 1)
    new = T.summarize(dated.filter(F.col("event_at") > stamp(as_of)))
    placed = T.assign_articles(new.select("universe", "article_key", "title", "summary").checkpoint(),
                               stored("terms"), stored("centroids"), min_cosine)
    period = [stamp(as_of).alias("as_of"), stamp(until).alias("until")]
    placed = placed.select("*", *period)
    replace_parts(placed, spark.range(1).select(*period), f"{store}/assignments",
                  ["universe", "as_of", "until"])
    return read_current(spark, f"{store}/assignments", placed.schema, ["as_of", "until"]).filter(
        (F.col("as_of") == stamp(as_of)) & (F.col("until") == stamp(until))).drop("as_of", "until")
