"""Topic detection over the recent history window.

summaries -> TF-IDF vectors -> similar pairs -> connected components ->
centroids, keywords, summaries, scores and views. Per-article work (sentence
splitting and scoring) uses higher-order SQL functions, so it needs no
shuffle; cross-article work is joins and aggregates keyed by universe.

Spark guesses sizes from the stored texts and cannot tell how many words or pairs
come of them. Joins of terms, articles or pairs therefore ask for a merge join: a
broadcast would have to fit whole into the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedloom.functions.dates import utc_day
from feedloom.functions.links import shortened
from feedloom.functions.text import WORD, WS, words
from feedloom.functions.vectors import close_vectors
from feedloom.session import stored

SENTENCE = r"[^.!?]+[.!?]*"


def sentences(text: Column) -> Column:
    """Maximal runs of characters other than '.', '!', '?' plus their end marks, stripped, non-empty."""
    parts = F.regexp_extract_all(text, F.lit(SENTENCE), 0)
    stripped = F.transform(parts, lambda s: F.regexp_replace(s, rf"^{WS}+|{WS}+$", ""))
    return F.filter(stripped, lambda s: s != "")


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a lambda variable.

    Higher-order functions re-evaluate any non-variable argument on every
    lambda call; binding keeps per-row work linear.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def summarize(window: DataFrame, k: int = 3, prefix: int = 2000) -> DataFrame:
    """Extractive summary of each article (after Luhn).

    Sentences of the first ``prefix`` code points are scored by the mean
    in-text frequency of their words, rounded to 6 places; the k best (ties
    by position) are joined in text order.
    """
    text = F.substring(F.col("content"), 1, prefix)

    def frequencies(ws: Column) -> Column:
        return F.map_from_entries(F.transform(
            F.array_distinct(ws), lambda w: F.struct(w, F.size(F.filter(ws, lambda x: x == w)))))

    def score(s: Column, freq: Column) -> Column:
        sw = F.regexp_extract_all(F.lower(s), F.lit(WORD), 0)
        return bind(sw, lambda b: F.when(F.size(b) == 0, F.lit(0.0)).otherwise(F.round(
            F.aggregate(b, F.lit(0).cast("long"), lambda acc, w: acc + F.element_at(freq, w))
            / F.size(b), 6)))

    def pick(parts: Column) -> Column:
        freq, sents = parts["freq"], parts["sents"]
        ranked = F.transform(sents, lambda s, i: F.struct((-score(s, freq)).alias("neg"),
                                                          i.alias("i"), s.alias("s")))
        best = F.slice(F.sort_array(ranked), 1, k)
        in_order = F.sort_array(F.transform(best, lambda r: F.struct(r["i"].alias("i"),
                                                                     r["s"].alias("s"))))
        return F.array_join(F.transform(in_order, lambda r: r["s"]), " ")

    parts = F.struct(bind(words(text), frequencies).alias("freq"), sentences(text).alias("sents"))
    return window.withColumn("summary", bind(parts, pick))


def term_counts(docs: DataFrame) -> DataFrame:
    """``tf``, how often each term occurs in title and summary of an article."""
    terms = docs.select("universe", "article_key",
                        F.explode(words(F.concat_ws(" ", "title", "summary"))).alias("term"))
    return terms.groupBy("universe", "article_key", "term").agg(F.count("*").alias("tf"))


def _idf(docs: Column, holding: Column) -> Column:
    return F.log((1 + docs) / (1 + holding)) + 1


def _unit_vectors(weighted: DataFrame) -> DataFrame:
    """Weights ``w`` of each article divided by their Euclidean norm."""
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("universe",
                                                                          "article_key")))
    return weighted.select("universe", "article_key", "term", (F.col("w") / norm).alias("weight"))


def tfidf(docs: DataFrame, max_df: float = 0.5) -> DataFrame:
    """L2-normalised TF-IDF of title plus summary per article, documents per universe.

    weight = tf * (ln((1 + N) / (1 + df)) + 1); terms in more than ``max_df * N``
    documents are dropped before normalising.
    """
    tf = term_counts(docs)
    dfreq = tf.groupBy("universe", "term").agg(F.count("*").alias("df"))
    n_docs = docs.groupBy("universe").agg(F.count("*").alias("n"))
    raw = (tf.join(dfreq.hint("merge"), ["universe", "term"]).join(n_docs, "universe")
           .filter(F.col("df") <= F.lit(max_df) * F.col("n"))
           .withColumn("w", F.col("tf") * _idf(F.col("n"), F.col("df"))))
    return _unit_vectors(raw)


def rarity(vectors: DataFrame, docs: DataFrame) -> DataFrame:
    """``idf`` of every term in the TF-IDF ``vectors`` of ``docs``, to weight later articles."""
    dfreq = vectors.groupBy("universe", "term").agg(F.count("*").alias("df"))
    n_docs = docs.groupBy("universe").agg(F.count("*").alias("n"))
    return dfreq.join(n_docs, "universe").select("universe", "term",
                                                 _idf(F.col("n"), F.col("df")).alias("idf"))


#: About so many weights of one side are compared with so many of the other in one group.
TILE = 200_000


def close_pairs(left: DataFrame, right: DataFrame, min_cosine: float) -> DataFrame:
    """``(universe, a, b, cosine)``: unit vectors of both sides with rounded cosine >= ``min_cosine``.

    Both sides have ``(universe, id, term, weight)``. Exact all-pairs: the vectors of a universe
    are dealt into tiles, and each two tiles are compared apart. So the vectors are shuffled,
    once for each tile they meet, but never the far more numerous pairs that share a term.
    If both sides are the same, each pair comes once and no vector is paired with itself.
    """
    same = left is right

    def large(side: DataFrame, tiles: str) -> DataFrame:
        """Only universes of several tiles, which are few."""
        return F.broadcast(side.groupBy("universe").agg(
            F.ceil(F.count("*") / TILE).cast("int").alias(tiles)).filter(F.col(tiles) > 1))

    large_a = large(left, "tiles_a")
    large_b = large_a.withColumnRenamed("tiles_a", "tiles_b") if same else large(right, "tiles_b")

    def dealt(side: DataFrame, own: str, others: str) -> DataFrame:
        count = lambda name: F.coalesce(name, F.lit(1))
        return (side.join(large_a, "universe", "left").join(large_b, "universe", "left")
                .select("universe", "id", "term", "weight",
                        F.pmod(F.xxhash64("id"), count(own)).cast("int").alias("own"),
                        F.explode(F.sequence(F.lit(0), count(others) - 1)).alias("other")))

    columns = ["universe", "id", "term", "weight"]
    rows = dealt(left, "tiles_a", "tiles_b")
    if same:
        rows = rows.select(*columns, F.least("own", "other").alias("i"),
                           F.greatest("own", "other").alias("j"),
                           (F.col("own") <= F.col("other")).alias("is_left"))
    else:
        rows = rows.select(*columns, F.col("own").alias("i"), F.col("other").alias("j"),
                           F.lit(True).alias("is_left"))
        rows = rows.union(dealt(right, "tiles_b", "tiles_a").select(
            *columns, F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False)))

    least = min_cosine - 5e-7 - 1e-9   # pairs that round up to the threshold still count

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        ids, terms = (tile[c].combine_chunks().dictionary_encode() for c in ("id", "term"))
        one, is_left = tile.slice(0, 1), tile["is_left"].to_numpy()
        within = same and one["i"][0] == one["j"][0]
        vector, term, weight = np.asarray(ids.indices), np.asarray(terms.indices), tile["weight"].to_numpy()
        sides = [[x[side] for x in (vector, term, weight)]
                 for side in ((is_left, is_left) if within else (is_left, ~is_left))]
        for a, b, dot in close_vectors(*sides, least):
            if within:
                a, b, dot = a[a < b], b[a < b], dot[a < b]
            yield pa.RecordBatch.from_arrays(
                [one["universe"].combine_chunks().take(pa.array(np.zeros(len(a), np.int64))),
                 ids.dictionary.take(pa.array(a)), ids.dictionary.take(pa.array(b)), pa.array(dot)],
                names=["universe", "a", "b", "dot"])

    kind = left.schema
    schema = StructType([StructField("universe", kind["universe"].dataType),
                         StructField("a", kind["id"].dataType),
                         StructField("b", right.schema["id"].dataType),
                         StructField("dot", DoubleType())])
    pairs = rows.groupBy("universe", "i", "j").applyInArrow(compare, schema)
    ends = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")] if same else ["a", "b"]
    return (pairs.select("universe", *ends, F.round("dot", 6).alias("cosine"))
            .filter(F.col("cosine") >= min_cosine))


def similar_pairs(vectors: DataFrame, min_cosine: float = 0.3) -> DataFrame:
    """All article pairs of a universe with rounded cosine >= ``min_cosine``, each once."""
    articles = vectors.withColumnRenamed("article_key", "id")
    return close_pairs(articles, articles, min_cosine)


def topic_links(vectors: DataFrame, min_cosine: float = 0.3) -> DataFrame:
    """``(universe, a, b)``: links that join the same articles as all similar pairs do.

    Articles with equal vectors, such as copies of one agency story, are each linked to the
    first of them, and only that one is compared with others. Their number then adds to the
    work instead of multiplying it.
    """
    weight = F.round("weight", 9)
    marks = [F.bit_xor(F.xxhash64("term", weight)).alias("m1"),
             F.bit_xor(F.xxhash64(weight, "term")).alias("m2"), F.count("*").alias("m3")]
    marked = vectors.groupBy("universe", "article_key").agg(*marks)
    keys = ["universe", "m1", "m2", "m3"]
    firsts = marked.groupBy(*keys).agg(F.min("article_key").alias("first"))
    copies = marked.join(firsts.hint("merge"), keys).filter(F.col("first") != F.col("article_key"))
    copies = copies.select("universe", F.col("first").alias("a"), F.col("article_key").alias("b"))
    alone = vectors.join(firsts.select("universe", F.col("first").alias("article_key")).hint("merge"),
                         ["universe", "article_key"], "left_semi")
    return similar_pairs(alone, min_cosine).select("universe", "a", "b").union(copies)


def assign_articles(docs: DataFrame, terms: DataFrame, centroids: DataFrame,
                    min_cosine: float = 0.3) -> DataFrame:
    """The closest existing topic of each summarised article, or nulls if none is close.

    Weighs the articles' terms by the rarity they had when the topics were found
    (``terms``); terms unknown then are ignored. Ties go to the smallest cluster id.
    """
    weighted = (term_counts(docs).join(terms.hint("merge"), ["universe", "term"])
                .withColumn("w", F.col("tf") * F.col("idf")))
    pairs = close_pairs(_unit_vectors(weighted).withColumnRenamed("article_key", "id"),
                        centroids.withColumnRenamed("cluster_id", "id"), min_cosine)
    best = (pairs.groupBy("universe", F.col("a").alias("article_key"))
            .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "b")).alias("m")))
    return (docs.select("universe", "article_key")
            .join(best.hint("merge"), ["universe", "article_key"], "left")
            .select("universe", "article_key", F.col("m.b").alias("cluster_id"),
                    (-F.col("m.far")).alias("cosine")))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """Label every node ``(universe, article_key)`` with the smallest key of its component.

    Each round, a node takes its neighbours' smallest label and offers it to the
    node that its old label names; then labels jump to the label of the node they
    name (after Zhang et al.). Even long chains need few rounds that way, and fewer
    as links within a task are followed before the first. Each round is stored in the
    shared checkpoint folder; reaching ``max_rounds`` raises instead of returning a
    partial answer.
    """
    ends = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                             F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    both = stored(shortened(edges, "universe").select("universe", ends.alias("e"))
                  .select("universe", "e.*"), "edges")
    near = both.groupBy("universe", F.col("src").alias("article_key")).agg(F.min("dst").alias("near"))
    labels = (nodes.join(near.hint("merge"), ["universe", "article_key"], "left")
              .select("universe", "article_key", F.least("article_key", "near").alias("label")))
    for _ in range(max_rounds):
        nbr = (both.join(labels.withColumnRenamed("article_key", "dst").hint("merge"), ["universe", "dst"])
               .groupBy("universe", "src").agg(F.min("label").alias("nbr")))
        step = (labels.join(nbr.withColumnRenamed("src", "article_key").hint("merge"),
                            ["universe", "article_key"], "left")
                .select("universe", "article_key", F.col("label").alias("prev"),
                        F.least("label", "nbr").alias("label")))
        offer = (step.groupBy("universe", F.col("prev").alias("article_key"))
                 .agg(F.min("label").alias("offer")))
        step = (step.join(offer.hint("merge"), ["universe", "article_key"], "left")
                .withColumn("label", F.least("label", "offer")).drop("offer"))
        hop = step.select("universe", F.col("article_key").alias("label"),
                          F.col("label").alias("hop"))
        jumped = stored(step.join(hop.hint("merge"), ["universe", "label"], "left")
                        .select("universe", "article_key", "prev",
                                F.least("label", "hop").alias("label")), "labels")
        changed = jumped.filter(F.col("label") != F.col("prev")).count()
        labels = jumped.drop("prev")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def cluster_articles(window: DataFrame, pairs: DataFrame) -> DataFrame:
    """Topic membership: one row per article with cluster_id, cluster size and event_at."""
    nodes = window.select("universe", "article_key", "event_at")
    labels = connected_components(nodes.select("universe", "article_key"), pairs)
    members = (nodes.join(labels.hint("merge"), ["universe", "article_key"])
               .withColumnRenamed("label", "cluster_id"))
    sizes = members.groupBy("universe", "cluster_id").agg(F.count("*").alias("size"))
    return (members.join(sizes.hint("merge"), ["universe", "cluster_id"])
            .select("universe", "article_key", "cluster_id", "size", "event_at"))


def cluster_centroids(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Summed member vectors per cluster, L2-normalised; non-zero terms only."""
    sums = (members.select("universe", "article_key", "cluster_id")
            .join(vectors.hint("merge"), ["universe", "article_key"])
            .groupBy("universe", "cluster_id", "term").agg(F.sum("weight").alias("s"))
            .filter(F.col("s") != 0))
    norm = F.sqrt(F.sum(F.col("s") * F.col("s")).over(Window.partitionBy("universe",
                                                                          "cluster_id")))
    return sums.select("universe", "cluster_id", "term", (F.col("s") / norm).alias("weight"))


def cluster_keywords(centroids: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest centroid terms (weight rounded to 6 places, ties by term)."""
    w = Window.partitionBy("universe", "cluster_id").orderBy(F.round("weight", 6).desc(),
                                                             F.col("term"))
    top = centroids.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
    return (top.groupBy("universe", "cluster_id")
            .agg(F.sort_array(F.collect_list(F.struct("r", "term"))).alias("t"))
            .select("universe", "cluster_id",
                    F.transform("t", lambda x: x["term"]).alias("keywords")))


def cluster_summary(members: DataFrame, summaries: DataFrame, centroids: DataFrame,
                    n: int = 2) -> DataFrame:
    """The n member-summary sentences closest to the centroid (after Radev et al.).

    A sentence scores the sum of centroid weights over its distinct terms,
    rounded to 6 places; ties by text. Clusters without sentences get ''.
    """
    sents = (members.select("universe", "article_key", "cluster_id")
             .join(summaries.select("universe", "article_key", "summary").hint("merge"),
                   ["universe", "article_key"])
             .select("universe", "cluster_id", F.explode(sentences(F.col("summary"))).alias("s"))
             .distinct())
    terms = sents.select("universe", "cluster_id", "s",
                         F.explode_outer(F.array_distinct(words(F.col("s")))).alias("term"))
    scored = (terms.join(centroids.hint("merge"), ["universe", "cluster_id", "term"], "left")
              .groupBy("universe", "cluster_id", "s")
              .agg(F.round(F.coalesce(F.sum("weight"), F.lit(0.0)), 6).alias("score")))
    w = Window.partitionBy("universe", "cluster_id").orderBy(F.col("score").desc(), F.col("s"))
    top = (scored.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n)
           .groupBy("universe", "cluster_id")
           .agg(F.sort_array(F.collect_list(F.struct("r", "s"))).alias("t"))
           .select("universe", "cluster_id",
                   F.array_join(F.transform("t", lambda x: x["s"]), " ").alias("summary")))
    clusters = members.select("universe", "cluster_id").distinct()
    return (clusters.join(top, ["universe", "cluster_id"], "left")
            .select("universe", "cluster_id", F.coalesce("summary", F.lit("")).alias("summary")))


def score_clusters(members: DataFrame, as_of: datetime, half_life_days: float = 3.0) -> DataFrame:
    """ln(1 + size) * 0.5 ** (age_days / half_life_days), age from the newest member."""
    agg = (members.groupBy("universe", "cluster_id")
           .agg(F.count("*").alias("size"), F.max("event_at").alias("newest_at")))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest_at")) / 86400e6
    return agg.withColumn("score", F.log(1 + F.col("size"))
                          * F.pow(F.lit(0.5), age / F.lit(half_life_days)))


def view_clusters(scores: DataFrame, keywords: DataFrame, summary: DataFrame,
                  n: int = 10) -> DataFrame:
    """Per universe the n best-scored topics with keywords and summary."""
    w = Window.partitionBy("universe").orderBy(F.col("score").desc(), F.col("cluster_id"))
    top = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return (top.join(keywords, ["universe", "cluster_id"], "left")
            .join(summary, ["universe", "cluster_id"], "left")
            .select("universe", F.col("rank").cast("int"), "cluster_id", "size", "score",
                    "keywords", "summary"))


def view_trends(members: DataFrame, days: int = 7) -> DataFrame:
    """Daily member count per topic against its mean over the previous ``days`` days."""
    daily = (members.groupBy("universe", "cluster_id", utc_day(F.col("event_at")).alias("day"))
             .agg(F.count("*").alias("count")))
    w = (Window.partitionBy("universe", "cluster_id")
         .orderBy(F.unix_date("day")).rangeBetween(-days, -1))
    base = F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(float(days))
    return (daily.withColumn("baseline", base)
            .withColumn("trend", F.col("count") - F.col("baseline")))


def match_clusters(new_centroids: DataFrame, stored_centroids: DataFrame, run_tag: str,
                   min_cosine: float = 0.3) -> DataFrame:
    """Carry topic ids across refreshes.

    New and stored centroids of a universe are compared by cosine over shared
    terms; a mutual best match at or above ``min_cosine`` inherits the stored
    id, any other topic gets a new id hashed from ``run_tag`` and its cluster id.
    """
    sims = (close_pairs(new_centroids.withColumnRenamed("cluster_id", "id"),
                        stored_centroids.withColumnRenamed("cluster_id", "id"), min_cosine)
            .withColumnsRenamed({"a": "new_id", "b": "old_id"}))
    best_new = Window.partitionBy("universe", "new_id").orderBy(F.col("cosine").desc(),
                                                                F.col("old_id"))
    best_old = Window.partitionBy("universe", "old_id").orderBy(F.col("cosine").desc(),
                                                                F.col("new_id"))
    mutual = (sims.withColumn("rn", F.row_number().over(best_new))
              .withColumn("ro", F.row_number().over(best_old))
              .filter((F.col("rn") == 1) & (F.col("ro") == 1))
              .select("universe", "new_id", "old_id", "cosine"))
    ids = new_centroids.select("universe", F.col("cluster_id").alias("new_id")).distinct()
    fresh = F.sha2(F.concat_ws("|", F.lit(run_tag), F.col("universe"), F.col("new_id")), 256)
    return (ids.join(mutual, ["universe", "new_id"], "left")
            .select("universe", F.col("new_id").alias("cluster_id"),
                    F.coalesce(F.col("old_id"), fresh).alias("topic_id"),
                    F.col("old_id").isNotNull().alias("matched"), "cosine"))
