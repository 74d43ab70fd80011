"""Jobs that apply the text operators to whole tables.

Each takes ``(spark, tables_dir)``; the folder holds one Parquet dataset per table:
``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (bpe, decontaminate, html_blocks, kneser_ney, language_codes, near_dup,
                          quality, resharding, secrets, simhash, warc)
from feedloom.llm.samples import bounded_sample
from feedloom.session import fresh_dir, spread


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of a table, over all cores."""
    return spread(spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns))


def fold(doc_id: str, folds: int) -> Column:
    """A fixed random fold of each document, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every record's payload.

    Pages with equal payloads are stored once, in the record with the largest id.
    """
    pages = table(spark, tables_dir, "pages", F.col("page_id").alias("record_id"),
                  F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
    stored = warc.write_archives(warc.mark_revisits(pages), fresh_dir(spark, "archives"))
    read = warc.payload_table(warc.read_archives(stored, with_data=False))
    return read.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes",
                       "payload_digest", "record_type",
                       F.col("refers_to").cast("bigint").alias("refers_to"), "uri")


def encode_documents(spark: SparkSession, tables_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of the ids and of the text they decode to."""
    tokenizer = tokenizer or tokenizer_file()
    ids = bpe.encode(table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer)
    both = bpe.decode(ids.drop("text"), tokenizer)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def score_quality(spark: SparkSession, tables_dir: str, per_label: int = 4_000) -> DataFrame:
    """Quality of all documents, learned from labelled ones outside the held-out third."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    learned = bounded_sample(labels.filter(fold("doc_id", 3) != 1).dropna(), "quality", "doc_id",
                             per_label)
    # The sample has about per_label rows of each label, whatever the size of the tables.
    model = quality.train(docs.join(F.broadcast(learned), "doc_id"), per_label=per_label)
    score = F.col("quality_score")
    return quality.score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents; the random-string model learns from the same documents."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    model = secrets.train(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, model).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.PATTERNS],
                        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents by a model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = kneser_ney.train(docs.filter(~held_out), fresh_dir(spark, "language-model"))
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.total).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), F.col("lm_score").alias("score"), "perplexity")


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and of each with its last half taken from the next one.

    Shows how likeness of fingerprints follows likeness of texts. For documents whose id is
    divisible by 100, ``n_close`` is the number of distinct fingerprints in the table within
    three bits of their own, itself included; for others it is null.
    """
    pairs = simhash.with_next(table(spark, tables_dir, "documents", "doc_id", "text"),
                              "doc_id", "text")
    text, other = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    # Ids may be null or repeat, so every row gets a number of its own.
    edited = pairs.select(F.monotonically_increasing_id().alias("row"),
                          F.col("key").alias("doc_id"), "next_key", text.alias("text"),
                          simhash.splice(text, other).alias("edited"))
    version = lambda name, column, digest: F.struct(
        F.lit(name).alias("version"), F.col(column).alias("text"), digest.alias("sha256"))
    texts = edited.select("row", "doc_id", "next_key", F.length("text").cast("bigint").alias("n_chars"),
                          F.explode(F.array(
                              version("own", "text", F.lit(None).cast("string")),
                              version("edited", "edited", F.sha2("edited", 256)))).alias("v"))
    row = ["row", "doc_id", "next_key", "n_chars"]
    prints = simhash.fingerprints(texts.select(*row, "v.*"), [*row, "version", "sha256"])
    pick = lambda name, column: F.max(F.when(F.col("version") == name, F.col(column)))
    # A row a document from here on: numbers, without texts.
    rows = prints.groupBy(*row).agg(
        pick("edited", "sha256").alias("edited_sha256"), pick("own", "fp").alias("fp"),
        pick("edited", "fp").alias("edited_fp")).checkpoint()
    after = rows.groupBy(F.col("doc_id").alias("next_key")).agg(F.max("fp").alias("next_fp"))
    searched = rows.filter(F.col("doc_id") % 100 == 0).select("doc_id", "fp").distinct()
    close = (simhash.search(rows, searched).groupBy(F.col("query_fp").alias("fp"))
             .agg(F.count("*").alias("n_close")))
    close = searched.join(close, "fp").groupBy("doc_id").agg(F.max("n_close").alias("n_close"))
    digits = lambda fp: F.lpad(F.lower(F.hex(fp)), 16, "0")
    return rows.join(after, "next_key", "left").join(close, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", digits("fp").alias("fingerprint"),
        digits("edited_fp").alias("edited_fingerprint"),
        simhash.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        simhash.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"), "n_close")


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = html_blocks.extract(table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from those outside the held-out third."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = language_codes.train(docs.filter(fold("doc_id", 3) != 1))
    return language_codes.identify(docs.drop("lang"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents that lie in passages of benchmark items."""
    found = decontaminate.benchmark_hits(
        table(spark, tables_dir, "documents", "doc_id", "text"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    groups = near_dup.near_duplicate_groups(table(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place in it of every document, in shards of nearly equal bytes.

    Documents are stored by a hash of their text and then moved, as few bytes as possible, until
    the shards are even.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stored = resharding.write_shards(docs, fresh_dir(spark, "shards"), shards)
    text = F.coalesce("doc.text", F.lit(""))
    return resharding.reshard(stored, shards=shards).rows().select(
        "doc.doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
