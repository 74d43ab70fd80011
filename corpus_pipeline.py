"""From raw documents to token ids for training, in five stages.

Documents without a letter go, one document of each group of near-duplicates stays,
documents with benchmark passages go, secrets are masked, and the rest is encoded.
Each stage takes ``(spark, docs, tables_dir)`` and returns what it kept; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import bpe, decontaminate, language_codes, near_dup, secrets
from feedloom.llm.jobs import tokenizer_file
from feedloom.session import fresh_dir


OWN = ("doc_id", "text", "lang", "n_chars")


def apart(stage: Callable) -> Callable:
    """The stage on ``OWN`` alone; other columns travel in a struct.

    An input column may thus have the name of any column that an operator adds.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        own = [c for c in docs.columns if c in OWN]
        others = [c for c in docs.columns if c not in OWN]
        packed = docs.select(*own, F.struct(F.lit(True).alias("_row_"), *[
            F.col(f"`{c}`") for c in others]).alias("_others_"))
        kept = stage(spark, packed, tables_dir)
        new = [c for c in kept.columns if c not in packed.columns]
        return kept.select(*[F.col(c) if c in OWN else F.col("_others_")[c].alias(c)
                             for c in docs.columns if c not in new], *new)

    return run_stage


@apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and name the language where it is missing.

    It stays null if no document has a language to learn from.
    """
    known = language_codes.identify(docs, language_codes.train(docs))
    named = F.when(F.col("lang_pred") != language_codes.UNKNOWN, F.col("lang_pred"))
    return (known.filter(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", named)).select(docs.columns))


@apart
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Groups are made of texts, not ids: different texts that share an id, or have none, count
    as different documents.
    """
    keyed = docs.withColumn("_key_", F.xxhash64("text"))
    groups = near_dup.near_duplicate_groups(keyed, "_key_", shingle=3, max_bits=3)
    # A row for each text, then for each group.
    ids = keyed.groupBy("_key_").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("id"))
    first = (groups.select(F.col("doc_id").alias("_key_"), "component_id").distinct()
             .join(ids.hint("merge"), "_key_").groupBy("component_id")
             .agg(F.min(F.struct("id", "_key_")).alias("f"))
             .select(F.col("f.id.doc_id").alias("_id_"), F.col("f._key_").alias("_first_")))
    return (keyed.join(first.hint("merge"), (F.col("_key_") == F.col("_first_"))
                       & F.col("doc_id").eqNullSafe(F.col("_id_")))
            .dropDuplicates(["_key_"]).select(docs.columns))


@apart
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return hits.filter(~decontaminate.contaminated(F.col("n_hit"), F.col("n_words"))).select(
        docs.columns)


@apart
def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    return (found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


@apart
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` of each text, in place of input columns so named."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
