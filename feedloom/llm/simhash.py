"""SimHash fingerprints of weighted words, and search for close ones.

The hash of each word votes on the bits of a fingerprint: for a set bit with the
word's weight, against a clear one. Close fingerprints are found in permuted block
tables: the bits are cut into blocks, and each table leads with the blocks of one
choice that must be equal when few bits differ. All of it is column expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
#: Two 32-bit counters in one long: this many sums hold the votes on all bits.
_SUMS = BITS // 2
_LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``(*keys, fp)``: one 64-bit fingerprint, as a long, for each key.

    Words are runs of non-space in lower case. A word weighs its length, up to
    sixteen, each time it occurs, so rare long words count for more than common
    short ones. A null or wordless text has fingerprint 0. Rows that repeat a key
    count as one text. Votes are added up in tasks before they are shuffled.
    """
    word = F.explode(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"\s+"))
    words = texts.select(*keys, word.alias("_word_"))
    weight = F.least(F.length("_word_"), F.lit(16)).cast("bigint")
    words = words.select(*keys, F.xxhash64("_word_").alias("_h_"), weight.alias("_w_"))
    votes = words.groupBy(*keys).agg(F.sum("_w_").alias("_all_"), *[
        F.sum(F.shiftrightunsigned("_h_", k).bitwiseAND(F.lit(_LANES)) * F.col("_w_"))
        .alias(f"_v{k}_") for k in range(_SUMS)])
    fp = F.lit(0).cast("bigint")
    for k in range(_SUMS):
        low = F.col(f"_v{k}_").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"_v{k}_", 32)
        for bit, votes_for in ((k, low), (k + 32, high)):
            fp = fp.bitwiseOR(F.shiftleft((2 * votes_for > F.col("_all_")).cast("bigint"), bit))
    return votes.select(*keys, fp.alias("fp"))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def block_tables(fp: Column, max_bits: int, blocks: int) -> Column:
    """An array of (table, lead): the leading blocks of the fingerprint in each table.

    At most ``max_bits`` blocks hold a differing bit, so the other blocks are equal
    and lead one of the tables.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    tables = []
    for number, equal in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(equal)
        signed = mask - (1 << 64) if mask >> 63 else mask
        tables.append(F.struct(F.lit(number).alias("table"),
                               fp.bitwiseAND(F.lit(signed).cast("bigint")).alias("lead")))
    return F.array(*tables)


def search(prints: DataFrame, queries: DataFrame, max_bits: int = 3,
           blocks: int = 6) -> DataFrame:
    """``(query_fp, fp, bits)``: all distinct fingerprints within ``max_bits`` of each query.

    Both sides have ``fp``; nulls match nothing. Repeated fingerprints are looked up
    once, so a group of copies does not multiply. More ``blocks`` make longer leads
    and more tables.
    """
    if not 0 <= max_bits < blocks <= BITS:
        raise ValueError("blocks must be more than max_bits")

    def tables(side: DataFrame, name: str) -> DataFrame:
        one = side.select(F.col("fp").alias(name)).dropna().distinct()
        return one.select(name, F.explode(block_tables(F.col(name), max_bits, blocks)).alias("t"))

    near = distance(F.col("query_fp"), F.col("fp"))
    return (tables(queries, "query_fp").join(tables(prints, "fp"), "t")
            .filter(near <= max_bits).select("query_fp", "fp", near.alias("bits")).distinct())


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``next_key`` and ``next_text``: the row after each by ``key``; the first after the last.

    Rows are dealt by ranges of a numeric key, and each range also gets the first row
    of the next, so one shuffle is enough and no task holds all rows. Rows with a null
    key come last.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    docs = docs.withColumn("_at_", F.col("key").cast("double"))
    cuts = docs.approxQuantile("_at_", [k / (2 * tasks) for k in range(1, 2 * tasks)],
                               1 / (8 * tasks))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        docs = Bucketizer(splits=splits, inputCol="_at_", outputCol="part",
                          handleInvalid="keep").transform(docs)
    else:
        docs = docs.withColumn("part", F.lit(0.0))
    in_order = Window.orderBy("part")     # a row for each range
    firsts = docs.groupBy("part").agg(F.min("key").alias("key"))
    firsts = firsts.select("key", F.coalesce(
        F.lag("part").over(in_order),
        F.max("part").over(Window.partitionBy(F.lit(0)))).alias("before"))
    borders = (docs.join(F.broadcast(firsts), docs["key"].eqNullSafe(firsts["key"]))
               .select(docs["key"], "text", F.col("before").alias("part"),
                       F.lit(True).alias("border")))
    rows = docs.select("key", "text", "part", F.lit(False).alias("border")).union(borders)
    order = Window.partitionBy("part").orderBy("border", F.col("key").asc_nulls_last(), "text")
    return (rows.select("key", "text", "border", F.lead("key").over(order).alias("next_key"),
                        F.lead("text").over(order).alias("next_text"))
            .filter(~F.col("border")).drop("border"))


def splice(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as many first characters of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(other, F.lit(1), half))
