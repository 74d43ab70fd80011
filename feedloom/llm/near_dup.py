"""Near-duplicate texts: fingerprints that differ in few bits, grouped.

A fingerprint holds, for each bit, the majority over the hashes of all word
shingles. Pairs within ``max_bits`` are found by anchor points. The 64 bits are
cut into parts, as few as leave at most one differing bit to some part of every
close pair. In each part the words of a perfect Hamming code are the anchors:
every value is within one bit of exactly one of them. A fingerprint is copied to
each anchor within two bits (the covering radius plus the one differing bit), so
a close pair meets at the anchor nearest to either. Fingerprints are compared
only with those at the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import add_columns
from feedloom.llm.components import components, look_up
from feedloom.session import shared_dir

#: Fingerprints compared with each other in one piece of work; larger anchors are split.
TILE = 2048
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 of all shingles of a text, as an unsigned 64-bit number.

    Words are runs of non-space with A-Z in lower case. A text of fewer words than
    a shingle is one shingle; a null or wordless text has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts, ends[min(shingle, len(words)) - 1:].tolist())], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(),
                          "little")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fp`` (the fingerprint as a signed long) to every row."""
    def compute(texts: pa.Array) -> list:
        made = np.array([simhash(t, shingle) for t in texts.to_pylist()], np.uint64)
        return [pa.array(made.view(np.int64))]

    return add_columns(docs, "fp bigint", compute, text)


def code_parts(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of the parts; a length is 2**r - 1, that of a Hamming code."""
    if not 0 <= max_bits <= 19:
        raise ValueError("max_bits must be 0 to 19")
    parts = max_bits // 2 + 1
    width = 64 // parts
    length = (1 << ((width + 1).bit_length() - 1)) - 1
    return [(k * width, length) for k in range(parts)]


def anchors(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchor keys: all code words within two bits of each part of ``fps``.

    A value's syndrome is the xor of the positions of its set bits. Flipping bits
    whose positions xor to the syndrome gives a code word.
    """
    rows, keys = [], []
    for number, (first, length) in enumerate(code_parts(max_bits)):
        value = (fps >> np.uint64(first)) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(fps), np.int64)
        for k in range(length):
            syndrome ^= ((value >> np.uint64(k)) & np.uint64(1)).astype(np.int64) * (k + 1)
        bit = np.concatenate([[0], 1 << np.arange(length, dtype=np.uint64)]).astype(np.uint64)
        for i in range(length + 1):
            j = syndrome ^ i
            near = np.flatnonzero(i <= j)      # each pair of positions once; 0 flips nothing
            rows.append(near)
            word = value[near] ^ bit[i] ^ bit[j[near]]
            keys.append((word << np.uint64(4)) ^ np.uint64(number))
    return np.concatenate(rows), np.concatenate(keys)


def forest(fps: np.ndarray, other: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (index into fps, index into other) that join all that close pairs join.

    Breadth-first over both sides: a reached fingerprint is not reached again, so
    there are fewer links than fingerprints however many pairs are close.
    """
    sides = [fps, other]
    left = [np.arange(len(fps)), np.arange(len(other))]
    links = []
    while len(left[0]):
        queue = [(0, int(left[0][0]))]
        left[0] = left[0][1:]
        while queue and len(left[0]) + len(left[1]):
            side, at = queue.pop()
            rest = left[1 - side]
            near = np.bitwise_count(sides[1 - side][rest] ^ sides[side][at]) <= max_bits
            if near.any():
                found = rest[near].tolist()
                left[1 - side] = rest[~near]
                queue += [(1 - side, k) for k in found]
                links += [(k, at) if side else (at, k) for k in found]
    return links


def close_links(prints: DataFrame, max_bits: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` between ids of distinct fingerprints ``(id, fp)`` of at most ``max_bits``.

    All fingerprints that close pairs connect are connected by the links, which are
    not all pairs. An anchor with more than ``tile`` fingerprints is cut into tiles
    and each two of its tiles are compared apart, so no task holds a whole group.
    """
    def spread(batches):
        for batch in batches:
            fps = np.asarray(batch.column(1)).view(np.uint64)
            for start in range(0, len(fps), 20_000):
                row, key = anchors(fps[start:start + 20_000], max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0).take(pa.array(row + start)),
                     batch.column(1).take(pa.array(row + start))], names=["anchor", "id", "fp"])

    at = prints.select("id", "fp").mapInArrow(spread, "anchor bigint, id bigint, fp bigint")
    # Anchors of a single fingerprint, nearly all of them, end here. There are many more anchors
    # than Spark expects from the size of the texts, so it is told not to broadcast them.
    sizes = at.groupBy("anchor").count().filter("count > 1").hint("merge")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    dealt = (at.join(sizes, "anchor").withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("anchor", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "own", "id", "fp"))

    def compare(batches):
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if kept is not None:
                table = pa.concat_tables([kept, table]).combine_chunks()
            group = np.stack([np.asarray(table.column(c)).astype(np.int64)
                              for c in ("anchor", "i", "j")])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            bounds = [0, *cuts.tolist()]
            yield links_of(table, bounds)
            kept = table.slice(bounds[-1])     # its group may go on in the next batch
        if kept is not None:
            yield links_of(kept, [0, kept.num_rows])

    def links_of(table, bounds):
        ids = np.asarray(table.column("id"))
        fps = np.asarray(table.column("fp")).view(np.uint64)
        own, i, j = (np.asarray(table.column(c)) for c in ("own", "i", "j"))
        a, b = [], []
        for start, end in zip(bounds, bounds[1:]):
            if end - start < 2:
                continue
            part, name = fps[start:end], ids[start:end]
            if end - start == 2 and i[start] == j[start]:
                links = [(0, 1)] if int(part[0] ^ part[1]).bit_count() <= max_bits else []
                left = right = name
            elif i[start] == j[start]:
                links, left, right = forest(part, part, max_bits), name, name
            else:
                first = own[start:end] == i[start]
                left, right = name[first], name[~first]
                links = forest(part[first], part[~first], max_bits)
            a += [left[x] for x, _ in links]
            b += [right[y] for _, y in links]
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        apart = a != b
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)[apart]), pa.array(np.maximum(a, b)[apart])],
            names=["a", "b"])

    return (dealt.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest id reachable over close fingerprints.

    One row per input row. Rows with equal fingerprints are always linked, those
    of null and empty texts (fingerprint 0) too. A row whose id is null gets the
    component of its fingerprint; ids that occur twice are one document.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
                                      F.col(f"`{text}`").alias("text")),
                          "text", shingle).drop("text").checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id")).filter("id is not null")
    links = close_links(distinct, max_bits).checkpoint()
    component = (distinct.join(components(links).hint("merge"), "id", "left")
                 .select("fp", F.coalesce("label", "id").alias("component_id")))
    return look_up(prints, "fp", component, "doc_id").select("doc_id", "fp", "component_id")
