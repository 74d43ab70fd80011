"""Text scores of an interpolated modified Kneser-Ney bigram model.

Words and word pairs are counted in tasks, shuffled as sorted pieces and merged into
sorted arrays of hashes and counts in a shared folder. Scoring tasks map these files
into memory, so a worker holds only the parts that it looks up.

Tokens are runs of anything but ASCII white space, with A-Z in lower case, and an end
after each text. A null text is empty and has only the end.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import NON_SPACE, add_columns, blocks, split_words
from feedloom.llm.files import mapped_array, store_array

#: Tokens that a task gathers before it passes their counts on.
GATHERED = 3_000_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PIECES = "shard int, keys binary, counts binary"


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The shard, one of 2 ** bits, that holds a key."""
    if bits == 0:
        return np.zeros(len(keys), np.int32)
    return ((keys * _SPREAD) >> np.uint64(64 - bits)).astype(np.int32)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts (along the first axis)."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, axis=0)


def pieces(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Counts of sorted keys as one row for each shard."""
    order = np.argsort(shard, kind="stable")
    present, first = np.unique(shard[order], return_index=True)
    cuts = np.append(first, len(order))
    parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
         pa.array([counts[p].tobytes() for p in parts], pa.binary())],
        names=["shard", "keys", "counts"])


class Counts(NamedTuple):
    """Stored counts: the files of each shard, first position of each, and totals.

    ``classes`` is the number of keys counted once, twice, three and four times.
    """

    files: dict[int, str]
    first: np.ndarray
    keys: int
    total: int
    classes: list[int]


def store_counts(parts: DataFrame, folder: str, name: str, shards: int) -> Counts:
    """Merge pieces of counts into a sorted array for each shard, in a shared folder."""
    def merge(table: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x, t) for x in table.column(c).to_pylist()])
                        for c, t in (("keys", "u8"), ("counts", "u4")))
        keys, counts = add_up(keys, counts.astype(np.uint64))
        shard = table.column("shard")[0].as_py()
        path = store_array(folder, f"{name}-{shard}-keys", keys)
        other = store_array(folder, f"{name}-{shard}-counts", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [f"{path}\n{other}"],
                         "size": [len(keys)], "total": [int(counts.sum())],
                         "classes": [[int((counts == k).sum()) for k in (1, 2, 3, 4)]]})

    made = (parts.groupBy("shard").applyInArrow(
        merge, "shard int, path string, size bigint, total bigint, classes array<bigint>")
        .collect())
    size = np.zeros(shards + 1, np.int64)
    for row in made:
        size[row["shard"] + 1] = row["size"]
    return Counts({r["shard"]: r["path"] for r in made}, np.cumsum(size), int(size.sum()),
                  sum(r["total"] for r in made),
                  [sum(r["classes"][k] for r in made) for k in range(4)])


class Lookup:
    """Reads stored counts."""

    def __init__(self, stored: Counts, bits: int):
        self.stored, self.bits = stored, bits
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def arrays(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of a shard."""
        if shard not in self.open:
            keys, counts = self.stored.files[shard].split("\n")
            self.open[shard] = mapped_array(keys, "u8"), mapped_array(counts, "u8")
        return self.open[shard]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position among all stored keys and count of each key; -1 and 0 for an unknown one."""
        place, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        shard = shard_of(keys, self.bits)
        order = np.lexsort([keys, shard])
        present, first = np.unique(shard[order], return_index=True)
        cuts = np.append(first, len(order))
        for k, a, b in zip(present.tolist(), cuts, cuts[1:]):
            if k in self.stored.files:
                rows = order[a:b]
                stored, counts = self.arrays(k)
                at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
                known = stored[at] == keys[rows]
                place[rows[known]] = self.stored.first[k] + at[known]
                count[rows[known]] = counts[at[known]]
        return place, count


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of strings, the tokens of some texts as numbers of these, and each text's first.

    All tokens are among the strings. The end is the last and has the hash of no bytes.
    """
    words = split_words(texts, NON_SPACE)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.values.to_pylist()]
                      + [xxhash.xxh3_64_intdigest(b"")], np.uint64)
    tokens = np.insert(words.codes.astype(np.int64), words.start[1:], len(hashes) - 1)
    return hashes, tokens, words.start + np.arange(len(words.start))


def pair_keys(ids: np.ndarray, first: np.ndarray, begin: int) -> np.ndarray:
    """Each token's number with that of the token before it; ``begin`` stands before a text."""
    before = np.concatenate([[begin], ids[:-1]])
    before[first[:-1]] = begin
    return (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def gathered(batches, text: str, count, bits: int):
    """Pieces of the counts that ``count`` makes of each block, added up over many blocks."""
    held, tokens = [], 0
    for block in blocks(batches, text):
        keys, counts, n = count(block.column(text))
        held.append((keys, counts))
        tokens += n
        if tokens > GATHERED:
            yield flushed(held, bits)
            held, tokens = [], 0
    if held:
        yield flushed(held, bits)


def flushed(held: list, bits: int) -> pa.RecordBatch:
    """One row for each shard with the sum of the gathered counts."""
    keys, counts = add_up(*(np.concatenate(x) for x in zip(*held)))
    return pieces(keys, counts.astype("u4"), shard_of(keys, bits))


class Discounts(NamedTuple):
    """What is taken off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, classes: list[int]) -> Discounts:
        """Chen and Goodman's estimates; those of small samples stay between 0 and the count."""
        n1, n2, n3, n4 = (max(n, 1e-9) for n in classes)
        y = n1 / (n1 + 2 * n2)
        clip = lambda x, most: min(max(x, 0.1), most)
        return cls(clip(1 - 2 * y * n2 / n1, 0.9), clip(2 - 3 * y * n3 / n2, 1.8),
                   clip(3 - 4 * y * n4 / n3, 2.7))

    def take(self, counts: np.ndarray) -> np.ndarray:
        """The discount of each count."""
        return np.array([0, *self])[np.minimum(counts, 3)]


class Model(NamedTuple):
    """A trained model; all its large parts are files.

    ``contexts`` maps word numbers to four numbers: the word's distinct followers seen
    once, twice and more often, and its distinct predecessors.
    """

    bits: int
    words: Counts
    pairs: Counts
    texts: int
    contexts: dict[int, str]
    context_size: int
    pair_discounts: Discounts
    word_discounts: Discounts
    spare: float


def train(docs: DataFrame, folder: str, text: str = "text", shard_tokens: int = 4_000_000) -> Model:
    """Count all tokens and pairs of ``docs`` and store the model in a new shared folder.

    Each shard has about ``shard_tokens`` of the counted tokens at most, which bounds
    the memory of a merging task whatever words are frequent.
    """
    source = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = source.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bits = max(0, math.ceil(math.log2(max(1, (size[1] / 6 + size[0]) / shard_tokens))))
    shards = 1 << bits

    def words_of(texts):
        hashes, tokens, _ = token_hashes(texts)
        counts = np.bincount(tokens, minlength=len(hashes))
        return hashes[counts > 0], counts[counts > 0], len(tokens)

    def count_words(batches):
        yield from gathered(batches, "text", words_of, bits)

    words = store_counts(source.mapInArrow(count_words, _PIECES), folder, "words", shards)
    if words.keys >= 2 ** 32 - 2:
        raise ValueError("more distinct words than pairs of numbers can hold")
    begin = words.keys

    def count_pairs(batches):
        lookup = Lookup(words, bits)

        def pairs_of(texts):
            hashes, tokens, first = token_hashes(texts)
            keys = pair_keys(lookup.find(hashes)[0][tokens], first, begin)
            return keys, np.ones(len(keys), np.int64), len(keys)

        yield from gathered(batches, "text", pairs_of, bits)

    pairs = store_counts(source.mapInArrow(count_pairs, _PIECES), folder, "pairs", shards)
    span = -(-(begin + 1) // shards)
    spark = docs.sparkSession

    def count_contexts(batches):
        lookup = Lookup(pairs, bits)
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                keys, counts = lookup.arrays(shard)
                kind = np.minimum(counts, 3)[:, None] == np.array([1, 2, 3])
                before = add_up(keys >> np.uint64(32), np.pad(kind.astype("u4"), ((0, 0), (0, 1))))
                after = np.unique(keys & np.uint64(2 ** 32 - 1), return_counts=True)
                for word, found in (before, (after[0], np.pad(after[1][:, None].astype("u4"),
                                                              ((0, 0), (3, 0))))):
                    yield pieces(word, found.astype("u4"), (word // np.uint64(span)).astype("i4"))

    def merge_contexts(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        total = np.zeros((span, 4), "u4")
        for keys, counts in zip(table.column("keys").to_pylist(), table.column("counts").to_pylist()):
            at = np.frombuffer(keys, "u8").astype(np.int64) - shard * span
            total[at] += np.frombuffer(counts, "u4").reshape(-1, 4)
        return pa.table({"shard": pa.array([shard], pa.int32()),
                         "path": [store_array(folder, f"contexts-{shard}", total)],
                         "classes": [[int((total[:, 3] == k).sum()) for k in (1, 2, 3, 4)]]})

    made = (spark.createDataFrame([(k,) for k in pairs.files], "shard int")
            .repartition(max(1, len(pairs.files))).mapInArrow(count_contexts, _PIECES)
            .groupBy("shard").applyInArrow(merge_contexts,
                                           "shard int, path string, classes array<bigint>")
            .collect())
    classes = [sum(r["classes"][k] for r in made) for k in range(4)]
    taken = Discounts.of(classes)
    seen = [classes[0], classes[1], words.keys - classes[0] - classes[1]]
    spare = sum(d * n for d, n in zip(taken, seen)) / max(pairs.keys, 1)
    return Model(bits, words, pairs, size[0], {r["shard"]: r["path"] for r in made}, span,
                 Discounts.of(pairs.classes), taken, spare)


class Scorer:
    """Scores texts with a stored model."""

    def __init__(self, model: Model):
        self.m = model
        self.words, self.pairs = Lookup(model.words, model.bits), Lookup(model.pairs, model.bits)
        self.open: dict[int, np.ndarray] = {}

    def contexts(self, words: np.ndarray) -> np.ndarray:
        """The four numbers of each word; zeros for an unknown one (-1)."""
        out = np.zeros((len(words), 4), np.int64)
        shard = np.where(words < 0, -1, words // self.m.context_size)
        for k in np.unique(shard[shard >= 0]).tolist():
            if k not in self.open:
                self.open[k] = mapped_array(self.m.contexts[k], "u4").reshape(-1, 4)
            rows = np.flatnonzero(shard == k)
            out[rows] = self.open[k][words[rows] - k * self.m.context_size]
        return out

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens, known tokens, and both scores of each text."""
        m = self.m
        hashes, tokens, first = token_hashes(texts)
        word, count = self.words.find(hashes)
        base = np.log10((count + 1) / (m.words.total + m.words.keys + 1))
        about = self.contexts(word)
        # How likely a word is after an unknown one: by its distinct predecessors.
        alone = (np.maximum(about[:, 3] - m.word_discounts.take(about[:, 3]), 0)
                 / max(m.pairs.keys, 1) + m.spare / (m.words.keys + 1))
        if not m.words.keys:
            alone[:] = 1.0
        begin = m.words.keys
        ids = np.where(word < 0, begin + 1, word)
        keys, where = np.unique(pair_keys(ids[tokens], first, begin), return_inverse=True)
        seen = self.pairs.find(keys)[1]
        # Each word is followed once for each time it occurs; each text begins once.
        follows = np.append(count, m.texts)[self.before(tokens, first, len(hashes))]
        follower = np.vstack([about, self.contexts(np.array([begin if m.texts else -1]))])
        left = follower[:, :3] @ np.array(m.pair_discounts)
        left = left[self.before(tokens, first, len(hashes))]
        seen = seen[where.ravel()]
        chance = np.where(follows > 0, (np.maximum(seen - m.pair_discounts.take(seen), 0)
                                        + left * alone[tokens]) / np.maximum(follows, 1),
                          alone[tokens])
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        add = lambda x: np.bincount(owner, x, len(texts))
        return [np.diff(first), add((count > 0)[tokens]).astype(np.int64), add(base[tokens]),
                add(np.log10(chance))]

    @staticmethod
    def before(tokens: np.ndarray, first: np.ndarray, begin: int) -> np.ndarray:
        """The token before each token; ``begin`` before a text."""
        out = np.concatenate([[begin], tokens[:-1]])
        out[first[:-1]] = begin
        return out


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``unigram_score``, ``lm_score`` and ``perplexity``.

    Scores are log10 probabilities of whole texts. The unigram score adds one to every
    count. Tokens the model has not seen are unknown words to both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(texts: pa.Array) -> list:
        if not scorer:
            scorer.append(Scorer(Model(*shared.value)))
        n, known, base, score = scorer[0].score(texts)
        return [pa.array(x) for x in (n, known, base, score, 10 ** (-score / n))]

    scorer: list[Scorer] = []
    return add_columns(docs, "n_tokens bigint, n_known bigint, unigram_score double, "
                             "lm_score double, perplexity double", compute, text)
