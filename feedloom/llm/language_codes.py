"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a naive Bayes classifier over
hashed character n-grams tells the languages with a one from those with a zero. A
text gets the language whose codeword has the least loss, where a bit weighs as
much as its classifier is sure. If two codewords come close, the text is flagged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import add_columns, blocks
from feedloom.llm.samples import bounded_sample

BUCKETS = 1 << 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Bytes hashed at a time, so a very long text needs no more memory than a short one.
_SPAN = 1 << 18


def gram_buckets(text: str) -> list[np.ndarray]:
    """Hashed 2- and 3-grams of the lower-case UTF-8 bytes of a text, span by span."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    out = []
    for start in range(0, len(data) - 2, _SPAN):
        b = data[start:start + _SPAN + 2]
        pair = b[:-2] * np.uint32(257) + b[1:-1]
        triple = (pair * np.uint32(65599) + b[2:] + np.uint32(1)) * np.uint32(2654435761)
        out += [pair * np.uint32(2654435761) >> np.uint32(16), triple >> np.uint32(16)]
    return out


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of bits for each language, far from each other; no bit is the same for all.

    Up to five languages get every way to split them in two. More get random splits:
    the best of many draws by least distance between rows.
    """
    if languages < 2:
        return np.zeros((languages, 0), np.int8)
    if languages <= 5:
        splits = [[1] + [(k >> i) & 1 for i in range(languages - 1)]
                  for k in range(2 ** (languages - 1) - 1)]
        return np.array(splits, np.int8).T
    random = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, least = None, -1
    while best is None or random.random() < 0.995:
        drawn = random.integers(0, 2, (languages, bits), dtype=np.int8)
        if (drawn.min(axis=0) == drawn.max(axis=0)).any():
            continue
        signs = 2.0 * drawn - 1
        apart = int((bits - (signs @ signs.T)[np.triu_indices(languages, 1)].max()) / 2)
        if apart > least:
            best, least = drawn, apart
    return best


def train(samples: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = 10_000) -> dict:
    """The model: languages, their codewords and n-gram weights for each bit.

    Rows with a null text or language teach nothing. At most about ``per_language``
    texts of each language are counted. N-grams are counted in tasks and only one
    number for each language and bucket comes to the driver.
    """
    rows = samples.select(F.col(f"`{text}`").alias("text"),
                          F.col(f"`{lang}`").cast("string").alias("lang")).dropna()
    chosen = bounded_sample(rows, "lang", "text", per_language)

    def count(batches):
        total = {}
        for block in blocks(batches, "text"):
            for t, name in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                mine = total.setdefault(name, np.zeros(BUCKETS, np.int64))
                for grams in gram_buckets(t):
                    mine += np.bincount(grams, minlength=BUCKETS)
        for name, mine in total.items():
            seen = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(mine[seen])],
                names=["lang", "bucket", "n"])

    counted = (chosen.mapInArrow(count, "lang string, bucket bigint, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    share = np.zeros((len(languages), BUCKETS))
    for k, name in enumerate(languages):
        mine = counted[counted["lang"] == name]
        share[k, mine["bucket"]] = mine["n"]
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
    codes = codewords(len(languages))
    floor = 1e-7
    weights = np.stack(
        [np.log((share[bit == 1].mean(axis=0) + floor) / (share[bit == 0].mean(axis=0) + floor))
         for bit in codes.T], axis=1) if codes.size else np.zeros((BUCKETS, 0))
    return {"languages": languages, "codes": codes, "weights": weights.astype(np.float32)}


def decide(text: str | None, model: dict, margin: float) -> tuple[str, float, bool]:
    """(language, score, ambiguous) of one text."""
    if not text or not model["languages"] or not _LETTER.search(text):
        return UNKNOWN, 0.0, False
    if len(model["languages"]) == 1:
        return model["languages"][0], 1.0, False
    grams = gram_buckets(text)
    total = sum(model["weights"][g].sum(axis=0, dtype=np.float64) for g in grams)
    sure = total / np.sqrt(sum(map(len, grams)))
    signed = np.where(model["codes"] == 1, sure, -sure)
    loss = (np.abs(sure) * np.logaddexp(0, -signed)).sum(axis=1) / np.abs(sure).sum().clip(1e-9)
    chance = np.exp(loss.min() - loss)
    chance /= chance.sum()
    best, second = np.argsort(-chance, kind="stable")[:2]
    return (model["languages"][best], float(chance[best]),
            bool(chance[best] - chance[second] < margin))


def identify(docs: DataFrame, model: dict, text: str = "text", margin: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` to every row.

    A text that is null or has no letter gets ``und`` and score 0. Equal losses go
    to the language that comes first in the alphabet. ``lang_ambiguous`` is true if
    the best two languages are less than ``margin`` apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        made = [decide(t, shared.value, margin) for t in texts.to_pylist()]
        return [pa.array([m[k] for m in made], kind) for k, kind in
                enumerate((pa.string(), pa.float64(), pa.bool_()))]

    return add_columns(docs, "lang_pred string, lang_score double, lang_ambiguous boolean",
                       compute, text)
