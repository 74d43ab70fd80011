"""Text quality with a factorisation machine.

Features are hashed words, statistics of a text's structure and its length. Besides
a weight, each feature has a short vector, and the product of two vectors weighs the
features' interaction. The sum over all pairs is half the square of the sum less the
sum of the squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import NON_SPACE, add_columns, byte_view, split_words
from feedloom.llm.samples import bounded_sample

WORD_BUCKETS = 1 << 14
#: Byte classes that are counted for the structure statistics.
CLASSES = [b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:?'\"()-", b"!",
           b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r", b"abcdefghijklmnopqrstuvwxyz"]
STATISTICS = len(CLASSES) + 5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every text: word buckets with values, end to end, and their starts; statistics.

    Word values are square roots of word shares. Statistics are shares of byte
    classes and of distinct words, mean word length, and logarithms of the numbers
    of words and bytes and of words a line.
    """
    words = split_words(texts, NON_SPACE)
    n = len(texts)
    hashed = np.array([hash_word(w) for w in words.values.to_pylist()], np.int64)
    per_text = np.diff(words.start)
    owner = np.repeat(np.arange(n), per_text)
    bucket = hashed[words.codes] if len(words.codes) else np.zeros(0, np.int64)
    key, count = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    owner, bucket = key // WORD_BUCKETS, key % WORD_BUCKETS
    value = np.sqrt(count / per_text[owner])
    start = np.searchsorted(owner, np.arange(n + 1))

    data, at = byte_view(texts)
    size = np.diff(at)
    kind = np.full(256, len(CLASSES), np.uint8)
    for k, members in enumerate(CLASSES):
        kind[list(members)] = k
    stats = np.zeros((n, STATISTICS))
    for i in range(n):
        counts = np.bincount(kind[data[at[i]:at[i + 1]]], minlength=len(CLASSES) + 1)
        stats[i, :len(CLASSES)] = counts[:-1] / max(size[i], 1)
        stats[i, -1] = np.log1p(per_text[i] / (1 + counts[0]))
    stats[:, -5] = np.diff(start) / np.maximum(per_text, 1)
    stats[:, -4] = size / np.maximum(per_text, 1) / 10
    stats[:, -3] = np.log1p(per_text)
    stats[:, -2] = np.log1p(size)
    return bucket, value, start, stats


def hash_word(word: bytes) -> int:
    """Bucket of a word."""
    number = int.from_bytes(word[:8], "little") * 0x9E3779B97F4A7C15 + len(word)
    if len(word) > 8:
        number ^= int.from_bytes(word[-8:], "little") * 0xC2B2AE3D27D4EB4F
    return (number * 0xD6E8FEB86659FD93 >> 40) % WORD_BUCKETS


def raw_scores(model: dict, bucket, value, start, stats) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and the sum of weighted vectors of each text."""
    weight, vector = model["weight"], model["vector"]
    dense = (stats - model["mean"]) / model["spread"]
    owner = np.repeat(np.arange(len(start) - 1), np.diff(start))
    add = lambda x: np.bincount(owner, x, len(start) - 1)
    linear = model["bias"] + add(weight[bucket] * value) + dense @ weight[WORD_BUCKETS:]
    total = dense @ vector[WORD_BUCKETS:]
    square = dense ** 2 @ vector[WORD_BUCKETS:] ** 2
    for k in range(vector.shape[1]):
        part = vector[bucket, k] * value
        total[:, k] += add(part)
        square[:, k] += add(part ** 2)
    return linear + 0.5 * (total ** 2 - square).sum(axis=1), total


def train(samples: DataFrame, text: str = "text", label: str = "quality",
          per_label: int = 4_000, rank: int = 4, epochs: int = 12, batch: int = 128,
          rate: float = 0.02, seed: int = 5) -> dict:
    """Fit the machine on labels 0 and 1; other labels and null texts teach nothing.

    At most about ``per_label`` texts of each label are used. Their features, not
    their texts, come to the driver, which runs the gradient steps (Adam). Both
    labels weigh the same. Without rows of both labels every score is 0.5.
    """
    rows = samples.select(F.col(f"`{text}`").alias("text"),
                          F.col(f"`{label}`").cast("int").alias("label")).dropna()
    chosen = bounded_sample(rows.filter("label in (0, 1)"), "label", "text", per_label)

    def compute(texts: pa.Array) -> list:
        bucket, value, start, stats = features(texts)
        cut = pa.array(start, pa.int32())
        return [pa.ListArray.from_arrays(cut, pa.array(bucket, pa.int32())),
                pa.ListArray.from_arrays(cut, pa.array(value, pa.float32())),
                pa.array(list(stats), pa.list_(pa.float64()))]

    table = (add_columns(chosen, "bucket array<int>, value array<float>, stats array<double>",
                         compute).drop("text").orderBy("label", F.xxhash64("bucket", "stats"))
             .toArrow())
    target = np.asarray(table.column("label")).astype(float)
    model = {"bias": 0.0, "weight": np.zeros(WORD_BUCKETS + STATISTICS),
             "vector": np.zeros((WORD_BUCKETS + STATISTICS, rank)),
             "mean": np.zeros(STATISTICS), "spread": np.ones(STATISTICS)}
    if len(set(target)) < 2:
        return model
    lists = [table.column(c).combine_chunks() for c in ("bucket", "value")]
    start = np.concatenate([[0], np.cumsum(np.asarray(lists[0].value_lengths()))])
    bucket, value = (np.asarray(x.flatten()) for x in lists)
    stats = np.stack(table.column("stats").to_pylist())
    model["mean"], model["spread"] = stats.mean(axis=0), stats.std(axis=0) + 1e-6
    random = np.random.default_rng(seed)
    model["vector"] = random.normal(0, 0.02, model["vector"].shape)
    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
    moments = {k: [np.zeros_like(model[k]), np.zeros_like(model[k])] for k in ("weight", "vector")}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(target))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            size = start[rows + 1] - start[rows]
            local = np.concatenate([[0], np.cumsum(size)])
            pick = np.repeat(start[rows] - local[:-1], size) + np.arange(local[-1])
            b, v = bucket[pick], value[pick]
            raw, total = raw_scores(model, b, v, local, stats[rows])
            error = balance[rows] * (1 / (1 + np.exp(-raw.clip(-30, 30))) - target[rows])
            error /= len(rows)
            dense = (stats[rows] - model["mean"]) / model["spread"]
            owner = np.repeat(np.arange(len(rows)), size)
            slope = error[owner] * v
            made = {"weight": np.concatenate([np.bincount(b, slope, WORD_BUCKETS),
                                              error @ dense])}
            curve = np.bincount(b, slope * v, WORD_BUCKETS)
            curve = np.concatenate([curve, error @ dense ** 2])[:, None]
            sums = np.stack([np.concatenate([
                np.bincount(b, slope * total[owner, k], WORD_BUCKETS),
                (error * total[:, k]) @ dense]) for k in range(rank)], axis=1)
            made["vector"] = sums - model["vector"] * curve
            step += 1
            model["bias"] -= rate * error.sum()
            for name, gradient in made.items():
                gradient = gradient + 1e-5 * model[name]
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                model[name] -= (rate * (first / (1 - 0.9 ** step))
                                / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
    return model


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row.

    A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        raw, _ = raw_scores(shared.value, *features(texts))
        return [pa.array(1 / (1 + np.exp(-raw.clip(-30, 30))))]

    return add_columns(docs, "quality_score double", compute, text)
