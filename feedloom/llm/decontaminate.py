"""Passages of benchmark items inside documents.

A window is a run of consecutive item words; an item shorter than a window is one
window. Documents and windows are joined on a prefix of the window's words in order
of rarity in the documents. A window must occur whole, so its rarest word is a
sufficient prefix. Each place of that word in a document gives the only place where
the window can begin; those that would cross the document's ends are dropped, and
the words of the rest are compared one by one. Matches are therefore exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import ALPHANUMERIC, add_columns, blocks, word_runs

#: Item words that one pass over the documents looks for; more take more passes.
BLOCK_WORDS = 2_000_000
#: Places where a window may begin that are checked at once.
CANDIDATES = 500_000


def windows(items: pa.Table, size: int) -> dict:
    """Distinct windows of ``(item, text)`` rows as a matrix of word numbers.

    Short windows are filled up with -1. ``owner`` lists the items of each window.
    """
    runs, start = word_runs(items.column("text").combine_chunks(), ALPHANUMERIC)
    coded = runs.take(pa.array(np.arange(0, len(runs), 2))).dictionary_encode()
    codes = np.asarray(coded.indices)
    rows, owner = [np.zeros((0, size), codes.dtype)], [np.zeros(0, np.int64)]
    for item, (a, b) in enumerate(zip(start, start[1:])):
        if b - a >= size:
            made = np.lib.stride_tricks.sliding_window_view(codes[a:b], size)
        elif b > a:
            made = np.full((1, size), -1, codes.dtype)
            made[0, :b - a] = codes[a:b]
        else:
            continue
        rows.append(made)
        owner.append(np.full(len(made), item))
    matrix, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owner)]), axis=1)
    return {"vocabulary": coded.dictionary, "words": matrix,
            "length": (matrix >= 0).sum(axis=1),
            "owner_start": np.searchsorted(pairs[0], np.arange(len(matrix) + 1)),
            "owner": pairs[1], "items": items.column("item").to_pylist()}


def word_frequency(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total = np.zeros(len(shared.value), np.int64)
        for block in blocks(batches, "text"):
            runs, _ = word_runs(block.column(0), ALPHANUMERIC)
            found = np.asarray(pc.fill_null(pc.index_in(runs, shared.value), -1))[0::2]
            total += np.bincount(found[found >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         names=["word", "n"])

    counted = (docs.select("text").mapInArrow(count, "word bigint, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[counted["word"]] = counted["n"]
    return frequency


def join_prefix(index: dict, frequency: np.ndarray) -> dict:
    """Add, for every word, the windows whose rarest word it is and its place in them."""
    words = index["words"]
    rarity = np.where(words >= 0, frequency[words], np.iinfo(np.int64).max)
    place = rarity.argmin(axis=1)
    rarest = words[np.arange(len(words)), place]
    order = np.argsort(rarest, kind="stable")
    return index | {
        "window": order, "place": place[order],
        "window_start": np.searchsorted(rarest[order], np.arange(len(frequency) + 1))}


def expand(start: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists kept end to end: the entries of the lists ``which``, and whose they are."""
    size = start[which + 1] - start[which]
    source = np.repeat(np.arange(len(which)), size)
    before = np.cumsum(size) - size
    return source, np.arange(len(source)) - before[source] + start[which][source]


def verified(at: np.ndarray, word: np.ndarray, start: np.ndarray, index: dict) -> tuple:
    """Begin, window, text and length of the windows whose rarest word is at one of the places."""
    source, entry = expand(index["window_start"], word[at])
    window = index["window"][entry]
    begin = at[source] - index["place"][entry]
    text = np.searchsorted(start, at[source], side="right") - 1
    length = index["length"][window]
    fits = (begin >= start[text]) & (begin + length <= start[text + 1])
    begin, window, text, length = (x[fits] for x in (begin, window, text, length))
    for k in range(index["words"].shape[1]):
        wanted = index["words"][window, k]
        same = (wanted < 0) | (word[np.minimum(begin + k, len(word) - 1)] == wanted)
        begin, window, text, length = (x[same] for x in (begin, window, text, length))
    return begin, window, text, length


def find(texts: pa.Array, index: dict) -> list:
    """Word count, places of hit words and items found, for every text."""
    runs, start = word_runs(texts, ALPHANUMERIC)
    word = np.asarray(pc.fill_null(pc.index_in(runs, index["vocabulary"]), -1))[0::2]
    has = np.append(np.diff(index["window_start"]) > 0, False)   # -1: not an item word
    at = np.flatnonzero(has[word])
    cover = np.zeros(len(word) + 1, np.int64)
    found = [np.zeros((2, 0), np.int64)]
    # A few words in ever new order make very many candidates; they are checked piece by piece.
    piece = np.cumsum(np.diff(index["window_start"])[word[at]]) // CANDIDATES
    for places in np.split(at, np.flatnonzero(np.diff(piece)) + 1):
        begin, window, text, length = verified(places, word, start, index)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + length, -1)
        pairs = np.unique(np.stack([text, window]), axis=1)
        source, entry = expand(index["owner_start"], pairs[1])
        found.append(np.unique(np.stack([pairs[0][source], index["owner"][entry]]), axis=1))
    hit = np.flatnonzero(np.cumsum(cover) > 0)
    hit_start = np.searchsorted(hit, start)
    hit_in = hit - np.repeat(start[:-1], np.diff(hit_start))
    found = np.unique(np.concatenate(found, axis=1), axis=1)
    item_start = np.searchsorted(found[0], np.arange(len(texts) + 1))
    names = pa.array([index["items"][k] for k in found[1]], pa.string())
    return [pa.array(np.diff(start)),
            pa.ListArray.from_arrays(pa.array(hit_start, pa.int32()),
                                     pa.array(hit_in, pa.int32())),
            pa.ListArray.from_arrays(pa.array(item_start, pa.int32()), names)]


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = 13,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside item windows) and ``item_ids`` to every row.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
    in lower case. ``item_ids`` holds the ids of items with a window in the text as
    sorted distinct strings. Null and wordless texts and items have no windows;
    items with a null id count as hits but are not listed. Items are looked for in
    blocks of about ``block_words`` words, one pass each, so a task never holds a
    larger benchmark than that.
    """
    items = items.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                         F.col(f"`{item_text}`").alias("text"))
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(letters / (6 * block_words)))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    source = docs.select(F.col(f"`{text}`").alias("text"))
    hits, found = [], []
    for k in range(passes):
        index = windows(items.filter(part == k).toArrow(), window)
        index = join_prefix(index, word_frequency(source, index["vocabulary"]))
        shared = docs.sparkSession.sparkContext.broadcast(index)
        names = f"_hit_{k}_", f"_found_{k}_"
        docs = add_columns(docs, f"n_words bigint, {names[0]} array<int>, "
                                 f"{names[1]} array<string>",
                           lambda texts, shared=shared: find(texts, shared.value), text)
        hits.append(names[0])
        found.append(names[1])
    listed = F.array_sort(F.array_distinct(F.array_compact(F.concat(*found))))
    return (docs.withColumns({
        "n_hit": F.size(F.array_distinct(F.concat(*hits))).cast("bigint"), "item_ids": listed})
        .drop(*hits, *found))


def contaminated(n_hit, n_words, one_in: int = 20):
    """Whether at least one word in ``one_in`` is hit (columns)."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)
