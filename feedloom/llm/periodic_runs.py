"""Periodic runs of words: stretches in which the same few words repeat over and over.

A run is a stretch of words with smallest period q, at least ``MIN_PERIODS`` periods and
``MIN_WORDS`` words long, that can't be extended to either side. Periods below ``SHORTEST``
are found by comparing the words with themselves at each such distance. Longer ones are
found by minimizers, one scale for each power of two:

At scale w, for periods from w to 2w - 1, sequences of 2w words are hashed and the least hash
of each w neighbouring positions is chosen. Inside a run everything repeats after q words, so
if a position is chosen, so is the one q words on, with an equal hash. Sequences are longer
than the period, so no equal one lies in between: chosen neighbours with equal hashes give
the period. Each such pair is extended, word by word, to the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import NON_SPACE, add_columns, split_words

MIN_WORDS, MIN_PERIODS = 6, 4
#: Shorter periods are scanned directly; a power of two.
SHORTEST = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of splitmix64)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash (the first of equals) of some window, in order."""
    bits = np.uint64(len(hashes).bit_length())
    place = np.arange(len(hashes), dtype=np.uint64)
    keys = np.full(-(-len(hashes) // window) * window, ~np.uint64(0))
    keys[:len(hashes)] = (hashes >> bits << bits) | place
    # A window covers the end of one block and the start of the next.
    blocks = keys.reshape(-1, window)
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - window + 1
    least = np.minimum(ends[:count], starts[window - 1:window - 1 + count])
    chosen = np.zeros(len(hashes), bool)
    chosen[(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many items at the start of ``a`` and ``b`` are equal."""
    done, step, end = 0, 32, min(len(a), len(b))
    while done < end:
        differ = np.flatnonzero(a[done:done + step][:end - done] != b[done:done + step][:end - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return end


def repeats_at(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of all stretches that repeat at one distance and are long enough."""
    equal = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    start, length = edges[0::2], edges[1::2] - edges[0::2] + period
    long = length >= max(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1)


def seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position and period of groups of equal minimizers that touch."""
    at = minimizers(hashes, scale)
    at = at[np.argsort(hashes[at], kind="stable")]
    apart = np.diff(at)
    pair = np.flatnonzero((hashes[at[1:]] == hashes[at[:-1]]) & (apart >= scale)
                          & (apart < 2 * scale))
    start, period = at[pair], apart[pair]
    order = np.lexsort([start, period])
    start, period = start[order], period[order]
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (np.diff(period) != 0) | (np.diff(start) > 2 * scale)
    first = np.flatnonzero(new)
    return start[first[:-1]], start[first[1:] - 1], period[first[:-1]]


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in an array of word codes as rows (start, length, period), by start and period.

    ``longest`` bounds the length of a run.
    """
    found = [repeats_at(words, period) for period in range(1, SHORTEST) if period < len(words)]
    size, hashes = 1, mix(words.astype(np.uint64) + np.uint64(1))
    while 2 * size * (MIN_PERIODS // 2) <= longest:
        # ``hashes`` holds sequences of ``size`` words; from here on of twice as many.
        hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
        scale = size // 2
        if scale < SHORTEST or len(hashes) < scale:
            continue
        rows = []
        for first, last, period in zip(*(x.tolist() for x in seeds(hashes, scale))):
            left = equal_ahead(words[:first][::-1], words[:first + period][::-1])
            right = equal_ahead(words[last:], words[last + period:])
            length = last + right + period - (first - left)
            if length >= MIN_PERIODS * period:
                rows.append((first - left, length, period))
        found.append(np.array(rows, np.int64).reshape(-1, 3))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A stretch also repeats at multiples of its smallest period; the smallest one counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    same = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([[True], ~same])[:len(runs)]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (by start, then period) and ``collapsed`` to every row.

    Words are runs of non-space, numbered from 0. ``collapsed`` is the text with one space
    between words and only the first period of each run. A null or blank text has no runs
    and collapses to ''. Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    def compute(texts: pa.Array) -> list:
        words = split_words(texts, NON_SPACE, lower=False)
        size = np.diff(words.start)
        # A code of its own between texts keeps runs apart.
        text_of = np.repeat(np.arange(len(size)), size)
        apart = np.zeros(len(words.codes) + len(size), np.int64)
        place = np.arange(len(words.codes)) + text_of
        apart[:] = len(words.values) + np.arange(len(apart))
        apart[place] = words.codes
        first = words.start[:-1] + np.arange(len(size))
        runs = runs_of(apart, int(size.max(initial=0)))
        owner = np.searchsorted(first, runs[:, 0], "right") - 1

        change = np.zeros(len(apart) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change)[place] == 0
        pieces = words.values.take(pa.array(words.codes[kept]))
        ends = np.concatenate([[0], np.cumsum(kept)])[words.start].astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces), b" ")

        bounds = np.searchsorted(owner, np.arange(len(size) + 1)).astype(np.int32)
        fields = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
        rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields],
                                          ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(bounds), rows), joined.cast(pa.string())]

    return add_columns(docs, f"runs {RUNS}, collapsed string", compute, text)


def strongest(runs: Column) -> Column:
    """The run with most periods, counting parts of one; of equals the first; null for none."""
    none = F.lit(None).cast(RUNS.removeprefix("array<")[:-1])
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | more(run, best), run).otherwise(best))
