"""Fingerprints, near-duplicates, decontamination and the language model against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import decontaminate, jobs, kneser_ney, near_dup, simhash
from feedloom.session import fresh_dir

# Texts made up for the tests: nulls, empty and wordless texts, copies and near copies.
_random = random.Random(4)
_VOCABULARY = [f"w{k}" for k in range(40)] + ["The", "ÉTÉ", "été", "a"]
LONG = " ".join(_random.choices(_VOCABULARY, k=4000))
TEXTS = [None, "", " \n ", "one", "One  two", "one two", LONG, LONG + " end", LONG, "..."] + [
    " ".join(_random.choices(_VOCABULARY, k=_random.randint(1, 60))) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string, n_words int").repartition(3)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, max_bits):
    """Smallest id reachable from each id over close fingerprints."""
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicate_groups(docs):
    prints = {k: plain_simhash(t) for k, t in enumerate(TEXTS)}
    want = reachable(prints, 3)
    rows = near_dup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in rows} == {
        k: (prints[k], want[k]) for k in prints}
    assert near_dup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    other = " ".join(reversed(LONG.split()))
    rows = [(1, LONG), (1, other), (1, LONG), (2, LONG), (3, other), (None, "one two"),
            (None, "three four five"), (None, "one two"), (None, LONG), (4, "five six"), (5, "five six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(1, LONG), (1, other), (None, "one two"), (None, "three four five"), (4, "five six")])


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5, 8])
def test_close_values_meet_at_an_anchor(max_bits):
    for _ in range(40):
        a = b = _random.getrandbits(64)
        for bit in _random.sample(range(64), max_bits):
            b ^= 1 << bit
        keys = [set(near_dup.anchors(np.array([x], np.uint64), max_bits)[1].tolist())
                for x in (a, b)]
        assert keys[0] & keys[1]


@pytest.mark.parametrize("tile", [8, 2048])
def test_hot_anchor_in_tiles(spark, tile):
    # One group of close fingerprints, chained by single bits, and some far ones.
    values = {0: 0}
    for k in range(1, 60):
        values[k] = values[_random.randrange(k)] ^ (1 << _random.randrange(12))
    values |= {k: _random.getrandbits(63) for k in range(60, 80)}
    distinct = {v: k for k, v in reversed(values.items())}
    prints = spark.createDataFrame([(k, v) for v, k in distinct.items()], "id long, fp long")
    links = near_dup.close_links(prints, 3, tile).collect()
    by_id = {k: v for v, k in distinct.items()}
    assert all((by_id[r.a] ^ by_id[r.b]).bit_count() <= 3 for r in links)
    label = {k: k for k in by_id}
    for _ in by_id:
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
    assert label == reachable(by_id, 3)


def test_simhash_search_finds_all(spark):
    base = [_random.getrandbits(63) for _ in range(60)]
    values = base + [b ^ sum(1 << k for k in _random.sample(range(63), _random.randint(0, 4)))
                     for b in base]
    prints = spark.createDataFrame([(v,) for v in values + values[:5]] + [(None,)], "fp long")
    found = simhash.search(prints, prints.limit(40), 3).collect()
    queries = {r.fp for r in prints.limit(40).collect()}
    want = {(q, v, (q ^ v).bit_count()) for q in queries for v in values
            if (q ^ v).bit_count() <= 3}
    assert {(r.query_fp, r.fp, r.bits) for r in found} == want


def test_close_fingerprints_are_counted(spark, sf001):
    rows = jobs.fingerprint_edits(spark, sf001).collect()
    prints = np.array([int(p, 16) for p in {r.fingerprint for r in rows}], np.uint64)
    for r in rows:
        own = np.uint64(int(r.fingerprint, 16))
        assert r.n_close == (None if r.doc_id % 100 else
                             (np.bitwise_count(prints ^ own) <= 3).sum())


def test_simhash_votes_and_next_text(spark, docs):
    pairs = simhash.with_next(docs, "doc_id", "text")
    rows = {r.key: r for r in pairs.collect()}
    assert len(rows) == len(TEXTS)
    for k in rows:
        assert rows[k].next_key == (k + 1) % len(TEXTS)
        assert rows[k].next_text == TEXTS[(k + 1) % len(TEXTS)]
    prints = {r.doc_id: r.fp for r in simhash.fingerprints(docs.drop("fp"), ["doc_id"]).collect()}
    assert prints[6] == prints[8] and prints[0] == prints[1] == 0
    assert (prints[6] ^ prints[7]).bit_count() < 10
    spliced = spark.createDataFrame([("abcde", "XY"), ("ab", "")], "a string, b string")
    assert [r[0] for r in spliced.select(simhash.splice(F.col("a"), F.col("b"))).collect()] == [
        "abcXY", "a"]


def plain_hits(texts, items, size=13):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: [w.decode() for w in map(str.encode, word.findall(
        (t or "").encode().lower().decode()))]
    windows = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                owners = windows.get(tuple(words[k:k + length]))
                if owners:
                    hit |= set(range(k, k + length))
                    found |= owners
        out.append((len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.mark.parametrize("block_words", [decontaminate.BLOCK_WORDS, 20])
def test_benchmark_hits(spark, docs, block_words):
    words = LONG.split()
    items = [(1, " ".join(words[100:130])), (2, "one, TWO!"), (3, None), (4, ""), (5, "w1"),
             (None, "w2"), (10, " ".join(words[100:113])), (11, "not there at all")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.benchmark_hits(docs, frame, block_words=block_words).collect()
    want = plain_hits(TEXTS, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == dict(enumerate(want))
    assert all(r.fp == "x" for r in rows)
    none = decontaminate.benchmark_hits(docs, frame.limit(0), block_words=block_words)
    assert {r.n_hit for r in none.collect()} == {0}


@pytest.mark.parametrize("shard_tokens", [4_000_000, 100])
def test_language_model_matches_its_formula(spark, docs, shard_tokens):
    held = 5
    model = kneser_ney.train(docs.filter(F.col("doc_id") % 7 != held), fresh_dir(spark, "lm"),
                             shard_tokens=shard_tokens)
    split = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]
    tokens, pairs = Counter(), Counter()
    for k, text in enumerate(TEXTS):
        if k % 7 != held:
            tokens.update(split(text))
            pairs.update(zip(["<s>", *split(text)], split(text)))
    take = lambda d, n: (0, *d)[min(n, 3)]
    before = Counter(w for _, w in pairs)
    follows, spare = Counter(), Counter()
    for (v, _), n in pairs.items():
        follows[v] += n
        spare[v] += take(model.pair_discounts, n)
    rest = sum(take(model.word_discounts, n) for n in before.values()) / (len(tokens) + 1)

    def alone(w):
        return (max(before[w] - take(model.word_discounts, before[w]), 0) + rest) / len(pairs)

    def chance(v, w):
        if not follows[v]:
            return alone(w)
        return (max(pairs[v, w] - take(model.pair_discounts, pairs[v, w]), 0)
                + spare[v] * alone(w)) / follows[v]

    assert math.isclose(sum(chance("the", w) for w in [*tokens, "unknown"]), 1)
    total = sum(tokens.values())
    assert model.words.total == total
    for r in kneser_ney.score(docs, model).collect():
        words = split(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in tokens for w in words))
        assert math.isclose(r.unigram_score, sum(
            math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in words), rel_tol=1e-9)
        assert math.isclose(r.lm_score, sum(
            math.log10(chance(v, w)) for v, w in zip(["<s>", *words], words)), rel_tol=1e-9)


def test_language_model_without_training_texts(spark, docs):
    model = kneser_ney.train(docs.limit(0), fresh_dir(spark, "lm"))
    assert {r.lm_score for r in kneser_ney.score(docs, model).collect()} == {0.0}
