"""Long and unusual texts neither stop the text operators nor make them slow or large.

All texts, keys and hashes here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import bpe, decontaminate, html_blocks, jobs, secrets
from feedloom.llm.files import mapped_array, store_array
from feedloom.session import fresh_dir

_random = random.Random(3)
DIGITS = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(20_000)]


def test_secrets_in_a_text_of_many_hashes_and_in_one_endless_word(spark):
    hashes = " ".join(DIGITS)
    image = "".join(_random.choices(secrets.ALPHABET[:62], k=1_000_000))
    docs = spark.createDataFrame([(1, hashes), (2, image)], "doc_id long, text string")
    start = time.monotonic()
    model = secrets.train(secrets.labelled_strings(docs))
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, model).collect()}
    assert time.monotonic() - start < 90
    assert [(s.start, s.end, s.kind) for s in rows[1]] == [
        (41 * k, 41 * k + 40, "hex") for k in range(len(DIGITS))]
    assert all(0 <= s.start < s.end <= len(image) for s in rows[2])


def test_passages_of_few_words_in_ever_new_order(monkeypatch):
    words = _random.choices("0123456789", k=6000)
    items = pa.table({"item": ["a", "b"], "text": [" ".join(words[1000:2500]), "7 7 7 7 7 7 7 7 7 7 7 7 7"]})
    index = decontaminate.windows(items, 13)
    index = decontaminate.join_prefix(index, np.ones(len(index["vocabulary"]), int))
    texts = pa.array([" ".join(words), None, " ".join(words[:1500])])
    whole = [x.to_pylist() for x in decontaminate.find(texts, index)]
    monkeypatch.setattr(decontaminate, "CANDIDATES", 1000)
    assert [x.to_pylist() for x in decontaminate.find(texts, index)] == whole
    assert whole[1][0][:1500] == list(range(1000, 2500)) and whole[2][0] == ["a"]


def test_the_encoder_remembers_a_bounded_number_of_bytes(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = bpe.Encoder(bpe.Vocabulary(f.read()))
    for digest in DIGITS[:300]:
        encoder.encode(digest * 5 + " " + digest)
        assert encoder.held <= 20_000 and all(len(chunk) <= bpe.LONGEST for chunk in encoder)


def test_pages_with_impossible_references_and_stray_tags():
    page = "<article><p>Long &#" + "9" * 5000 + "; story about a garden.</p></article>"
    assert html_blocks.text_blocks(page)[0][0].text == "Long � story about a garden."
    start = time.monotonic()
    html_blocks.text_blocks("<div>" * 50_000 + "</span></section>" * 50_000)
    assert time.monotonic() - start < 5


def test_mapped_files_are_closed(spark):
    folder = fresh_dir(spark, "arrays")
    paths = [store_array(folder, "a", np.arange(k, k + 5)) for k in range(50)]
    before = len(os.listdir("/proc/self/fd"))
    arrays = [mapped_array(p, "i8") for p in paths]
    assert len(os.listdir("/proc/self/fd")) <= before + 1
    assert [a.tolist() for a in arrays] == [list(range(k, k + 5)) for k in range(50)]


def test_fingerprints_of_repeated_and_null_ids(spark, tmp_path):
    rows = [(1, "a b c"), (1, "a b c"), (1, "other words"), (None, "x y"), (None, "z y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.fingerprint_edits(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((k, len(t)) for k, t in rows)


@pytest.mark.parametrize("name", ["n_words", "secrets", "lang_pred", "_others_", "n_hit"])
def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path, name):
    item = " ".join(f"word{k}" for k in range(15))
    rows = [(1, f"Plain text about gardens and trees, {name}.", "en", 3, "src", 71),
            (2, item + " and more", "en", 3, "src", 72),
            (3, "The password: hunter2hunter2 is here.", None, 3, "src", 73), (4, "123", "en", 3, "src", 74)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars int, "
                                       f"source string, {name} int")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = {}
    for title, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.schema[name] == docs.schema[name]
        found[title] = {r.doc_id: r for r in kept.collect()}
        assert all(r[name] == 70 + k for k, r in found[title].items())
    assert set(found["language ID"]) == {1, 2, 3} and found["language ID"][3].lang == "en"
    assert set(found["benchmark decontamination"]) == {1, 3, 4}
    assert found["secret scans"][3].text == "The [secret] is here."
    ids = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()}
    assert all(r.n_tokens == len(r.ids) // 4 > 0 and r[name] == 70 + k for k, r in ids.items())


def test_masking_many_spans(spark):
    # Overlapping, touching and separate spans; made up for the test.
    text = "é" + "abcdefghij" * 20_000
    starts = [k * 9 + (k % 3) for k in range(20_000)]
    spans = [(s, "hex", s + 3 + 9 * (s % 7 == 0), "") for s in starts]
    want, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            want += [text[at:start], "[secret]"]
        at = max(at, end)
    docs = spark.createDataFrame([(text, spans), (text, []), (None, None)],
                                 f"text string, spans array<{secrets.SPAN}>")
    found = docs.select(secrets.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert [r.clean for r in found] == ["".join(want) + text[at:], text, None]
