"""Jobs over many runs, against plain Python and against the jobs for one run or day."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest

import reference as R
from feedloom.operators.language import tag_with_model
from feedloom.plans import jobs
from feedloom.session import fresh_dir
from feedloom.sinks import files as S
from feedloom.sources.run_files import import_run_files

KEY = ("universe", "run_id", "article_key")


def keyed(df, *columns):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in columns) for r in df.collect()}


def test_old_article_files_come_back_exactly(spark, tmp_path):
    texts = ["title", "content", "date_iso", "authors", "feed_source", "link"]
    odd = ['a, "b"', ' two\r\nlines\n', "2026-08-01T10:00:00+00:00", "", '"', "\t x "]
    plain = ["t", "c", "", "n", "s", "l"]
    files = {"ingest_my_games_20260801_120000.csv": [texts, odd, odd],
             "ingest_my_games_20260802_120000.csv": [[*texts, "lang", "lang_score"], [*plain, "", ""]],
             "ingest_b_20260802_120000.csv": [texts],
             "ingest_b_20260802_120000_errors.csv": [["url", "error", "entries"], ["u", "e", 1]]}
    folder, out = tmp_path / "files", fresh_dir(spark, "imported")
    folder.mkdir()
    for name, rows in files.items():
        with open(folder / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
    got = import_run_files(spark, str(folder), out)
    assert sorted((r.universe, r.run_id, *[r[c] for c in texts]) for r in got.collect()) == [
        ("my_games", "20260801T120000Z", *odd)] * 2 + [("my_games", "20260802T120000Z", *plain)]
    assert {r.published_at for r in got.collect()} == {datetime(2026, 8, 1, 10), None}
    (folder / "ingest_my_games_20260801_120000.csv").write_text(",".join(texts) + "\n")
    assert import_run_files(spark, str(folder), out).count() == 1


def test_a_model_of_the_users_own(spark, tmp_path):
    class FirstLetter:
        def __init__(self, path):
            self.label = open(path).read()

        def predict(self, text):
            return (self.label + text[0], 0.5) if text[0].isalpha() else (None, 9.0)

    path = tmp_path / "model.txt"
    path.write_text("__label__")
    rows = [(1, " ab "), (2, ""), (3, None), (4, " \xa0"), (5, "5"), (6, "\x85é")]
    df = spark.createDataFrame(rows, "lang int, title string")
    got = tag_with_model(df.withColumnRenamed("lang", "id"), str(path), FirstLetter).orderBy("id")
    assert [(r.lang, r.lang_score) for r in got.collect()] == [
        ("a", 0.5), ("", 0.0), ("", 0.0), ("", 0.0), ("", 0.0), ("é", 0.5)]
    with pytest.raises(ValueError):
        tag_with_model(df, None, FirstLetter)
