"""Streams give the batch answer, also when input arrives in pieces and the job restarts."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import reference as R
from conftest import rows_of
from feedloom.plans import jobs
from feedloom.streaming import jobs as streams


def split_table(src: str, dst: Path, name: str, parts: int) -> list[Path]:
    """Write a table as ``parts`` files grouped by run, in run order; returns the files."""
    table = pq.read_table(f"{src}/{name}.parquet")
    runs = sorted(set(table.column("run_id").to_pylist()))
    folder = dst / f"{name}.parquet"
    folder.mkdir(parents=True)
    files = []
    for i in range(parts):
        chosen = runs[i::parts]
        piece = table.filter(pc.is_in(table.column("run_id"), value_set=pa.array(chosen)))
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(piece, path)
        files.append(path)
    return files


def hold_back(files: list[Path], away: Path) -> list[tuple[Path, Path]]:
    """Move files out of the stream's folder; returns where they are and where they belong."""
    return [(f.rename(away / f.name), f) for f in files]


def copy_table(src: str, dst: Path, name: str) -> None:
    shutil.copy(f"{src}/{name}.parquet", dst / f"{name}.parquet")


def test_fetch_errors_stream_matches_batch(spark, sf001, tmp_path):
    got = rows_of(streams.stream_fetch_errors(spark, sf001, str(tmp_path / "out")).collect())
    want = defaultdict(lambda: [0, 0])
    for f in R.rows(sf001, "fetch_log", "universe, fetched_at, status"):
        hour = R.as_utc(f["fetched_at"]).replace(minute=0, second=0, microsecond=0,
                                                 tzinfo=None)
        want[(f["universe"], hour)][0] += 1
        want[(f["universe"], hour)][1] += f["status"] is None or f["status"] >= 400
    assert got == sorted(((u, h, a, b) for (u, h), (a, b) in want.items()), key=repr)


def test_activity_stream_counts_distinct_keys(spark, sf001, tmp_path):
    got = {(r.universe, r.window_start): r.articles
           for r in streams.stream_activity(spark, sf001, str(tmp_path / "out")).collect()}
    want = defaultdict(set)
    for h in R.rows(sf001, "article_history"):
        key = R.hashlib.sha256((h["title"] + "|" + h["feed_source"] + "|" + h["date_iso"])
                               .lower().strip().encode()).hexdigest()
        ev = R.as_utc(h["published_at"] or h["fetched_at"])
        day = ev.replace(hour=0, minute=0, second=0, microsecond=0)
        for back in range(7):
            want[(h["universe"], (day - timedelta(days=back)).replace(tzinfo=None))].add(key)
    assert got == {k: len(v) for k, v in want.items()}


def test_state_stream_resumes_and_matches_merge(spark, sf001, tmp_path):
    data = tmp_path / "tables"
    files = split_table(sf001, data, "fetch_log", 4)
    copy_table(sf001, data, "cache_files")
    held = hold_back(files[2:], tmp_path)
    out = str(tmp_path / "out")
    streams.stream_feed_state(spark, str(data), out)
    for away, home in held:
        away.rename(home)
    got = streams.stream_feed_state(spark, str(data), out).collect()
    want = jobs.merge_feed_state(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_item_stream_resumes_and_matches_batch(spark, sf001, tmp_path):
    data = tmp_path / "tables"
    files = split_table(sf001, data, "feed_items", 3)
    held = hold_back(files[1:], tmp_path)
    out = str(tmp_path / "out")
    streams.stream_ingest_items(spark, str(data), out)
    for away, home in held:
        away.rename(home)
    got = {(r.universe, r.article_key): (r.run_id, r.title, r.content, r.date_iso)
           for r in streams.stream_ingest_items(spark, str(data), out).collect()}
    earliest = {}
    for (u, run, key), a in sorted(R.articles(sf001, R.parsed_texts(spark, sf001)).items()):
        earliest.setdefault((u, key), (run, a["title"], a["content"], a["date_iso"]))
    assert got == earliest
    again = {(r.universe, r.article_key) for r in
             streams.stream_ingest_items(spark, str(data), out).collect()}
    assert again == set(earliest)
