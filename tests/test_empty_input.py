"""Every job runs on empty tables and returns an empty result with its columns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from feedloom.plans import jobs
from feedloom.streaming import jobs as streams

TABLES = ["universe_lines", "cache_files", "fetch_log", "feed_items", "article_history"]

# Jobs that store what they compute and read it back, plus the streams.
STORING = [jobs.validate_fetch_log, jobs.quarantine_entries, jobs.ingest_from_items,
           jobs.ingest_with_language, jobs.ingest_stats, jobs.append_history,
           jobs.write_feed_state, jobs.export_articles_csv, jobs.topic_refresh,
           jobs.clusters_as_of, jobs.feed_errors, streams.stream_fetch_errors,
           streams.stream_activity, streams.stream_ingest_items, streams.stream_ingest]
READING = [jobs.read_universes, jobs.dedupe_urls, jobs.classify_feeds, jobs.feed_health,
           jobs.dedupe_articles, jobs.view_recent, jobs.similar_pairs, jobs.view_clusters,
           jobs.match_clusters, jobs.language_mix]


@pytest.fixture(scope="module")
def empty_tables(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{t}.parquet")
        pq.write_table(table.slice(0, 0), folder / f"{t}.parquet")
    # The language model needs labelled texts, so those stay.
    pq.write_table(pq.read_table(data_root / "sf0.01" / "lang_samples.parquet"),
                   folder / "lang_samples.parquet")
    return str(folder)


@pytest.mark.parametrize("job", STORING + READING, ids=lambda j: j.__name__)
def test_job_on_empty_tables(spark, empty_tables, job):
    df = job(spark, empty_tables)
    assert df.count() == 0
    assert df.columns


def test_state_stream_without_snapshots_keeps_saved_state(spark, data_root, tmp_path):
    pq.write_table(pq.read_table(data_root / "sf0.1" / "cache_files.parquet"),
                   tmp_path / "cache_files.parquet")
    log = pq.read_table(data_root / "sf0.1" / "fetch_log.parquet")
    pq.write_table(log.slice(0, 0), tmp_path / "fetch_log.parquet")
    saved = jobs.read_feed_state(spark, str(tmp_path)).collect()
    assert saved
    got = streams.stream_feed_state(spark, str(tmp_path)).collect()
    assert sorted(got, key=repr) == sorted(saved, key=repr)
