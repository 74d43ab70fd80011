"""Jobs compared with independent SQL statements of the same definitions (DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from feedloom.plans import jobs
from feedloom.plans import reference_sql as sql

from conftest import rows_of

TABLES = ["universe_lines", "cache_files", "fetch_log", "feed_items", "article_history",
          "lang_samples"]

CASES = {
    "read_universes": sql.URL_LINES_SQL,
    "validate_urls": sql.URL_VALIDITY_SQL,
    "dedupe_urls": sql.FETCH_LIST_SQL,
    "url_list_stats": sql.URL_LIST_COUNTS_SQL,
    "universe_overlap": sql.SHARED_FEEDS_SQL,
    "host_error_summary": sql.HOST_DAILY_ERRORS_SQL,
    "validate_fetch_log": sql.SNAPSHOT_RULE_FAILURES_SQL,
    "label_source": sql.ENTRY_LABELS_SQL,
    "resolve_link": sql.ENTRY_LINKS_SQL,
    "flatten_authors": sql.ENTRY_AUTHORS_SQL,
    "entry_field_coverage": sql.FIELD_COVERAGE_SQL,
    "feed_title_collisions": sql.TITLE_COLLISIONS_SQL,
    "append_history": sql.HISTORY_SQL,
    "history_duplicates": sql.REPEATED_RUNS_SQL,
    "late_articles": sql.LATE_ARTICLES_SQL,
    "articles_per_source_daily": sql.DAILY_SOURCE_COUNTS_SQL,
    "view_recent": sql.RECENT_ARTICLES_SQL,
    "active_window": sql.RECENT_WINDOW_SQL,
    "syndicated_stories": sql.SYNDICATED_SQL,
    "top_authors": sql.PROLIFIC_AUTHORS_SQL,
    "history_as_of": sql.RUN_AS_OF_SQL,
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = str(data_root / folder)
    df = getattr(jobs, name)(spark, tables)
    got = rows_of(df.collect())
    con = duck(tables)
    rel = con.sql(CASES[name])
    want = rows_of(rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want
