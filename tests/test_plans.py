"""Physical-plan properties the jobs rely on for speed at scale."""

from __future__ import annotations

from feedloom.plans import jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_documents_are_parsed_once(spark, sf001, capsys):
    for job in (jobs.parse_feed_bodies, jobs.repair_malformed_feeds, jobs.classify_feeds):
        text = plan_text(job(spark, sf001), capsys)
        assert text.count("ArrowEvalPython (") == 1, job.__name__


def test_entry_cleaning_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(jobs.clean_title(spark, sf001), capsys)
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<item_id:bigint,title:string>"]


def test_snapshot_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(jobs.feed_format(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in text
