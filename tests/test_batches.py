"""Feed documents go to Python in batches bounded by their size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.plans import jobs
from feedloom.session import BATCH_BYTES
from feedloom.sources import feeds as FD

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def unlimited(spark):
    """The session with Spark's own limit, after which its former one is set again."""
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, str((1 << 31) - 2))
    yield spark
    spark.conf.set(SETTING, before)


def batch_sizes(df, column):
    sizes = F.pandas_udf(lambda texts: texts.map(lambda _: int(texts.map(len).sum())), "long")
    return [r[0] for r in df.select(sizes(column)).collect()]


def test_inspected_bodies_are_sent_in_small_batches(unlimited):
    big = unlimited.range(40).coalesce(1).select(
        F.lit(200).alias("status"), F.encode(F.repeat(F.lit("<a/>"), 250_000), "UTF-8").alias("body"))
    FD.inspect_snapshots(big)
    found = batch_sizes(big, "body")
    assert len(found) == 40 and max(found) <= BATCH_BYTES + 1_000_000


def test_reading_a_table_limits_batches(unlimited, sf001):
    jobs.table(unlimited, sf001, "feed_items")
    assert int(unlimited.conf.get(SETTING).rstrip("b")) == BATCH_BYTES
