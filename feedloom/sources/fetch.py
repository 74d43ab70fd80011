"""Conditional fetching of feeds, run inside Spark tasks.

Requests are spread over tasks by host, so one slow or failing host holds up
only its own task and per-host politeness stays local. Each task builds its
transport once. A fetch that raises becomes a snapshot row with the error
text and no status; the run goes on. Because fetching is a side effect that a
retried task repeats, snapshots are written once and every later step reads
the written table.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.urls import host
from feedloom.sinks.files import read_written, write_partitioned

SNAPSHOT_SCHEMA = ("universe string, run_id string, feed_pos int, url string, "
                   "fetched_at timestamp, status int, content_type string, body binary, "
                   "etag string, modified string, error string, elapsed_ms int")


@dataclass
class Response:
    status: int
    body: bytes
    content_type: str | None = None
    etag: str | None = None
    modified: str | None = None


class HttpTransport:
    """Plain HTTP(S) GET with conditional headers.

    The timeout bounds each wait for the server and the whole fetch.
    """

    def __init__(self, user_agent: str = "feedloom/0.1"):
        self.user_agent = user_agent

    def get(self, request: dict, timeout: float) -> Response:
        headers = {"User-Agent": self.user_agent}
        if request.get("if_none_match"):
            headers["If-None-Match"] = request["if_none_match"]
        if request.get("if_modified_since"):
            headers["If-Modified-Since"] = request["if_modified_since"]
        req = urllib.request.Request(request["url"], headers=headers)
        deadline = time.monotonic() + timeout
        try:
            resp = urllib.request.urlopen(req, timeout=timeout)
        except urllib.error.HTTPError as exc:
            resp = exc
        with resp:
            return Response(resp.status, read_until(resp, deadline),
                            resp.headers.get("Content-Type"), resp.headers.get("ETag"),
                            resp.headers.get("Last-Modified"))


def read_until(stream, deadline: float) -> bytes:
    """The whole body; raises once ``deadline`` (on the monotonic clock) has passed.

    Reads what has arrived, so a server that sends a few bytes at a time cannot hold
    the task for longer than that.
    """
    parts = []
    while part := stream.read1(1 << 16):
        parts.append(part)
        if time.monotonic() > deadline:
            raise TimeoutError("the response took too long")
    return b"".join(parts)


def _fetch_partition(make_transport: Callable, run_id: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                start = time.monotonic()
                row = {"universe": request["universe"], "run_id": run_id,
                       "feed_pos": request["feed_pos"], "url": request["url"],
                       "status": None, "content_type": None, "body": None, "etag": None,
                       "modified": None, "error": None}
                try:
                    resp = transport.get(request, timeout)
                    row.update(status=resp.status, content_type=resp.content_type,
                               body=resp.body, etag=resp.etag, modified=resp.modified)
                except Exception as exc:  # every failure is recorded, none stops the run
                    row["error"] = str(exc) or type(exc).__name__
                row["elapsed_ms"] = int((time.monotonic() - start) * 1000)
                row["fetched_at"] = datetime.now(timezone.utc)
                out.append(row)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SNAPSHOT_SCHEMA.split(", ")])
    return run


def fetch_feeds(requests: DataFrame, make_transport: Callable, run_id: str, path: str,
                timeout: float = 10.0, tasks: int | None = None) -> DataFrame:
    """Fetch every request once and store the snapshots under ``path``.

    ``requests`` has universe, url, feed_pos, if_none_match and
    if_modified_since (plus any columns the transport reads).
    ``make_transport`` is called once per task and returns an object with
    ``get(request: dict, timeout) -> Response``. The snapshots are written as
    the (universe, run_id) partitions of ``path`` and read back.
    """
    if timeout <= 0:
        raise ValueError("timeout must be positive")
    spark = requests.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    spread = requests.repartition(n, host(F.col("url")))
    snaps = spread.mapInPandas(_fetch_partition(make_transport, run_id, timeout),
                               SNAPSHOT_SCHEMA)
    snaps = snaps.withColumn("fetch_id", F.xxhash64("universe", "run_id", "url"))
    write_partitioned(snaps, path, ["universe", "run_id"])
    return read_written(spark, path, snaps.schema).filter(F.col("run_id") == run_id)
