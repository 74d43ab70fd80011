"""WARC archives written and read record by record, payloads in chunks.

Payloads travel as rows of record id and chunk number. The writer sends them into
compressed archives one chunk at a time. The reader returns chunk rows that carry
the digest and size of the payload so far, so neither holds more than a chunk of an
oversized record, and the last chunk of a record has the figures of the whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.files import shared_path

CHUNK = 1 << 20
FILE_BYTES = 1 << 28
_ID = "urn:record:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNK_ROWS = ("record_id string, record_type string, refers_to string, uri string, "
              "chunk_no bigint, data binary, payload_bytes bigint, payload_digest string, "
              "last boolean")


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: of records with equal payloads, the largest ``record_id``.

    ``records`` has ``record_id`` and ``payload``. It is null for that record itself,
    for unique payloads and for payloads of fewer than ``least_bytes``.
    """
    marked = records.withColumn("digest", F.sha1("payload"))
    size = F.octet_length("payload")
    copies = (marked.filter(size >= least_bytes).groupBy("digest")
              .agg(F.max("record_id").alias("kept"), F.count("*").alias("n"))
              .filter("n > 1 and kept is not null").drop("n"))
    other = F.col("record_id").isNull() | (F.col("record_id") != F.col("kept"))
    return (marked.join(copies, "digest", "left")
            .withColumn("refers_to", F.when(other, F.col("kept"))).drop("digest", "kept"))


def write_archives(records: DataFrame, folder: str, written_at: datetime | None = None,
                   chunk: int = CHUNK, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``(record_id, uri, payload, refers_to)`` as archives below ``folder``.

    A record with ``refers_to`` becomes a revisit without payload. A null payload is
    empty and a null id or URI is left blank. Returns the stored list of archives
    ``(path, records)``; files of failed attempts are not in it. ``folder`` must be
    shared by all machines.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.when(F.col("refers_to").isNull(), F.coalesce("payload", F.lit("")))
    cuts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(payload) - 1) / chunk)))
    rows = records.select(
        F.col("record_id").cast("string").alias("record_id"),
        F.col("refers_to").cast("string").alias("refers_to"),
        F.col("uri").cast("string").alias("uri"), payload.alias("payload"),
        F.coalesce(F.octet_length(payload), F.lit(0)).cast("bigint").alias("size"),
        F.sha1(F.coalesce("payload", F.lit(""))).alias("digest"),
        F.posexplode(F.coalesce(cuts, F.array(F.lit(0).cast("bigint")))).alias("chunk_no", "cut"))
    rows = rows.withColumn("payload", F.when(F.col("size") <= chunk, F.col("payload")).otherwise(
        F.substring("payload", F.lit(1) + (F.col("cut") * chunk).cast("int"), F.lit(chunk))))

    def write(batches):
        store, base = shared_path(folder)
        out = packer = name = None
        written = count = 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if packer:
                        written += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out and written >= file_bytes:
                        out.close()
                        yield listed(name, count)
                        out = None
                    if out is None:
                        name = f"{base}/{uuid.uuid4().hex}.warc.gz"
                        out, written, count = store.open_output_stream(name, compression=None), 0, 0
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    written += out.write(packer.compress(header(row, date)))
                    count += 1
                written += out.write(packer.compress((row["payload"] or "").encode()))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield listed(name, count)

    def listed(name, count):
        return pa.RecordBatch.from_pylist([{"path": name, "records": count}])

    store, base = shared_path(folder)
    store.create_dir(base, recursive=True)
    spark = records.sparkSession
    schema = "path string, records bigint"
    rows.drop("cut").mapInArrow(write, schema).write.parquet(f"{folder}/archives")
    return spark.read.schema(schema).parquet(f"{folder}/archives")


def header(row: dict, date: str) -> bytes:
    """Record header and HTTP header of a row."""
    kind = "revisit" if row["refers_to"] is not None else "response"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{_ID}{quote(row['record_id'] or '')}>"),
              ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]),
                                         row["uri"] or "")),
              ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
              ("Content-Type", "application/http; msgtype=response")]
    if kind == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/"
                                    "identical-payload-digest"),
                   ("WARC-Refers-To", f"<{_ID}{quote(row['refers_to'])}>")]
    fields.append(("Content-Length", str(len(_HTTP) + row["size"])))
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in fields], "", ""]
    return "\r\n".join(lines).encode() + _HTTP


class Unpacked:
    """A gzip file of many members read as one stream, with little of it in memory."""

    def __init__(self, stream, step: int = 1 << 16):
        self.stream, self.step = stream, step
        self.packed, self.ready, self.member = b"", b"", zlib.decompressobj(31)

    def more(self) -> bool:
        """Unpack another step; false at the end of the file."""
        if self.member.eof:
            self.packed = self.member.unused_data or self.packed
            self.member = zlib.decompressobj(31)
        self.packed = self.packed or self.stream.read(self.step)
        if not self.packed:
            return False
        self.ready += self.member.decompress(self.packed, self.step * 16)
        self.packed = self.member.unconsumed_tail
        if self.member.eof:
            self.packed = self.member.unused_data
            self.member = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """All up to a mark, which is read too; None at the end of the file."""
        while mark not in self.ready:
            if not self.more():
                return None
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("an archive ends within a record")
        found, self.ready = self.ready[:size], self.ready[size:]
        return found


def read_records(stream, chunk: int, with_data: bool) -> Iterator[tuple]:
    """Chunk rows of one archive."""
    source = Unpacked(stream)
    named = lambda value: unquote(value.strip("<>").removeprefix(_ID)) if value else None
    while (head := source.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left = int(fields["Content-Length"])
        if "application/http" in fields.get("Content-Type", ""):
            left -= len(source.until(b"\r\n\r\n")) + 4
        about = (named(fields["WARC-Record-ID"]), fields["WARC-Type"],
                 named(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"))
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = source.take(min(chunk, left - size))
            size += len(data)
            digest.update(data)
            yield (*about, number, data if with_data else None, size, digest.hexdigest(),
                   size == left)
            number += 1
            if size == left:
                break
        source.until(b"\r\n\r\n")


def read_archives(archives: DataFrame, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """Chunk rows of all records in the listed archives, one archive a task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) cover the payload up
    to and including the chunk; ``last`` marks those of the whole payload. A revisit
    has one empty chunk. ``with_data`` false leaves the payload out of the rows.
    """
    names = [f.split()[0] for f in CHUNK_ROWS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = shared_path(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, chunk, with_data):
                        rows.append(row)
                        held += 200 + len(row[5] or b"")
                        if held > 4 * chunk:
                            yield packed(rows)
                            rows, held = [], 0
                    if rows:
                        yield packed(rows)

    def packed(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return (archives.select("path").repartition(max(1, archives.count()))
            .mapInArrow(read, CHUNK_ROWS))


def payload_table(chunks: DataFrame) -> DataFrame:
    """One row per record with size and digest of its payload; revisits get those they refer to.

    ``chunks`` needs no data column. A revisit of a record that is missing has nulls.
    """
    whole = chunks.filter("last").drop("chunk_no", "data", "last")
    first = whole.filter("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")).agg(
            F.first("payload_bytes").alias("of_bytes"), F.first("payload_digest").alias("of_digest"))
    own = F.col("record_type") == "response"
    return (whole.join(first, "refers_to", "left")
            .withColumn("payload_bytes", F.when(own, F.col("payload_bytes"))
                        .otherwise(F.col("of_bytes")))
            .withColumn("payload_digest", F.when(own, F.col("payload_digest"))
                        .otherwise(F.col("of_digest"))).drop("of_bytes", "of_digest"))
