"""Shards of a table as files, and moving the fewest bytes when their sizes must change.

Rows first go to a shard by a hash of their text, so equal texts lie together. To give the
shards new sizes, or to have more or fewer of them, :func:`reshard` solves a minimum-cost flow
from the old sizes to the new capacities, in which a byte that stays costs nothing. The flow says
how many bytes go from which shard to which. They are taken from the end of a shard, file by
file. Only files that move, or are cut in two, are written anew; all others stay as they are.

Files lie in ``data/gen=G/shard=S`` below the folder of the shards, one generation for each
change. A line in ``log`` makes a generation visible, after its files are complete. It names the
files it replaces, as ranges of paths: there are at most as many as shards. Replaced files stay
until their owner deletes them, so readers of an older state are not disturbed.
"""

from __future__ import annotations

import heapq
import json
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "gen int, first string, last string, schema string"
#: Equal texts stay together across a cut if they take up less than this share of a shard.
WHOLE_GROUP = 0.005


def least_transfers(sizes: list[int], capacities: list[int],
                    costs: np.ndarray | None = None) -> np.ndarray:
    """``flow[i, j]``: what goes from shard i to shard j so that the total cost is least.

    ``costs[i, j]`` (integers, at least 0) is the price of moving one byte; by default 0 within
    a shard and 1 between shards. Successive shortest paths, with potentials that keep all
    costs at or above 0: each round sends as much as it can along the cheapest path from
    a shard with surplus to one with room.
    """
    left, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError("capacities are smaller than what is stored")
    if costs is None:
        costs = 1 - np.eye(len(left), len(room), dtype=np.int64)
    n = len(left)
    flow = np.zeros((n, len(room)), np.int64)
    potential = np.zeros(n + len(room), np.int64)
    while left.any():
        far = np.iinfo(np.int64).max // 4
        distance = np.full(len(potential), far)
        came_from = np.full(len(potential), -1)
        distance[:n][left > 0] = 0
        queue = [(0, int(i)) for i in np.flatnonzero(left)]
        while queue:
            d, node = heapq.heappop(queue)
            if d > distance[node]:
                continue
            if node < n:      # forward to any new shard, or back along what already flows
                to = np.arange(n, len(potential))
                step = costs[node] + potential[node] - potential[n:]
            else:
                to = np.flatnonzero(flow[:, node - n])
                step = -costs[to, node - n] + potential[node] - potential[to]
            better = d + step < distance[to]
            distance[to[better]] = (d + step)[better]
            came_from[to[better]] = node
            for k, other in zip(distance[to[better]].tolist(), to[better].tolist()):
                heapq.heappush(queue, (k, other))
        open_ends = np.flatnonzero(room) + n
        end = int(open_ends[np.argmin(distance[open_ends])])
        potential += np.minimum(distance, distance[end])
        path = [end]
        while came_from[path[-1]] >= 0:
            path.append(int(came_from[path[-1]]))
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[end - n]] + [flow[b, a - n] for a, b in steps if a >= n])
        for a, b in steps:
            if a < n:
                flow[a, b - n] += amount
            else:
                flow[b, a - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` in equal parts that differ by at most one."""
    return [total * (k + 1) // shards - total * k // shards for k in range(shards)]


class Shards:
    """Stored shards in a folder that all machines share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        log = spark.read.schema(LOG).parquet(f"{self.folder}/log").orderBy("gen", "first").collect()
        self.schema = StructType.fromJson(json.loads(log[0].schema))
        self.generations = sorted({r.gen for r in log})
        self.replaced = [(r.first, r.last) for r in log if r.first is not None]

    def _commit(self, generation: int, replaced: list[tuple[str, str]]) -> Shards:
        ranges = replaced or [(None, None)]
        rows = [(generation, a, b, json.dumps(self.schema.jsonValue())) for a, b in ranges]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/log")
        return Shards(self.spark, self.folder)

    def stored(self) -> DataFrame:
        """All rows with ``file`` and ``row`` (place in the file); see :meth:`rows`."""
        layout = StructType().add("doc", self.schema).add("size", "long").add("key", "long")
        layout = layout.add("gen", "integer").add("shard", "integer")
        path = F.col("_metadata.file_path")
        # Conditions on paths alone are checked before a file is opened.
        return (self.spark.read.schema(layout).parquet(f"{self.folder}/data")
                .filter(F.col("gen").isin(self.generations)).filter(~within(path, self.replaced))
                .select("*", path.alias("file"), F.col("_metadata.row_index").alias("row")))

    def files(self) -> DataFrame:
        """Files in use with their rows and bytes, and those before them in the shard."""
        before = Window.partitionBy("shard").orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1)
        earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
        return (self.stored().groupBy("gen", "shard", "file")
                .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
                .withColumns({"rows_before": earlier("rows"), "bytes_before": earlier("bytes")}))

    def rows(self) -> DataFrame:
        """``doc`` (the row as it was given), ``size``, ``shard`` and ``slot``.

        Slots count the rows of a shard from 0 without gaps, in the order of its files.
        """
        files = self.files().select("file", "rows_before")
        return self.stored().join(files, "file").select(
            "doc", "size", "shard", (F.col("rows_before") + F.col("row")).alias("slot"))


def within(path: Column, ranges: list[tuple[str, str]]) -> Column:
    """Whether a path lies in one of the ranges, ends included."""
    return reduce(lambda a, b: a | b, [path.between(*r) for r in ranges], F.lit(False))


def write_shards(docs: DataFrame, folder: str, shards: int, text: str = "text") -> Shards:
    """Store ``docs`` in ``shards`` shards by a hash of the text, in a new folder.

    A row's size is that of its text in UTF-8 plus 8; a null text has none. Columns may have
    any name. An empty table gives shards without files.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = F.xxhash64(body)
    rows = docs.select(F.struct("*").alias("doc"),
                       (F.octet_length(body) + 8).cast("bigint").alias("size"), key.alias("key"),
                       F.pmod(key, F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("gen"))
    # Ranges, because one text may fill many files. Rows that are equal in all columns stay
    # together.
    order = ["shard", "key", F.xxhash64("doc")]
    _write(rows.repartitionByRange(*order).sortWithinPartitions("shard", "key"), folder)
    made = object.__new__(Shards)
    made.spark, made.folder, made.schema = docs.sparkSession, folder.rstrip("/"), docs.schema
    return made._commit(0, [])


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").partitionBy("gen", "shard").parquet(f"{folder}/data")


def reshard(stored: Shards, capacities: list[int] | None = None, shards: int | None = None,
            costs: np.ndarray | None = None) -> Shards:
    """Give the shards new capacities in bytes, moving as few bytes as possible.

    Give ``shards`` instead for that many shards of equal size. A shard ends up with its
    capacity, give or take one row or one small group of equal texts at each cut.
    """
    spark = stored.spark
    files = stored.files().checkpoint()
    sizes = {r.shard: r.bytes for r in
             files.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    total = sum(sizes.values())
    capacities = capacities or even_capacities(total, shards)
    flow = least_transfers([sizes.get(k, 0) for k in range(max(sizes, default=-1) + 1)],
                           capacities, costs)
    if not total or np.triu(flow, 1).sum() + np.tril(flow, -1).sum() == 0:
        return stored

    # The bytes of a shard in order: first those that stay, then those of each transfer.
    parts = []
    for shard, row in enumerate(flow.tolist()):
        at = 0
        for to in sorted(np.flatnonzero(row).tolist(), key=lambda to: (to != shard, to)):
            parts.append((shard, at, at + row[to], to))
            at += row[to]
    parts = spark.createDataFrame(parts, "of int, low bigint, high bigint, to int")
    # At most two parts more than shards, on either side.
    here = files.join(F.broadcast(parts), (F.col("shard") == F.col("of"))
                      & (F.col("bytes_before") < F.col("high"))
                      & (F.col("bytes_before") + F.col("bytes") > F.col("low")))
    touched = (here.groupBy("gen", "shard", "file", "bytes_before", "rows")
               .agg(F.sort_array(F.collect_list(F.struct("low", "high", "to"))).alias("parts"))
               .filter((F.size("parts") > 1) | (F.col("parts")[0]["to"] != F.col("shard")))
               .checkpoint())
    ranges = [(r.first, r.last) for r in touched.groupBy("gen", "shard").agg(
        F.min("file").alias("first"), F.max("file").alias("last")).collect()]

    moving = stored.stored().filter(within(F.col("file"), ranges))
    slack = int(WHOLE_GROUP * total / len(capacities))
    pieces = (touched.filter(F.size("parts") == 1)
              .select("file", F.lit(0).alias("from"), F.col("rows").alias("until"),
                      F.col("parts")[0]["to"].alias("to"))
              .union(_cuts(moving, touched.filter(F.size("parts") > 1), slack)))
    generation = stored.generations[-1] + 1
    moved = (moving.join(pieces, "file")
             .filter((F.col("row") >= F.col("from")) & (F.col("row") < F.col("until")))
             .select("doc", "size", "key", F.lit(generation).alias("gen"), F.col("to").alias("shard")))
    _write(moved.sortWithinPartitions("shard", "key"), stored.folder)
    return stored._commit(generation, ranges)


def _cuts(rows: DataFrame, files: DataFrame, slack: int) -> DataFrame:
    """Which rows of files that are cut go where, as (file, from, until, to).

    Windows span one file each, and read no texts.
    """
    so_far = Window.partitionBy("file").orderBy("row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("file", "key")
    placed = (rows.select("file", "row", "key", "size")
              .join(files.select("file", "bytes_before", "parts"), "file")
              .withColumns({"end": F.col("bytes_before") + F.sum("size").over(so_far),
                            "group_bytes": F.sum("size").over(group)}))
    # A row, or a small group, goes where its middle lies.
    placed = placed.withColumn("at", F.when(
        F.col("group_bytes") <= slack, F.max("end").over(group) - F.col("group_bytes") / 2)
        .otherwise(F.col("end") - F.col("size") / 2))
    part = F.size(F.filter("parts", lambda p: p["low"] <= F.col("at")))
    return (placed.withColumn("part", F.max(part).over(so_far)).groupBy("file", "part")
            .agg(F.min("row").alias("from"), (F.max("row") + 1).alias("until"),
                 F.first("parts").alias("parts"))
            .select("file", "from", "until", F.element_at("parts", F.col("part"))["to"].alias("to")))
