"""Links between nodes, shortened within each task before they are followed across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task holds at once.
CHUNK = 200_000


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest that the links ``(a, b)`` lead to."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
    return label


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def shortened(links: DataFrame, group: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Links that join the same nodes as ``(a, b)`` do, with fewer steps between them.

    Of the links that a task holds, each node gets one to the smallest node that they lead to.
    Nodes of different ``group`` are different nodes.
    """
    keys = [group] if group else []
    kind = (F.to_json(F.struct(*keys), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
            if group else F.lit(""))

    def run(batches):
        for table in chunks(batches, chunk):
            n = table.num_rows
            ends = pa.concat_arrays([*table["a"].chunks, *table["b"].chunks])
            coded = ends.dictionary_encode("encode")
            rank = np.empty(len(coded.dictionary), np.int64)
            rank[np.asarray(pc.array_sort_indices(coded.dictionary))] = np.arange(len(rank))
            groups = np.asarray(table["_kind_"].combine_chunks().dictionary_encode().indices)
            names = np.tile(groups.astype(np.int64), 2) * len(rank) + rank[np.asarray(coded.indices)]
            _, first, node = np.unique(names, return_index=True, return_inverse=True)
            label = smallest_reachable(node[:n], node[n:], len(first))
            alone = np.bincount(label, minlength=len(label)) == 1     # linked to itself
            far = np.flatnonzero((label != np.arange(len(label))) | alone)
            yield pa.RecordBatch.from_arrays(
                [*[table[k].combine_chunks().take(pa.array(first[far] % n)) for k in keys],
                 ends.take(pa.array(first[label[far]])), ends.take(pa.array(first[far]))],
                names=[*keys, "a", "b"])

    rows = links.select(*keys, "a", "b")
    return rows.withColumn("_kind_", kind).mapInArrow(run, rows.schema)
