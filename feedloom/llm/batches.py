"""Arrow batches of texts inside tasks: bounded slices, added columns, words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

BLOCK_BYTES = 4 << 20
BATCH_ROWS = 2_000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batch_rows(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to Python in this session.

    Spark's default of 10,000 is meant for short rows. Whole texts are long, and a
    batch is held on both sides at once. A smaller setting is left as it is.
    """
    if not 0 < int(spark.conf.get(_ROWS_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_ROWS_SETTING, str(BATCH_ROWS))


def blocks(batches: Iterable[pa.RecordBatch], text: str,
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``block_bytes`` of text each, at least one row."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
        block = np.cumsum(size, dtype=np.int64) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def add_columns(df: DataFrame, fields: str, compute: Callable[[pa.Array], list],
                text: str = "text") -> DataFrame:
    """``df`` with columns computed from whole texts, a bounded block of rows at a time.

    ``fields`` is a DDL list of the new columns and ``compute`` returns their
    arrays for an array of texts. Every row and every other column is kept; an
    input column named like a new one is replaced.
    """
    limit_batch_rows(df.sparkSession)
    new = _parse_datatype_string(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    n = len(kept)
    columns = [F.col(f"`{f.name}`") for f in kept]
    schema = StructType(kept + [StructField(f.name, f.dataType) for f in new])
    out_names = schema.names

    def run(batches):
        for block in blocks(batches, "_text_"):
            made = compute(block.column(n))
            yield pa.RecordBatch.from_arrays([*block.columns[:n], *map(pa.array, made)],
                                             names=out_names)

    return df.select(*columns, F.col(f"`{text}`").alias("_text_")).mapInArrow(run, schema)


class Words(NamedTuple):
    """Words of several texts: ``codes`` index ``values``; text i has words start[i]:start[i+1]."""

    codes: np.ndarray
    values: pa.Array
    start: np.ndarray


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each; a null text is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_table(separators: Iterable[int]) -> np.ndarray:
    """Byte table for ``split_words``: which bytes belong to words."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


#: Words are runs of anything but ASCII white space.
NON_SPACE = word_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = word_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                           *range(0x7B, 0x80)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_runs(texts: pa.Array, inside: np.ndarray,
              lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case unless told not to, and each text's first word.

    ``inside`` tells word bytes. Words and the gaps between them alternate in the
    array, so nothing is copied: word i is entry 2 * i.
    """
    data, at = byte_view(texts)
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = at[:-1] < at[1:]
    edge = at[:-1][full]
    first[edge] = word[edge]
    edge = at[1:][full] - 1
    last[edge] = word[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    per_text = np.searchsorted(starts, at)
    if not len(starts):
        return pa.array([], pa.binary()), per_text
    edges = np.empty(2 * len(starts), np.int32)
    edges[0::2], edges[1::2] = starts, ends
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer(edges), pa.py_buffer(_LOWER[data] if lower else data)]), per_text


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    """All words of the texts, see :func:`word_runs`, coded by a dictionary."""
    runs, start = word_runs(texts, inside, lower)
    coded = runs.dictionary_encode()
    return Words(np.asarray(coded.indices)[0::2], coded.dictionary, start)
