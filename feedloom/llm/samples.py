"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, label: str, text: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all rows of a rarer one.

    Rows are chosen by a hash of their text, so the choice does not depend on
    partitions or order, and copies of a text are chosen together. Only the labels
    are read to find the rates.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(rate)
    return labelled.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < rate * 1_000_000)
