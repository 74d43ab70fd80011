"""Connected components of a graph in which one node or group may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.links import shortened
from feedloom.session import stored

#: Parts into which the rows of one key are dealt.
SHARES = 1000


def look_up(rows: DataFrame, key: str, table: DataFrame, deal_by: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row for each ``key``.

    Very many rows may have the same key. They are dealt into shares by ``deal_by``, and the
    answer is fetched once for each key and share, so no task gets all rows of a key. Keys
    that ``table`` lacks give nulls. Both sides may be large, so neither is broadcast.
    """
    dealt = rows.withColumn("_share_", F.pmod(F.xxhash64(deal_by), F.lit(SHARES)))
    answers = dealt.select(key, "_share_").distinct().join(table.hint("merge"), key, "left")
    return dealt.join(answers.hint("merge"), [key, "_share_"], "left").drop("_share_")


def components(links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``(id, label)``: the smallest id that each end of the links ``(a, b)`` can reach.

    In each round a node takes the smallest label of its neighbours, offers it to the node that
    its old label names, and then takes the label of the node that its new one names. Even long
    chains need few rounds that way, and fewer as links within a task are followed before the
    first. Rounds are stored in the shared checkpoint folder. Without a fixed point after
    ``max_rounds`` it raises an error.
    """
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("id"), F.col("a").alias("near"))))
    both = stored(shortened(links).select(ends.alias("e")).select("e.*"), "links")
    labels = stored(both.groupBy("id").agg(F.min("near").alias("near"))
                    .select("id", F.least("id", "near").alias("label")), "labels")
    for _ in range(max_rounds):
        named = labels.select(F.col("id").alias("near"), "label")
        nearest = look_up(both, "near", named, "id").groupBy("id").agg(F.min("label").alias("least"))
        step = (labels.join(nearest.hint("merge"), "id")
                .select("id", F.col("label").alias("old"), F.least("label", "least").alias("label")))
        offers = step.groupBy(F.col("old").alias("id")).agg(F.min("label").alias("offer"))
        step = step.join(offers.hint("merge"), "id", "left").select(
            "id", "old", F.least("label", "offer").alias("label"))
        hops = step.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        moved = stored(look_up(step, "label", hops, "id")
                       .select("id", "old", F.col("hop").alias("label")), "labels")
        labels = moved.select("id", "label")
        if moved.filter("label != old").isEmpty():
            return labels
    raise RuntimeError(f"components are not complete after {max_rounds} rounds")
