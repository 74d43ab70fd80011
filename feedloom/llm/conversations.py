"""Repair of conversation structure: the cheapest edits that make the turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Blank and repeated turns must go; a turn cut off before its end is
dearer to keep. Each conversation is a lattice of (turns read, last role written) whose
arcs are edits with integer costs:

* ``K`` keep the turn, 0
* ``R`` give it the role that may follow, 3
* ``I`` insert an empty turn with the role that may follow, 3
* ``D`` delete the turn, 4

Keeping a cut-off turn, under either role, adds 3. The cheapest way through is found by the
auction algorithm for shortest paths: a path grows along the cheapest arc while the price of
its last node allows that, and shrinks and raises that price where it doesn't. In the end
every arc of every shortest path is tight (its cost is the difference of the prices), so
following the least letter among tight arcs gives the first of all cheapest edits in
alphabetical order.

Long conversations are solved in blocks, from the last to the first; a block's end prices are
the start prices of the next one. Work is therefore linear in the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Turns of a conversation that are put in order together.
SPAN = 256
BLOCK = 4
KEEP, RENAME, INSERT, DELETE, CUT_OFF = 0, 3, 3, 4, 3

# States: nothing written yet, or the last role written: system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
           "a": {USER: ASSISTANT}}
#: The state after the user or assistant turn that may follow.
NEXT = (USER, USER, ASSISTANT, USER)
#: What the end costs in each state, and the turns inserted there.
END_PRICES, END_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")

# Turns are coded by the initial of their role (x for any other role): sound turns in lower
# case, cut-off ones in upper case, and blank ones as the digits 0 to 3.
ROLES, BLANK = "suax", "0123"
#: In place of blank and repeated turns, which must be deleted.
MUST_GO = "-"


def edits_of(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """All edits in a state before a turn: (letter, cost, turns read, next state), by letter."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, NEXT[state])]
    if turn != MUST_GO:
        extra = CUT_OFF if turn.isupper() else 0
        after = FOLLOWS.get(turn.lower(), {}).get(state)
        if after is not None:
            found.append(("K", KEEP + extra, 1, after))
        found.append(("R", RENAME + extra, 1, NEXT[state]))
    return found


def solve_block(turns: str, end_prices: tuple[int, ...]) -> tuple[tuple[int, ...], list]:
    """Price of each state before ``turns``, and the edits and last state from each.

    ``end_prices`` holds the price of each state after them.
    """
    end = len(turns)
    arcs = {(i, q): [(letter, cost, (i + step, after))
                     for letter, cost, step, after in edits_of(turn, q)]
            for i, turn in enumerate(turns) for q in range(4)}
    price = dict.fromkeys(arcs, 0) | {(end, q): p for q, p in enumerate(end_prices)}
    for state in range(4):
        path = [(0, state)]
        while path[-1][0] < end:
            node = path[-1]
            least, after = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)

    # A tight arc may lead to a node whose price is still too low; from there no tight arcs
    # reach the end.
    reaches = {(end, q) for q in range(4)}
    for i in reversed(range(end)):
        for node in sorted(((i, q) for q in range(4)), key=price.get):
            if any(price[node] == cost + price[to] and to in reaches for _, cost, to in arcs[node]):
                reaches.add(node)
    ways = []
    for state in range(4):
        node, letters = (0, state), ""
        while node[0] < end:
            letter, node = next((letter, to) for letter, cost, to in arcs[node]
                                if price[node] == cost + price[to] and to in reaches)
            letters += letter
        ways.append((letters, node[1]))
    return tuple(price[0, q] for q in range(4)), ways


def cheapest_edits(turns: str, solve: Callable = solve_block) -> tuple[str, int]:
    """The first of the cheapest edits of a conversation in alphabetical order, and their cost."""
    prices, total, blocks = END_PRICES, 0, []
    for first in reversed(range(0, len(turns), BLOCK)):
        prices, ways = solve(turns[first:first + BLOCK], prices)
        # Only differences matter, and equal blocks are then solved once.
        low = min(prices)
        total, prices = total + low, tuple(p - low for p in prices)
        blocks.append(ways)
    cost, state, letters = total + prices[START], START, []
    for ways in reversed(blocks):
        piece, state = ways[state]
        letters.append(piece)
    return "".join(letters) + END_EDITS[state], cost


def scripts(edits: str, turns: str) -> list[str]:
    """What becomes of each turn: one string a turn, one letter for each turn written.

    ``K`` is the turn itself, ``U`` and ``A`` the turn as user and assistant, ``u`` and ``a``
    an inserted turn. Turns inserted at the end belong to the last one.
    """
    out, piece, state, at = [], "", START, 0
    for letter in edits:
        if letter == "K":
            state = FOLLOWS[turns[at].lower()][state]
        elif letter != "D":
            state = NEXT[state]
        if letter == "I":
            piece += "ua"[state == ASSISTANT]
            continue
        out.append(piece + {"K": "K", "D": "", "R": "UA"[state == ASSISTANT]}[letter])
        piece, at = "", at + 1
    if piece:
        out[-1] += piece
    return out


PLAN = ("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, scripts array<array<string>>")


def plan_one(codes: str, contents: list[int], solve: Callable = solve_block) -> tuple:
    """The fields of ``PLAN`` for one conversation, from its turns' codes and content hashes."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for code, content in zip(codes, contents):
        fault = ("blank" if code in BLANK else "duplicate" if content in seen
                 else "truncated" if code.isupper() else None)
        if fault:
            faults[fault] += 1
        turns.append(MUST_GO if fault in ("blank", "duplicate") else code)
        seen.add(content)
    initials = [ROLES[BLANK.index(c)] if c in BLANK else c.lower() for c in codes]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    audit, cost = cheapest_edits("".join(turns), solve)
    return *faults.values(), illegal, cost, audit, scripts(audit, turns)


def _plan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Plan conversations that come as lists of spans; scripts come back by span too."""
    solve = lru_cache(50_000)(solve_block)
    names = [field.split()[0] for field in PLAN.split(", ")]
    for codes, contents in batches:
        rows = []
        for spans, hashes in zip(codes, contents):
            *plan, ways = plan_one("".join(spans), hashes.tolist(), solve)
            ends = list(accumulate(map(len, spans)))
            rows.append((*plan, [ways[a:b] for a, b in zip([0, *ends], ends)]))
        yield pd.DataFrame(rows, columns=names)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with code, content hash, span and place in the span, by turn number.

    Turns without a number come first; those with equal numbers go by role and content.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                        text.alias("text"))
    rows = rows.withColumns({"span": F.floor(F.col("turn") / SPAN),
                             "content": F.xxhash64("role", "text"),
                             "code": _code(F.col("role"), F.col("text"))})
    order = Window.partitionBy("conv_id", "span").orderBy("turn", "role", "content")
    return rows.withColumn("place", F.row_number().over(order))


def _code(role: Column, text: Column) -> Column:
    """One letter for role and state of a turn, see ``ROLES``."""
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    letters = (F.when(last == "", F.lit(BLANK)).when(last.isin(*".!?"), F.lit(ROLES))
               .otherwise(F.lit(ROLES.upper())))
    return F.substring(letters, kind, F.lit(1))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (conv_id, turn, role, text).

    One row a conversation: ``gaps`` (missing turn numbers), the counts, ``cost`` and ``audit``
    of ``PLAN``, and ``spans`` with what becomes of each turn. A turn's first fault counts:
    blank (null too), duplicate (role and text seen earlier), truncated (the last character is
    not one of ``.!?``). Turns without a conversation id are one conversation, other columns
    are ignored, and an empty table gives no rows. Only codes and hashes of turns are gathered
    by conversation, texts are not.
    """
    spans = _in_order(turns).groupBy("conv_id", "span").agg(
        F.sort_array(F.collect_list(F.struct("place", "code", "content"))).alias("t"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).cast("bigint").alias("numbers"))
    spans = spans.select("conv_id", "low", "high", "numbers", F.struct(
        "span", F.array_join("t.code", "").alias("codes"), F.col("t.content").alias("contents"))
        .alias("s"))
    whole = spans.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("s")).alias("s"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    planned = whole.select("conv_id", "gaps", "s.span", pandas_udf(_plan, PLAN)(
        "s.codes", F.flatten("s.contents")).alias("p"))
    return planned.select("conv_id", "gaps", "p.blank", "p.duplicate", "p.truncated", "p.illegal",
                          "p.cost", "p.audit",
                          F.arrays_zip("span", F.col("p.scripts").alias("scripts")).alias("spans"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits in ``plans``, with inserted turns.

    Sort by ``conv_id``, ``span``, ``place`` and ``part`` to read them in order.
    """
    steps = plans.select("conv_id", F.explode("spans").alias("s")).select(
        F.col("conv_id").alias("_conv"), F.col("s.span").alias("_span"), "s.scripts")
    rows = _in_order(turns).join(steps, F.col("conv_id").eqNullSafe(F.col("_conv"))
                                 & F.col("span").eqNullSafe(F.col("_span")))
    written = F.split(F.element_at("scripts", F.col("place")), "")
    rows = rows.select("conv_id", "span", "place", "role", "text",
                       F.posexplode(F.filter(written, lambda c: c != "")).alias("part", "way"))
    way = F.col("way")
    return rows.select("conv_id", "span", "place", "part", F.when(way == "K", F.col("role"))
                       .when(F.lower(way) == "u", "user").otherwise("assistant").alias("role"),
                       F.when(way.isin("K", "U", "A"), F.col("text")).otherwise("").alias("text"))


def digests(rows: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the turns of each conversation, as lines ``role:text``.

    ``rows`` are those of :func:`repaired_turns`. Lines are joined by newlines and hashed as
    they come, so a conversation is never held in memory.
    """
    names = ["conv_id", "sha256"]

    def run(batches):
        current, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        ids.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type),
                                              pa.array(sums, pa.string())], names)
            id_type = batch.schema.field(0).type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], id_type),
                                              pa.array([digest.hexdigest()])], names)

    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "span", "place", "part"]
    return (rows.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
            .mapInArrow(run, f"conv_id {kind}, sha256 string"))
