"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from feedloom.llm import conversations as C

_random = random.Random(4)


def brute(turns: str) -> tuple[int, str]:
    """Least (cost, letters) over all edits, from the rules alone."""
    @cache
    def best(at, written, inserted):
        found = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", written):
            found.append((0, ""))
        if not re.fullmatch("s?(ua)*u?", written):
            return (10**9, "")
        go = lambda letter, cost, a, w, i=0: (lambda r: found.append((r[0] + cost, letter + r[1])))(
            best(a, w, i))
        if inserted < 2:
            for role in "ua":
                go("I", 3, at, written + role, inserted + 1)
        if at < len(turns):
            turn = turns[at]
            go("D", 4, at + 1, written)
            if turn != "-":
                extra = 3 if turn.isupper() else 0
                if turn.lower() in "sua":
                    go("K", extra, at + 1, written + turn.lower())
                for role in "ua":
                    go("R", 3 + extra, at + 1, written + role)
        return min(found, default=(10**9, ""))
    return best(0, "", 0)


@pytest.mark.parametrize("size", range(6))
def test_edits_are_the_cheapest_and_first_by_letter(size):
    for _ in range(60):
        turns = "".join(_random.choices("suaxSUAX-ua", k=size))
        cost, letters = brute(turns)
        assert C.cheapest_edits(turns) == (letters, cost), turns


def test_blocks_do_not_change_the_result(monkeypatch):
    long = ["".join(_random.choices("suaxSUAX-uaua", k=40)) for _ in range(30)]
    found = [C.cheapest_edits(turns) for turns in long]
    for block in (1, 3, 40):
        monkeypatch.setattr(C, "BLOCK", block)
        assert [C.cheapest_edits(turns) for turns in long] == found


def expected(turns):
    """Plan and repaired lines of one conversation in plain Python; turns are in order."""
    faults, codes, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for role, text in turns:
        visible = re.sub("[ \t-\r]+", "", text or "")
        initial = role[:1] if role and role[0] in "sua" else "x"
        if not visible or (role, text) in seen:
            codes += "-"
            faults["duplicate" if visible else "blank"] += 1
        elif visible[-1] in ".!?":
            codes += initial
        else:
            codes += initial.upper()
            faults["truncated"] += 1
        seen.add((role, text))
    cost, audit = brute(codes)
    lines, at, last = [], 0, None
    for letter in audit:
        follows = "assistant" if last == "user" else "user"
        if letter in "KR":
            last = turns[at][0] if letter == "K" else follows
            lines.append(f"{last}:{turns[at][1]}")
        if letter == "I":
            last = follows
            lines.append(f"{last}:")
        at += letter != "I"
    return (*faults.values(), cost, audit), "\n".join(lines)


@pytest.mark.parametrize("span", [256, 2])
def test_repair_of_a_table(spark, monkeypatch, span):
    monkeypatch.setattr(C, "SPAN", span)
    texts = ["Hello there.", "How are you?", "Well", "", None, "cut of", "Fine! ", "\t\n"]
    roles = ["user", "assistant", "system", "tool", None]
    talks = {k: [(_random.choice(roles[:2] * 3 + roles), _random.choice(texts))
                 for _ in range(_random.randint(1, 5))] for k in range(40)}
    rows = [(k, n * 2 if k % 3 else n, role, text, "x") for k, talk in talks.items()
            for n, (role, text) in enumerate(talk)]
    _random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, span string")
    plans = C.plan_repairs(turns).checkpoint()
    found = {r.conv_id: r for r in plans.collect()}
    sums = {r.conv_id: r.sha256 for r in C.digests(C.repaired_turns(turns, plans)).collect()}
    assert found.keys() == talks.keys()
    for key, talk in talks.items():
        r = found[key]
        counts, text = expected(talk)
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit) == counts, talk
        assert r.gaps == (len(talk) - 1 if key % 3 else 0)
        assert sums.get(key) == (hashlib.sha256(text.encode()).hexdigest() if text else None), talk


def test_odd_tables(spark):
    schema = "conv_id string, turn long, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert C.repaired_turns(empty, C.plan_repairs(empty)).count() == 0
    turns = spark.createDataFrame([(None, None, "user", "Hi."), (None, 4, "assistant", "Yes."),
                                   (None, None, "user", "Hi."), (None, 7, "user", "a " * 100_000),
                                   ("b", None, None, None)], schema)
    plans = C.plan_repairs(turns)
    rows = {r.conv_id: r for r in plans.collect()}
    assert (rows[None].audit, rows[None].duplicate, rows[None].gaps) == ("KDKD", 1, 2)
    assert (rows["b"].audit, rows["b"].blank, rows["b"].gaps) == ("D", 1, 0)
    kept = C.repaired_turns(turns, plans).orderBy("span", "place", "part").collect()
    assert [(r.role, r.text) for r in kept] == [("user", "Hi."), ("assistant", "Yes.")]
