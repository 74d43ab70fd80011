"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assignments to password-like names, access keys and long
hexadecimal numbers. Two character Markov models, one of secrets and one of ordinary
identifiers, judge other long strings: one is reported if its characters are likelier
to follow each other in secrets. All of it is built from column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern of each kind; a match of ``assign`` also needs a value of six characters.
PATTERNS = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)"
              r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Characters that the models tell apart; any other counts as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1
IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}"
#: Strings that can hold a random one, and the pieces of them between slashes.
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"
PIECE = r"[A-Za-z0-9+_=-]{20,}"

SPAN = "struct<start:int,kind:string,end:int,value:string>"


def with_value(value: Column, use) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into blocks, about as many as a block has items."""
    def cut(a: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(a))).cast("int")
        return F.when(F.size(a) > 0, F.transform(
            F.sequence(F.lit(0), F.size(a) - 1, width), lambda k: F.slice(a, k + 1, width)))

    return F.coalesce(with_value(items, cut), F.array())


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as an array of (start, kind, end, value), positions in code points.

    The pieces between matches and the matches alternate, so lengths add up to positions.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        piece["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            piece["match"].isNotNull(), F.concat(acc["found"], F.array(span)))
            .otherwise(acc["found"]).alias("found"))

    def join(acc: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (acc["at"] + s["start"]).alias("start"), s["kind"].alias("kind"),
            (acc["at"] + s["end"]).alias("end"), s["value"].alias("value")))
        return F.struct((acc["at"] + block["at"]).alias("at"),
                        F.concat(acc["found"], F.array(moved)).alias("found"))

    # Every step copies the list it adds to, so lists are kept short: first within blocks.
    found = F.aggregate(
        F.transform(in_blocks(pieces), lambda block: F.aggregate(block, start, step)),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found")),
        join, lambda a: F.flatten(a["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_value(match: Column) -> Column:
    """The value in a match of ``assign``."""
    return F.regexp_extract(match, PATTERNS["assign"], 2)


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, leftmost and without overlaps within a kind."""
    found = {kind: matches(text, pattern, kind) for kind, pattern in PATTERNS.items()}
    assign = F.filter(found["assign"], lambda s: F.length(secret_value(s["value"])) >= 6)
    return F.concat(assign, found["access"], found["hex"])


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Training rows ``(value, secret)`` from texts.

    Values that the patterns find are secrets. All other strings of at least twelve
    identifier characters are ordinary.
    """
    source = F.col(f"`{text}`")
    values = {kind: F.regexp_extract_all(source, F.lit(p), F.lit(2 if kind == "assign" else 0))
              for kind, p in PATTERNS.items()}
    none = F.array().cast("array<string>")
    found = F.concat(*[F.when(source.rlike(PATTERNS[k]), v).otherwise(none)
                       for k, v in values.items()])
    ordinary = F.filter(F.regexp_extract_all(source, F.lit(IDENTIFIER), F.lit(0)), lambda v: ~(
        v.rlike(PATTERNS["assign"]) | v.rlike(PATTERNS["access"]) | v.rlike(PATTERNS["hex"])))
    both = docs.select(F.filter(found, lambda v: F.length(v) >= 6).alias("secret"),
                       ordinary.alias("ordinary"))
    tagged = F.concat(
        F.transform("secret", lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))),
        F.transform(F.array_except("ordinary", "secret"),
                    lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))))
    return both.select(F.explode(tagged).alias("row")).select("row.*")


def states(value: Column) -> Column:
    """Number of each character in the alphabet, from 1; 0 for one outside it."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def state_pairs(value: Column, use) -> Column:
    """``use(a, b)`` for each two neighbouring characters, as their numbers."""
    return with_value(states(value), lambda s: F.zip_with(
        F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1), use))


def train(samples: DataFrame, random_share: float = 0.5, ordinary_share: float = 0.02) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, row by row.

    ``samples`` has ``value`` and ``secret``. Pairs are counted in Spark; at most one
    count for each pair and label comes to the driver. Each model is
    mixed with a share of the uniform one; that of secrets is large, because a random
    string can hold any pair. Characters that ordinary strings never had say nothing. Nor do
    slashes: any two names can meet at one in a path.
    Without samples all are 0.
    """
    pairs = (samples.filter(F.length("value") > 1)
             .select("secret", F.explode(state_pairs(F.col("value"), lambda a, b: F.struct(
                 a.alias("a"), b.alias("b")))).alias("pair"))
             .groupBy("secret", "pair.a", "pair.b").count())
    uniform = {True: random_share, False: ordinary_share}
    counts = {True: {}, False: {}}
    for row in pairs.filter("secret is not null").collect():
        counts[row["secret"]][row["a"], row["b"]] = row["count"]
    known = {c for pair in counts[False] for c in pair} - {ALPHABET.index("/") + 1}
    ratio = []
    for a in range(STATES):
        total = {k: sum(c.get((a, b), 0) for b in range(STATES)) for k, c in counts.items()}
        for b in range(STATES):
            chance = {k: uniform[k] / STATES + (1 - uniform[k]) * (
                c.get((a, b), 0) / total[k] if total[k] else 1 / STATES)
                for k, c in counts.items()}
            ratio.append(math.log(chance[True] / chance[False]) if {a, b} <= known else 0.0)
    return ratio


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier a value's characters follow each other in secrets (logarithm)."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(state_pairs(value, lambda a, b: a * STATES + b), F.lit(0.0),
                       lambda total, pair: total + F.get(table, pair))


def random_part(span: Column, model: list[float], least_ratio: float) -> Column:
    """The span of those neighbouring pieces between slashes that together look most random.

    A secret can hold slashes and can also stand in a path, whose names are left out here.
    Pieces of up to three characters tell little and stay with a random neighbour.
    """
    zero = F.lit(0.0)
    first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("begin"), zero.alias("sum"),
                     zero.alias("best"), F.lit(0).alias("start"), F.lit(0).alias("end"))

    def step(acc: Column, piece: Column) -> Column:
        size = F.length(piece)
        gain = likelihood_ratio(piece, model) - least_ratio * size
        run = F.struct(
            F.when(acc["sum"] < 0, acc["at"]).otherwise(acc["begin"]).alias("begin"),
            (F.greatest(acc["sum"], zero) + with_value(gain, lambda g: F.when(
                size < 4, F.greatest(g, zero)).otherwise(g))).alias("sum"))
        return with_value(run, lambda r: F.struct(
            (acc["at"] + size + 1).alias("at"), r["begin"].alias("begin"), r["sum"].alias("sum"),
            F.greatest(acc["best"], r["sum"]).alias("best"),
            F.when(r["sum"] >= acc["best"], r["begin"]).otherwise(acc["start"]).alias("start"),
            F.when(r["sum"] >= acc["best"], acc["at"] + size).otherwise(acc["end"]).alias("end")))

    return with_value(F.aggregate(F.split(span["value"], "/"), first, step), lambda p: F.struct(
        (span["start"] + p["start"]).alias("start"), span["kind"].alias("kind"),
        (span["start"] + p["end"]).alias("end"),
        F.substring(span["value"], p["start"] + 1, p["end"] - p["start"]).alias("value")))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text",
                 least_ratio: float = 0.7) -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end, value) by start, to every row.

    Kinds are those of the patterns and ``random``: a string of at least twenty
    identifier characters or slashes, letters and digits among them, whose ratio is at
    least ``least_ratio`` for each character and that overlaps no other span. Ends are
    exclusive. A null or empty text has no secrets.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    mixed = r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])"
    looks_random = lambda s: s["value"].rlike("^" + mixed) & (
        likelihood_ratio(s["value"], model) >= least_ratio * F.length(s["value"]))

    overlap = lambda a, b: (b["start"] < a["end"]) & (a["start"] < b["end"])

    def apart(spans: Column, taken: str) -> Column:
        # Whole blocks are passed over if nothing in them can overlap.
        reach = F.transform(in_blocks(F.col(taken)), lambda block: F.struct(
            F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"),
            block.alias("spans")))
        return with_value(reach, lambda blocks: F.filter(spans, lambda r: ~F.exists(
            blocks, lambda b: overlap(r, b) & F.exists(b["spans"], lambda s: overlap(r, s)))))

    parts = F.filter(
        F.transform(matches(source, RANDOM, "random"),
                    lambda s: random_part(s, model, least_ratio)),
        lambda s: (F.length(s["value"]) >= 20) & looks_random(s))
    # A path can hold more than one secret; the others are found piece by piece.
    pieces = F.filter(matches(source, PIECE, "random"), looks_random)
    kinds = F.array(*map(F.lit, PATTERNS))
    order = lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("rank"),
                               s.alias("span"))
    return (docs.withColumn("_base_", base_spans(source))
            .withColumn("_found_", F.concat("_base_", apart(parts, "_base_")))
            .withColumn("_found_", F.concat("_found_", apart(pieces, "_found_")))
            .withColumn("secrets", F.transform(F.array_sort(F.transform("_found_", order)),
                                               lambda s: s["span"]))
            .drop("_base_", "_found_"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark."""
    def mask(acc: Column, block: Column) -> Column:
        """Add the text up to the end of a block of spans, masked."""
        begin = acc["at"]
        end = F.greatest(begin, F.array_max(block["end"]))

        def within(piece: Column) -> Column:
            def step(done: Column, s: Column) -> Column:
                gap = F.substring(piece, done["at"] - begin + 1, s["start"] - done["at"])
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
                    s["start"] < done["at"], done["out"]).otherwise(
                    F.concat(done["out"], gap, F.lit(mark))).alias("out"))

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("out")), step)

        masked = with_value(F.substring(text, begin + 1, end - begin), within)
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(masked["out"])).alias("out"))

    # Every step copies what it adds to and counts from the start of its string, so both are
    # kept short: a block of spans works on its own piece of the text.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(
        in_blocks(spans), start, mask, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(
            text, a["at"] + 1, F.length(text))))).otherwise(text)
