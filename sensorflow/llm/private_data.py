"""Personal data in texts: exact patterns, and a classifier trained by weak labelers.

E-mail and IP addresses, card and phone numbers have patterns of their own, and keys of well-known services a fixed
beginning and length.  What else may be private is a candidate on which labelers vote: account, social security and
local phone numbers, names with a title, and opaque strings.  They look at its format, a list of known beginnings, the words
before it, and its make-up.  Expectation-maximisation estimates how far each labeler can be trusted, and with
these soft labels a logistic classifier is trained that decides on each candidate.  Both only need how often each
combination of votes occurs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import let, read

KINDS = ["email", "ip", "card", "phone"]
# Possessive and anchored at the start of a run, so that no text takes quadratic time.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "phone": "+"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# What else may be private.  Keys have beginnings and lengths of their own and are always private; labelers judge the rest.
KEY = (r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}+|AIza[A-Za-z0-9_-]{35}|sk-[A-Za-z0-9_-]{20,}+"
       r"|xox[abprs]-[A-Za-z0-9-]{10,}+|eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
SHAPES = {
    "secret": KEY,
    "iban": r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "phone": r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}",
    "name": r"(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20\p{Lu}[\p{L}'-]++(?:\x20\p{Lu}[\p{L}'-]++)?",
}
OPAQUE = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"
CANDIDATE = rf"(?<![A-Za-z0-9])(?<![0-9][.-])(?:{'|'.join(SHAPES.values())}|{OPAQUE})(?![A-Za-z0-9]|-[0-9])"
HINT = r"[0-9]|(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20"  # no text without it holds a candidate
FORMATS = r"^(?:[0-9]{14,19}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"
DATE = "^(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"  # a long number that begins with one is a time or a version
BEGINNINGS = ["34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"]  # of card numbers
NAMES = (r"(?i)(?:token|secret|password|passwd|pwd|key|card|account|iban|ssn|social\x20security|phone|tel|call|fax|mobile|contact)"
         r"(?:\x20(?:number|no\.?|is|at))*[\x20\"']{0,2}[=:]?[\x20\"']{0,2}$")
HARMLESS = r"(?i)(?:version|page|chapter|isbn|doi|build|revision|model|product|sku|slug)[\x20:=.#]{0,3}$"
CONTEXT = 32  # characters before a candidate that a labeler sees
LABELERS = 4


def running_sum(lengths: Column) -> Column:
    """Sums up to each entry, in groups of about the root of the array's size, as appending copies an array."""

    def sums(values: Column, first: Column) -> Column:
        def add(acc: Column, v: Column) -> Column:
            return let(acc["at"] + v, lambda at: F.struct(at.alias("at"), F.concat(acc["all"], F.array(at)).alias("all")))
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, start, add, lambda acc: acc["all"])

    def grouped(x: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(x))).cast("int")
        groups = F.transform(F.sequence(F.lit(0), F.ceil(F.size(x) / width).cast("int") - 1),
                             lambda g: F.slice(x, g * width + 1, width))

        def total(group: Column) -> Column:
            return F.aggregate(group, F.lit(0), lambda a, v: a + v)

        return let(groups, lambda gs: let(sums(F.transform(gs, total), F.lit(0)), lambda ends: F.flatten(
            F.transform(gs, lambda g, i: sums(g, F.coalesce(F.get(ends, i - 1), F.lit(0)))))))

    return F.when(F.size(lengths) == 0, F.array().cast("array<int>")).otherwise(let(lengths, grouped))


def matches(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``: ``start``, ``end`` (exclusive, in characters), ``value`` and the text ``before``."""

    def located(both: Column) -> Column:
        pieces, values = both["pieces"], both["values"]
        steps = F.transform(values, lambda v, i: F.length(F.get(pieces, i)) + F.length(v))
        return let(running_sum(steps), lambda ends: F.transform(values, lambda v, i: F.struct(
            (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
            F.right(F.get(pieces, i), F.lit(CONTEXT)).alias("before"))))

    return let(F.struct(F.split(text, pattern, -1).alias("pieces"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")), located)


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return let(digits, lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))


SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def pattern_spans(text: Column) -> Column:
    """Spans of the four kinds with a pattern, by start, then kind."""

    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        found = F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
        present = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
        return F.when(present, found).otherwise(F.array().cast(SPAN))

    return F.sort_array(F.concat(*[of_kind(i, kind) for i, kind in enumerate(KINDS)]))


def candidates(text: Column, known: Column) -> Column:
    """What may be private outside the ``known`` spans: its kind, whether it is ``certain``, and the labelers' votes (1
    private, -1 harmless, 0 unsure)."""

    def vote(m: Column) -> Column:
        value, before = m["value"], m["before"]
        kind = F.coalesce(*[F.when(value.rlike(f"^(?:{shape})$"), F.lit(kind)) for kind, shape in SHAPES.items()],
                          F.when(value.rlike("^[0-9]+$"), F.lit("card")), F.lit("secret"))
        shaped = reduce(lambda a, b: a | b, [value.rlike(f"^(?:{shape})$") for shape in SHAPES.values()])
        started = value.rlike("^[0-9]+$") & reduce(lambda a, b: a | b, [value.startswith(p) for p in BEGINNINGS])
        # words run together with numbers have letters of one case beyond F, and few digits
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        worded = value.rlike("[G-Zg-z]") & (value.rlike("^[a-z0-9]+$") | value.rlike("^[A-Z]?[a-z0-9]+$") | value.rlike("^[A-Z0-9]+$")) \
            & (3 * digits <= F.length(value))
        plain = F.size(F.array_distinct(F.split(value, ""))) < 5
        votes = F.array(
            F.when(shaped | value.rlike(FORMATS) & ~value.rlike(DATE), 1).otherwise(-1), F.when(started, 1).when(value.rlike(DATE), -1).otherwise(0),
            F.when(before.rlike(NAMES), 1).when(before.rlike(HARMLESS), -1).otherwise(0),
            F.when((worded | plain) & ~shaped, -1).otherwise(1))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), kind.alias("kind"), value.rlike(f"^(?:{KEY})$").alias("certain"),
                        votes.alias("votes"))

    free = F.filter(matches(text, CANDIDATE),
                    lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,certain:boolean,votes:array<int>>>")
    return F.when(text.rlike(HINT), F.transform(free, vote)).otherwise(none)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a combination of votes means private, by expectation-maximisation.

    The share of private candidates and what each labeler says of either class are estimated in turn.  A labeler counts as right
    more often than not: ten votes that say so are added to what it says, so the classes cannot change places.
    """
    belief = {v: 0.9 if sum(v) > 0 else 0.1 for v in counts}
    for _ in range(rounds):
        mass = {c: sum(n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items()) for c in (0, 1)}
        says = {(c, i, x): (1 + 10 * (x == 2 * c - 1) + sum(n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items() if v[i] == x))
                / (13 + mass[c]) for c in (0, 1) for i in range(LABELERS) for x in (-1, 0, 1)}
        for v in counts:
            odds = [math.log(1 + mass[c]) + sum(math.log(says[c, i, x]) for i, x in enumerate(v)) for c in (0, 1)]
            belief[v] = 1 / (1 + math.exp(max(-500, min(500, odds[0] - odds[1]))))
    return belief


def train(counts: dict[tuple[int, ...], int], steps: int = 2000) -> list[float]:
    """Weights of the votes and a constant, by logistic regression on the estimated labels.

    Without data every vote weighs 1.  A weight is never negative and the constant never positive, so a
    vote for private cannot speak against it, and nothing is private without one.
    """
    belief, total, weights = reliabilities(counts), sum(counts.values()), [1.0] * LABELERS + [0.0]
    for _ in range(steps if counts else 0):
        slope = [0.05 * (w - start) for w, start in zip(weights, [1.0] * LABELERS + [0.0])]
        for v, n in counts.items():
            x = [*v, 1]
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - belief[v]
            slope = [s + n / total * error * b for s, b in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
        weights = [*[max(0.1, w) for w in weights[:-1]], min(0.0, weights[-1])]
    return weights


def learn(docs: DataFrame, text: str = "text") -> list[float]:
    """The classifier's weights, from how often each combination of votes occurs in ``docs``: at most 3 ** LABELERS rows."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    opaque = docs.filter(content.rlike(CANDIDATE)).select(F.explode(candidates(content, F.array().cast(SPAN))).alias("c"))
    return train({tuple(r[0]): r[1] for r in opaque.groupBy("c.votes").count().collect()})


def find_private(docs: DataFrame, text: str = "text", learned: list[float] | None = None) -> DataFrame:
    """Each row of ``docs`` with ``base_spans`` and ``spans`` (columns of these names are replaced).

    Both are arrays by start; ``spans`` adds keys of known formats and what the classifier accepts.  Its weights are ``learned``, for results
    that depend on a text alone, or else come from ``docs``.  Null texts count as empty.
    """
    kept = docs.drop("base_spans", "spans")
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    *weights, constant = learned or learn(docs, text)

    def accepted(c: Column) -> Column:
        return c["certain"] | (reduce(lambda a, b: a + b, [F.get(c["votes"], i) * F.lit(w) for i, w in enumerate(weights)]) + constant > 0)

    def with_added(base: Column) -> Column:
        added = F.transform(F.filter(candidates(content, base), accepted), lambda c: F.struct(
            c["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")))
        return F.struct(base.alias("base"), F.sort_array(F.concat(base, added)).alias("all"))

    found = kept.withColumn("_found", let(pattern_spans(content), with_added))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], F.col("_found.base").alias("base_spans"),
                        F.col("_found.all").alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of spans that overlap, the first names them."""

    def add(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        new = F.concat(acc["out"], F.array(between, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] < acc["at"], acc["out"]).otherwise(new).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, start, add, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_private(read(spark, base, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
