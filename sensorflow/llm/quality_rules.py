"""Quality rules as a ledger of failure bits.

Every rule looks at each document once.  The ledger keeps what was measured
and one bit per rule that failed.  Policies are versioned sets of rules, so a
change of policy, or the question what one rule costs, needs no second look at
the texts: both are answered from the bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import let, read, words

# Abusive words by language, whole or as word beginnings; learned from labelled texts.
INSULTS = {"en": ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]}
INSULT_BEGINNINGS = {"de": ["achkeit", "achlich"], "es": ["boco", "bomente"], "fr": ["réeux", "réê"]}
LETTER = r"[\p{L}\p{M}]"


@dataclass(frozen=True)
class Rule:
    """``fails`` turns a function from measurement name to column into a condition."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]


# The position of a rule is its bit; append new rules at the end.
RULES = (
    Rule("few_words", lambda m: m("n_words") < 20),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
    Rule("symbols", lambda m: 100 * m("n_symbols") > 5 * m("word_chars")),
    Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 30 * m("n_words"))),
    Rule("insults", lambda m: (m("n_insults") > 0) & (100 * m("n_insults") >= m("n_letter_words"))),
)
BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-2", tuple(r.name for r in RULES))


def mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the policy's rules."""
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def repeated_words(tokens: Column, width: int = 8) -> Column:
    """How many words stand in a ``width``-word window that the text has twice or more.

    Windows are compared by 64-bit hashes.  Texts without a repeated window,
    the usual case, end after one pass; for others the sorted hashes give the
    repeated windows, and each adds the words that the one before left open.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def same(other: Column, entry: Column) -> Column:
            return F.coalesce(other["h"] == entry["h"], F.lit(False))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda e, j: same(F.get(s, j - 1), e) | same(F.get(s, j + 1), e))
            return F.sort_array(F.transform(twice, lambda e: e["at"]))

        first = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            let(ranked, starts), first,
            lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    def count(w: Column) -> Column:
        # single elements, as slice() would copy the whole array for each window
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(w) <= width, 0).otherwise(some)

    return let(tokens, count)


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; all zero for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_class(characters: str) -> Column:
        return F.when(text.rlike(characters), F.length(text) - F.length(F.regexp_replace(text, characters, ""))).otherwise(0)

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"),
                        F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("chars"))

    def insults(lower: Column) -> Column:
        # plain searches first: few texts need the regular expression
        whole, begin = sum(INSULTS.values(), []), sum(INSULT_BEGINNINGS.values(), [])
        present = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(w)) for w in whole + begin])
        pattern = rf"(?<!{LETTER})(?:(?:{'|'.join(whole)})(?!{LETTER})|{'|'.join(begin)})"
        return F.when(present, F.regexp_count(lower, F.lit(pattern))).otherwise(0)

    return {
        "words": let(words(text), of_words),
        "lines": let(with_word, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unique"))),
        "n_symbols": of_class("[#*$%&|<>]+"),
        "n_capitals": of_class(r"\p{Lu}+"),
        "n_insults": let(F.lower(text), insults),
        "n_letter_words": F.regexp_count(text, F.lit(f"{LETTER}++")),
    }


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Each row of ``docs`` with struct ``measured`` and bits ``failed`` (columns of these names are replaced).

    Null and empty texts count as texts without words, and fail the rule on
    few words.  Repeated rows stay.
    """
    kept = docs.drop("measured", "failed")
    m = F.struct(*[c.alias(name) for name, c in measurements(F.col(text)).items()])
    flat = let(m, lambda x: F.struct(
        x["words"]["n"].cast("long").alias("n_words"), x["words"]["chars"].cast("long").alias("word_chars"),
        x["n_symbols"].cast("long").alias("n_symbols"),
        (x["lines"]["n"] - x["lines"]["unique"]).cast("long").alias("n_dup_lines"),
        x["words"]["repeated"].cast("long").alias("n_repeat_words"), x["lines"]["n"].cast("long").alias("n_lines"),
        x["n_capitals"].cast("long").alias("n_capitals"), x["n_insults"].cast("long").alias("n_insults"),
        x["n_letter_words"].cast("long").alias("n_letter_words")))

    def bits(x: Column) -> Column:
        total = F.lit(0).cast("long")
        for i, rule in enumerate(rules):
            total = total + F.when(rule.fails(lambda name: x[name]), F.lit(1 << i)).otherwise(0)
        return F.struct(x.alias("measured"), total.alias("failed"))

    both = kept.withColumn("_ledger", let(flat, bits))
    return both.select(*[F.col(f"`{c}`") for c in kept.columns], "_ledger.measured", "_ledger.failed")


def rejected(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) != 0


def ablation(entries: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    Rows are first counted by their bits, so what is expanded per rule has at
    most one row for each combination of failures.
    """
    combos = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy, rules))).alias("bits")).count()
    names = [r.name for r in rules]
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit"))
                               for n in policy.rules]))
    return (combos.select("bits", "count", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0))
                 .alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measurements and verdict of every document."""
    entries = ledger(read(spark, base, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", rejected(BASE).alias("base_failed"), (~rejected(STANDARD)).alias("kept"),
        F.col("failed").alias("failed_rules"))
