"""Allow and block rules on URLs, found by hashed host and path expressions.

A URL is expanded into every suffix of its host, each with every folder its
path lies in.  A rule is stored under the expression of its own host and
folder.  The two meet in an equi-join on the first bytes of the expressions'
digests; the full digest and the rule's whole path confirm a hit, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import lower_ascii, read

# (verdict, host, path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SHORT = 8  # hexadecimal digits of the digest that the join compares


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules (verdict, host, path) with the digest of their host and folder."""
    host = lower_ascii(F.col("host"))
    return rules.select(
        F.sha2(F.concat(host, _folder(F.col("path"))), 256).alias("rule_digest"),
        F.struct(F.length(F.concat(host, "path")).alias("length"), F.length(host).alias("host_length"),
                 F.concat(host, "path").alias("rule"), F.col("verdict"), F.col("path").alias("rule_path")).alias("hit"))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Each row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    A rule fits its host and all its subdomains where the URL's path starts
    with the rule's; the longest rule wins, then the one with the longer host.
    Without a rule, ``rule`` is null and ``verdict`` the default.  Null URLs and those
    without ``://`` have an empty host and path, and no rule.  Repeated rows
    stay.
    """
    table = rule_table(rules).withColumn("short", F.substring("rule_digest", 1, SHORT))
    # no rule reaches deeper than the deepest one: one row of two numbers
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                        F.max(F.size(F.split("path", "/")) - 1).alias("folders")).first()
    n_labels, n_folders = deepest["labels"] or 0, deepest["folders"] or 0
    kept = urls.drop("host", "path", "rule", "verdict")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
                       host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                       F.monotonically_increasing_id().alias("at"))

    labels, folders = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(n_labels))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(folders) - 1, F.lit(n_folders))),
                        lambda n: F.concat(F.array_join(F.slice(folders, 1, n), "/"), F.lit("/")))
    none = F.array().cast("array<string>")
    usable = F.size(folders) > 1
    expressions = F.when(usable & F.lit(n_labels > 0 and n_folders > 0), F.flatten(F.transform(
        hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))).otherwise(none)
    expanded = rows.select("row", "host", "path", "at", F.explode_outer(expressions).alias("digest"))

    fits = (F.substring("digest", 1, SHORT) == F.col("short"))
    met = expanded.join(table, fits, "left")
    confirmed = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("hit.rule_path"))
    best = (met.groupBy("at").agg(F.first("row").alias("row"), F.first("host").alias("host"),
                                  F.first("path").alias("path"), F.max(F.when(confirmed, F.col("hit"))).alias("hit")))
    return best.select(*[F.col("row")[c].alias(c) for c in kept.columns], "host", "path", F.col("hit.rule").alias("rule"),
                       F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    judged = judge(read(spark, base, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
