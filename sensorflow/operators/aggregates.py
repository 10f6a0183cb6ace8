"""Word counts, rolling per-sensor aggregates and changelogs.

Totals use ``groupBy`` with map-side partial aggregation, so a hot key is
pre-aggregated in every task before the shuffle.  Running values per key use
``ordered_scan``, which splits each key's sequence into bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_dropping_trailing
from ..plans.ordered import Prefix, ordered_scan

# occurrences of one word expanded per task when emitting running counts
RUNNING_COUNT_CHUNK = 1_000_000


def tokenize_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the line split at every single space U+0020.

    Tabs and other white space stay inside tokens; empty tokens before or
    between spaces count, empty tokens at the end are dropped; an empty line
    gives one empty token, a line of only spaces none.
    """
    return lines.select(*keep, F.posexplode(split_dropping_trailing(line_col, " ")).alias("pos", "word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Total occurrences of every word: (word, n)."""
    return tokenize_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame) -> DataFrame:
    """In which files and on which lines each word stands: word, file, n (its occurrences there) and lines, ascending.

    A word is a longest run of letters, combining marks and digits.  Each character counts as its simple lower-case form: a capital sigma
    gives the same small one at the end of a word, and a dotted capital I a plain i.
    """
    lowered = F.lower(F.translate("line", "\u03a3\u0130", "\u03c3i"))
    found = lines.select("file", "line_no", F.explode(F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))).alias("word"))
    return found.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("line_no")).alias("lines"))


def running_word_count(lines: DataFrame, line_col: str = "line", chunk: int = RUNNING_COUNT_CHUNK) -> DataFrame:
    """One row per word occurrence with that word's running count: (word, n).

    A word seen k times yields exactly n = 1..k, whatever the order of lines,
    so the totals are expanded rather than sorted.  Frequent words are
    expanded in ranges of ``chunk`` spread over tasks.
    """
    totals = word_count(lines, line_col)
    ranges = totals.select("word", "n", F.explode(F.sequence(F.lit(0), ((F.col("n") - 1) / chunk).cast("long")))
                           .alias("r"))
    ranges = ranges.repartition("word", "r")
    lo = F.col("r") * chunk + 1
    hi = F.least(F.col("n"), (F.col("r") + 1) * chunk)
    return ranges.select("word", F.explode(F.sequence(lo, hi)).alias("n"))


def rolling_max_reading(readings: DataFrame, key: str = "id", order: str = "seq", chunking=None) -> DataFrame:
    """For every reading, the reading with its key's highest temperature so far.

    Ties keep the earlier reading; NaN ranks above every number.
    Returns seq, id, max_seq, max_ts, max_temperature.
    """
    best = F.struct(F.col("temperature").alias("t"), (-F.col(order)).alias("neg_seq"),
                    F.col(order).alias("s"), F.col("ts").alias("ts"))
    scanned = ordered_scan(readings, [key], order, prefix={"_best": Prefix("max", best)}, chunking=chunking)
    return scanned.select(order, key, F.col("_best.s").alias("max_seq"), F.col("_best.ts").alias("max_ts"),
                          F.col("_best.t").alias("max_temperature"))


def rolling_reduce_reading(readings: DataFrame, key: str = "id", order: str = "seq", chunking=None) -> DataFrame:
    """For every reading: its own ts and its key's highest temperature so far
    (NaN from the first NaN on).  Returns seq, id, ts, max_temperature."""
    scanned = ordered_scan(readings, [key], order, prefix={"max_temperature": Prefix("max", "temperature")},
                           chunking=chunking)
    return scanned.select(order, key, "ts", "max_temperature")


def count_avg(readings: DataFrame, key: str = "id", count_name: str = "count",
              avg_name: str = "avgTemp", temp_col: str = "temperature") -> DataFrame:
    """Per key: number of readings and mean temperature (NaN if any is NaN)."""
    return readings.groupBy(key).agg(F.count(key).alias(count_name), F.avg(temp_col).alias(avg_name))


def count_avg_changelog(readings: DataFrame, key: str = "id", order: str = "seq", chunking=None) -> DataFrame:
    """The per-key (cnt, avgTemp) result as a retract/add changelog.

    A key's first reading adds its result; every later reading retracts the
    previous result and adds the new one, so k readings give 2k - 1 messages.
    Returns seq, is_add, id, cnt, avgTemp.
    """
    scanned = ordered_scan(readings, [key], order, prefix={
        "cnt": Prefix("count"),
        "_sum": Prefix("sum", "temperature"),
        "_sum_before": Prefix("sum", "temperature", inclusive=False),
    }, chunking=chunking)
    add = scanned.select(order, F.lit(True).alias("is_add"), key, "cnt",
                         (F.col("_sum") / F.col("cnt")).alias("avgTemp"))
    retract = scanned.filter(F.col("cnt") > 1).select(
        order, F.lit(False).alias("is_add"), key, (F.col("cnt") - 1).alias("cnt"),
        (F.col("_sum_before") / (F.col("cnt") - 1)).alias("avgTemp"))
    return add.unionByName(retract)


def latest_per_key(df: DataFrame, key: str, value: str, order_cols: list[str]) -> DataFrame:
    """Per key, ``value`` of the row that is greatest in ``order_cols``.

    One partially aggregated ``groupBy``: each task reduces its own rows of
    a hot key to one before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(key).agg(F.max_by(F.col(value), order).alias(value))
