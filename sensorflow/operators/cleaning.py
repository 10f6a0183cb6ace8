"""Readings cleaned for analysis: one spelling per sensor, every reading once, single false temperatures replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import Chunks, History, chunks, ordered_scan

# all characters that are white space in Unicode, and the byte-order mark
BLANKS = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]))
LATEST = 2**63 - 1


def clean_id(id_: str | Column) -> Column:
    """A sensor's id without white space at its ends, A to Z in lower case."""
    return F.translate(F.trim(id_, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_readings(readings: DataFrame, jump: float = 10.0, chunking: Chunks | None = None) -> DataFrame:
    """Finite readings, each once: seq (the lowest), id, ts, raw_temperature and temperature.

    Per sensor in order of ts and seq, a temperature that lies ``jump`` or more from the median of five, its own and two on
    either side, is replaced by that median; the first and last two are never.

    Each reading is judged when the second one after it is read, from the four before that one.  Two marks behind every
    sensor's last reading let the last two through.  ``chunking`` follows ts.
    """
    t = F.col("temperature")
    finite = readings.filter(~F.isnan(t) & (F.abs(t) != float("inf")))
    # 0.0 and -0.0 are equal, and so one reading
    once = finite.groupBy(clean_id("id").alias("id"), "ts", "temperature").agg(F.min("seq").alias("seq"))
    marks = once.select("id").distinct().select("id", F.lit(LATEST).alias("ts"), F.lit(None).cast("double").alias("temperature"),
                                                F.explode(F.array(F.lit(LATEST - 1), F.lit(LATEST))).alias("seq"))
    rows = once.unionByName(marks)
    scanned = ordered_scan(rows, ["id"], ["ts", "seq"], history={"_four": History(F.struct("seq", "ts", "temperature"), 4)},
                           chunking=chunking or chunks(once, "ts", "id"))
    five = F.array_sort(F.array_append(F.transform("_four", lambda r: r["temperature"]), t))
    judged = scanned.filter(F.size("_four") >= 2).select(
        "id", F.get("_four", F.size("_four") - 2).alias("r"), F.when((F.size("_four") == 4) & t.isNotNull(), five[2]).alias("median"))
    raw = F.col("r.temperature")
    return judged.select("r.seq", "id", "r.ts", raw.alias("raw_temperature"),
                         F.when(F.abs(raw - F.col("median")) >= jump, F.col("median")).otherwise(raw).alias("temperature"))


def alarm_limits(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Per sensor, its number of ``readings``, and the temperatures at or below which ``share`` and all but ``share`` of them lie.

    Limits are temperatures of the sensor, off by one reading in ten thousand at most.
    """
    limits = F.percentile_approx("temperature", [share, 1 - share], 10_000)
    return cleaned.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), limits.alias("l")).select(
        "id", "readings", F.col("l")[0].alias("alarm_low"), F.col("l")[1].alias("alarm_high"))
