"""Time, count, sliding and session windows per sensor.

Time windows are epoch-aligned and half-open, ``[start, start + size)``;
empty windows emit nothing.  Event-time windows work on ``ts`` in epoch
seconds with integer arithmetic (``pmod`` rounds down for negative times);
processing-time windows use Spark's ``window`` over the arrival clock.
Window aggregates are plain grouped aggregates, so a hot sensor is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import Chunks, History, Prefix, chunks, ordered_scan, segment_scan


def window_start(ts: str | Column, size: int) -> Column:
    """Start of the ``size``-second window holding ``ts`` (epoch seconds); null if 64 bits cannot hold it."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.try_subtract(ts, F.pmod(ts, F.lit(size)))


def window_end(size: int) -> Column:
    """End of the ``size``-second window at column window_start; null if 64 bits cannot hold it."""
    return F.try_add(F.col("window_start"), F.lit(size)).alias("window_end")


def coldest_key(temp: str = "temperature", seq: str = "seq", ts: str = "ts") -> Column:
    """Ordering struct for 'coldest reading': lowest temperature, then lowest
    seq.  NaN orders above every number, so it wins only when all are NaN."""
    return F.struct(F.col(temp).alias("temperature"), F.col(seq).alias("seq"), F.col(ts).alias("ts"))


def coldest_per_window(readings: DataFrame, size: int = 15, key: str = "id") -> DataFrame:
    """Per key and event-time window, the reading with the lowest temperature.

    Returns id, window_start, window_end (epoch seconds), seq, ts, temperature.
    """
    start = window_start("ts", size)
    agg = readings.groupBy(F.col(key), start.alias("window_start")).agg(F.min(coldest_key()).alias("_c"))
    return agg.select(key, "window_start", window_end(size),
                      "_c.seq", "_c.ts", "_c.temperature")


def processing_window(clock: str = "arrived_at", size: str = "15 seconds") -> Column:
    """Processing-time window struct (start, end) of the arrival clock."""
    return F.window(F.col(clock), size)


def window_counts(readings: DataFrame, size: str = "15 seconds", clock: str = "arrived_at",
                  key: str = "id") -> DataFrame:
    """Readings per key and processing-time window: id, window_start, window_end, count."""
    agg = readings.groupBy(F.col(key), processing_window(clock, size).alias("w")).agg(
        F.count(F.lit(1)).alias("count"))
    return agg.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def window_end_counts(readings: DataFrame, size: str = "15 seconds", clock: str = "arrived_at",
                      key: str = "id") -> DataFrame:
    """Per key and processing-time window: id, window_end_ms (epoch ms), count."""
    agg = readings.groupBy(F.col(key), processing_window(clock, size).alias("w")).agg(
        F.count(F.lit(1)).cast("int").alias("count"))
    return agg.select(key, F.unix_millis(F.col("w.end")).alias("window_end_ms"), "count")


def window_sum_first(readings: DataFrame, size: str = "15 seconds", clock: str = "arrived_at",
                     key: str = "id") -> DataFrame:
    """Per key and processing-time window: the sum of temperatures, with seq
    and ts of the window's first reading (lowest seq)."""
    first = F.min(F.struct(F.col("seq").alias("seq"), F.col("ts").alias("ts")))
    agg = readings.groupBy(F.col(key), processing_window(clock, size).alias("w")).agg(
        first.alias("_f"), F.sum("temperature").alias("temperature"))
    return agg.select(key, F.col("w.start").alias("window_start"), "_f.seq", "_f.ts", "temperature")


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return total / F.size(arr)


def count_window_average(readings: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                         order: str = "seq", chunking=None) -> DataFrame:
    """On every ``slide``-th reading of a key, the mean of its last ``size``
    readings (fewer at the start).  Returns id, n, seq, avg_temp."""
    scanned = ordered_scan(readings, [key], order, prefix={"n": Prefix("count")},
                           history={"_prev": History("temperature", size - 1)}, chunking=chunking)
    emit = scanned.filter(F.col("n") % slide == 0)
    window_vals = F.concat(F.col("_prev"), F.array(F.col("temperature")))
    return emit.select(key, "n", order, _mean(window_vals).alias("avg_temp"))


def count_window_tumbling(readings: DataFrame, size: int = 10, key: str = "id", order: str = "seq",
                          chunking=None) -> DataFrame:
    """Mean temperature of each complete group of ``size`` consecutive readings
    of a key; an incomplete last group emits nothing.
    Returns id, g, first_seq, last_seq, avg_temp."""
    scanned = ordered_scan(readings, [key], order, prefix={"n": Prefix("count")}, chunking=chunking)
    grouped = scanned.withColumn("g", ((F.col("n") - 1) / size).cast("long")).groupBy(key, "g").agg(
        F.count(F.lit(1)).alias("_k"), F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
        F.avg("temperature").alias("avg_temp"))
    return grouped.filter(F.col("_k") == size).drop("_k")


def sliding_window_avg(readings: DataFrame, size: int = 15, slide: int = 5, key: str = "id") -> DataFrame:
    """Count and mean temperature per key in overlapping event-time windows
    of ``size`` seconds starting every ``slide`` seconds.
    Returns id, window_start, window_end, count, avg_temp."""
    # a start that 64 bits cannot hold is null
    last = window_start("ts", slide)
    starts = F.array_distinct(F.array(*[F.try_subtract(last, F.lit(back)) for back in range(0, size, slide)]))
    exploded = readings.select(key, "temperature", F.explode(starts).alias("window_start"))
    agg = exploded.groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("count"),
                                                    F.avg("temperature").alias("avg_temp"))
    return agg.select(key, "window_start", window_end(size), "count", "avg_temp")


def session_window_count(readings: DataFrame, gap: int = 60, key: str = "id", chunking: Chunks | None = None) -> DataFrame:
    """Per key, sessions of readings sorted by ts: a new session starts where
    ts exceeds the previous ts by more than ``gap`` seconds.
    Returns id, session_start (first ts), session_end (last ts + gap; null if 64 bits cannot hold it), count.
    ``chunking`` follows ts.
    """
    def apart(before: Column, ts: Column) -> Column:
        # a difference beyond 64 bits is null
        return F.coalesce(F.try_subtract(ts, before) > gap, F.lit(True))

    tagged = segment_scan(readings.select(key, "ts"), key, "ts", "ts", apart, chunking or chunks(readings, "ts", key))
    agg = tagged.groupBy(key, "segment").agg(F.min("ts").alias("session_start"), F.max("ts").alias("_last"),
                                             F.count(F.lit(1)).alias("count"))
    return agg.select(key, "session_start", F.try_add("_last", F.lit(gap)).alias("session_end"), "count")
