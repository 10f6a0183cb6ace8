"""Watermarks, lateness classes and windows that fire again for late rows.

In arrival order, the watermark before a reading is the greatest event time
of all earlier readings (of any key) minus a delay.  With ``last`` the final
millisecond of the reading's window and ``L`` the allowed lateness:

* ``on_time`` when there is no watermark yet or ``wm < last``;
* ``late`` when ``last <= wm < last + L``: the window fires again at once;
* ``too_late`` otherwise: the reading goes to the side output only.

Lateness belongs to the window, not to the reading's own time.  The
watermark is a running maximum over the whole table in arrival order, which
``ordered_scan`` computes in bounded chunks (per-chunk maxima, a prefix over
the small chunk table, then a join back), never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import Prefix, ordered_scan
from .windows import coldest_key, window_end, window_start

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def to_ms(ts: str | Column) -> Column:
    """Epoch seconds in milliseconds, as a decimal that holds any 64-bit number of seconds."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("decimal(20,0)") * F.lit(1000)


def with_watermark_ms(readings: DataFrame, delay_ms: int = 2000, order: str = "seq", chunking=None,
                      earlier: int | None = None) -> DataFrame:
    """Add ``wm_ms``, a decimal: the greatest event time (ts * 1000) among all
    earlier readings, minus ``delay_ms``; null for the first reading.
    ``earlier`` is the greatest ts of readings that came before the table."""
    scanned = ordered_scan(readings, [], order, prefix={
        "_max_before": Prefix("max", "ts", inclusive=False)}, chunking=chunking)
    greatest = F.greatest("_max_before", F.lit(earlier).cast("long"))
    return scanned.withColumn("wm_ms", to_ms(greatest) - F.lit(delay_ms)).drop("_max_before")


def classify_lateness(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
                      order: str = "seq", chunking=None, earlier: int | None = None) -> DataFrame:
    """Add window_start, wm_ms and ``class`` (on_time, late, too_late) to every reading."""
    marked = with_watermark_ms(readings, delay_ms, order, chunking, earlier)
    last = to_ms("ts") + (F.lit(size) - F.pmod("ts", F.lit(size))) * 1000 - 1
    wm = F.col("wm_ms")
    cls = (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
           .when(wm < last + lateness_ms, F.lit(LATE))
           .otherwise(F.lit(TOO_LATE)))
    return marked.withColumn("window_start", window_start("ts", size)).withColumn("class", cls)


def lateness_classes(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
                     chunking=None) -> DataFrame:
    """seq, id, ts, window_start and class of every reading."""
    return classify_lateness(readings, size, delay_ms, lateness_ms, chunking=chunking).select(
        "seq", "id", "ts", "window_start", "class")


def late_rows(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
              chunking=None) -> DataFrame:
    """The readings that come too late for their window, columns unchanged."""
    classed = classify_lateness(readings, size, delay_ms, lateness_ms, chunking=chunking)
    return classed.filter(F.col("class") == TOO_LATE).select(*readings.columns)


def coldest_with_lateness(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
                          key: str = "id", chunking=None, classed: DataFrame | None = None) -> DataFrame:
    """Every emission of the coldest reading per key and event-time window.

    Emission 0 is the on-time result over the window's on-time readings.  Each
    late reading joins its window and emits at once the coldest reading
    included so far (emission = its rank among the window's late readings).
    too_late readings emit nothing (see ``late_rows``).
    Returns id, window_start, window_end, emission, seq, ts, temperature.
    """
    if classed is None:
        classed = classify_lateness(readings, size, delay_ms, lateness_ms, chunking=chunking)
    on_time = (classed.filter(F.col("class") == ON_TIME)
               .groupBy(key, "window_start").agg(F.min(coldest_key()).alias("_c")))
    late = classed.filter(F.col("class") == LATE)
    late_run = ordered_scan(late, [key, "window_start"], "seq", prefix={
        "emission": Prefix("count"), "_run": Prefix("min", coldest_key())}, chunking=chunking)
    joined = late_run.join(on_time.withColumnRenamed("_c", "_on"), [key, "window_start"], "left")
    late_out = joined.select(key, "window_start", F.col("emission").cast("int").alias("emission"),
                             F.least(F.col("_on"), F.col("_run")).alias("_c"))
    first = on_time.select(key, "window_start", F.lit(0).alias("emission"), "_c")
    out = first.unionByName(late_out)
    return out.select(key, "window_start", window_end(size), "emission",
                      "_c.seq", "_c.ts", "_c.temperature")


def coldest_final(readings: DataFrame, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
                  key: str = "id", chunking=None) -> DataFrame:
    """The last emission per window: coldest of its on_time and late readings,
    too_late ones left out.  Returns id, window_start, window_end, seq, ts, temperature."""
    classed = classify_lateness(readings, size, delay_ms, lateness_ms, chunking=chunking)
    kept = classed.filter(F.col("class") != TOO_LATE)
    agg = kept.groupBy(key, "window_start").agg(F.min(coldest_key()).alias("_c"))
    return agg.select(key, "window_start", window_end(size),
                      "_c.seq", "_c.ts", "_c.temperature")


def watermark_ascending(readings: DataFrame, order: str = "seq", chunking=None) -> DataFrame:
    """For input expected in event-time order: the watermark is the greatest
    earlier event time minus 1 ms, and a reading is behind it when its own
    event time is not above it.  Returns seq, id, wm_ms (null if 64 bits cannot
    hold it), behind."""
    marked = with_watermark_ms(readings, 1, order, chunking)
    behind = F.col("wm_ms").isNotNull() & (to_ms("ts") <= F.col("wm_ms"))
    return marked.select(order, "id", F.col("wm_ms").try_cast("long").alias("wm_ms"), behind.alias("behind"))


def watermark_delays(readings: DataFrame, size: int = 15, lateness_s: int = 60, chunking=None) -> DataFrame:
    """What each watermark delay of whole seconds would cost.

    One row per delay that some reading needs to be on time: delay_s, the ``readings`` that need exactly it, and how many of all
    would be on_time and too_late under it.
    """
    marked = with_watermark_ms(readings, 0, chunking=chunking)
    end = F.col("ts").cast("decimal(20,0)") + F.lit(size) - F.pmod("ts", F.lit(size))
    # with the greatest earlier event time g, a window ending at e is on time under a delay of more than g - e seconds and a millisecond
    behind = (F.col("wm_ms") / 1000).cast("decimal(20,0)") - end + 1
    needed = F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).cast("decimal(20,0)").alias("delay_s")
    counts = marked.groupBy(needed).agg(F.count(F.lit(1)).alias("readings"))
    # one row per second of delay, so a single task can add them up
    upward = Window.orderBy("delay_s")
    on_time = F.sum("readings").over(upward.rowsBetween(Window.unboundedPreceding, 0))
    later = F.sum("readings").over(upward.rangeBetween(lateness_s + 1, Window.unboundedFollowing))
    return counts.select("delay_s", "readings", on_time.alias("on_time"), F.coalesce(later, F.lit(0)).alias("too_late"))
