"""Alerts and timers per sensor.

* ``jump_alerts``: a reading differs from the key's previous one by at least
  a threshold.
* ``rising_alerts``: a rise starts a processing-time timer, a fall cancels
  it, expiry raises an alert.
* ``processing_timers`` / ``event_timers``: every reading registers one timer
  per key and instant; all of them fire eventually.

Comparisons follow IEEE rules: any comparison with NaN is false (Spark's
own ordering puts NaN above every number, so it is guarded explicitly).
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import CHUNK, Chunks, History, Prefix, chunks, ordered_scan, segment_scan

# The smallest positive double: the "last value" a key starts from in the
# rising alert, so a first reading above zero counts as a rise.
SMALLEST_POSITIVE_DOUBLE = sys.float_info.min * sys.float_info.epsilon


def _ieee_gt(a: Column, b: Column) -> Column:
    return (a > b) & ~F.isnan(a) & ~F.isnan(b)


def jump_alerts(readings: DataFrame, threshold: float = 10.0, key: str = "id", order="seq",
                keep: tuple[str, ...] = ("seq",), chunking=None, chunk_on: str | None = None) -> DataFrame:
    """One row per reading whose temperature differs from its key's previous
    reading by ``threshold`` or more: ``keep`` columns, id, last_temp, temp.

    ``order`` is a column name or a list of names (unique within a key).
    """
    scanned = ordered_scan(readings, [key], order, history={"_prev": History("temperature", 1)},
                           chunking=chunking, chunk_on=chunk_on)
    last = F.get("_prev", 0)
    diff = F.col("temperature") - last
    alert = last.isNotNull() & ~F.isnan(diff) & (F.abs(diff) >= F.lit(threshold))
    return scanned.filter(alert).select(*keep, key, last.alias("last_temp"), F.col("temperature").alias("temp"))


def rising_alerts(readings: DataFrame, interval_s: int = 10, clock: str = "arrived_at", key: str = "id",
                  order: str = "seq", initial: float = SMALLEST_POSITIVE_DOUBLE, chunking=None) -> DataFrame:
    """Alerts when a key's temperature rises and does not fall again within
    ``interval_s`` seconds of the clock.

    Per key hold ``last`` (starting at ``initial``) and at most one pending
    deadline.  For each reading: a pending deadline earlier than its clock
    fires; then a strict rise with nothing pending sets deadline = clock +
    interval, a strict fall cancels the pending deadline; then last = value.
    At the end every pending deadline fires.  Returns id, alert_time, interval_s.

    Plan: one ordered scan gives the previous value, hence the rises and falls of each chunk of a key, which are folded where
    they lie.  Ordinary keys have one chunk.  Between the chunks of a hot key only the pending deadline
    passes, so for each chunk ``_passed_on`` first tells which deadline leaves it for every one that may enter, and
    a walk along these small tables gives each chunk its own.  A sensor that never falls is thus spread over tasks like any other.
    The clock must not decrease in arrival order within a key.
    """
    cut, interval = chunking or chunks(readings, order, key), interval_s * 1_000_000
    prev = ordered_scan(readings, [key], order, history={"_prev": History("temperature", 1)}, chunking=cut, keep_chunk=True)
    last, t = F.coalesce(F.get("_prev", 0), F.lit(initial)), F.col("temperature")
    event = F.struct(F.col(order).alias("place"), F.unix_micros(clock).alias("at"), _ieee_gt(last, t).alias("fall"))
    changed = prev.filter(_ieee_gt(t, last) | _ieee_gt(last, t))
    # already partitioned by key and chunk: the events of a chunk gather without a shuffle
    events = changed.groupBy(key, CHUNK).agg(F.sort_array(F.collect_list(event)).alias("_events"))

    times = F.transform("_events", lambda e: e["at"]), F.transform("_events", lambda e: e["fall"])
    passed = events.filter(cut.hot_rows([key])).select(key, F.col(CHUNK).alias("chunk"), _passed_on(interval)(*times).alias("p"))
    walk = F.udf(_entering, "array<struct<chunk:long,entering:long,last:boolean>>", useArrow=True)
    walked = passed.groupBy(key).agg(walk(F.sort_array(F.collect_list(F.struct("chunk", "p.fell", "p.starts", "p.leaves")))).alias("w"))
    entering = walked.select(F.col(key).alias("_key"), F.inline("w"))
    joined = events.join(entering, (F.col(key) == F.col("_key")) & (F.col(CHUNK) == F.col("chunk")), "left")
    fired = F.explode(_fired("_events", F.col("entering"), F.coalesce("last", F.lit(True)), interval))
    return joined.select(key, fired.alias("_at")).select(key, F.timestamp_micros("_at").alias("alert_time"), F.lit(interval_s).alias("interval_s"))


def _fired(events: str, entering: Column, ends: Column, interval: int) -> Column:
    """The deadlines that fire among sorted ``events``, given the one pending before them; one still pending fires if
    the key ``ends`` with them."""
    def step(state: Column, event: Column) -> Column:
        pending, at = state["pending"], event["at"]
        fires = F.coalesce(pending < at, F.lit(False))
        after = F.when(event["fall"], F.lit(None)).when(pending.isNull() | fires, at + interval).otherwise(pending)
        return F.struct(after.cast("long").alias("pending"),
                        F.when(fires, F.array_append(state["fired"], pending)).otherwise(state["fired"]).alias("fired"))

    start = F.struct(entering.cast("long").alias("pending"), F.array().cast("array<long>").alias("fired"))
    return F.aggregate(events, start, step, lambda s: F.when(ends & s["pending"].isNotNull(), F.array_append(s["fired"], s["pending"]))
                       .otherwise(s["fired"]))


def _passed_on(interval: int):
    """Which deadline leaves a chunk, for each that may enter it.

    After a fall none is left of what entered.  In a chunk that only rises, the first rise after the entering deadline starts the next
    one, so the result depends on which rise that is: one within an interval of the first, or the one behind them.
    """
    @F.pandas_udf("fell boolean, starts array<long>, leaves array<long>")
    def passed_on(times: pd.Series, falls: pd.Series) -> pd.DataFrame:
        rows = []
        for at, fall in zip(times, falls):
            fallen = np.flatnonzero(np.asarray(fall, bool))
            rises = np.asarray(at, np.int64)[fallen[-1] + 1 if len(fallen) else 0:]
            following, leaves = np.searchsorted(rises, rises + interval, side="right"), rises + interval
            for i in range(len(rises) - 1, -1, -1):
                if following[i] < len(rises):
                    leaves[i] = leaves[following[i]]
            kept = slice(0, 1 if len(fallen) or not len(rises) else following[0] + 1)
            rows.append((bool(len(fallen)), rises[kept], leaves[kept]))
        return pd.DataFrame(rows, columns=["fell", "starts", "leaves"])

    return passed_on


def _entering(passed: list[dict]) -> list[tuple[int, int | None, bool]]:
    """The deadline that enters each chunk of a key, walking along what its chunks pass on."""
    pending, found = None, []
    for i, chunk in enumerate(passed):
        found.append((chunk["chunk"], pending, i == len(passed) - 1))
        if chunk["fell"] or pending is None:
            pending = chunk["leaves"][0] if len(chunk["leaves"]) else None
        elif (start := bisect_right(chunk["starts"], pending)) < len(chunk["starts"]):
            pending = chunk["leaves"][start]
    return found


def processing_timers(readings: DataFrame, delay_ms: int = 1000, clock: str = "arrived_at",
                      key: str = "id") -> DataFrame:
    """Every distinct (id, fire_time): each reading registers a timer at its
    clock truncated to the millisecond plus ``delay_ms``; all timers fire."""
    fire = F.timestamp_millis(F.unix_millis(F.col(clock)) + F.lit(delay_ms))
    return readings.select(key, fire.alias("fire_time")).distinct()


def event_timers(readings: DataFrame, delay_s: int = 10, key: str = "id") -> DataFrame:
    """Every distinct (id, fire_ms): each reading registers an event-time timer
    at (ts + delay_s) * 1000; all fire once the watermark passes or input ends.
    ``fire_ms`` is null where 64 bits cannot hold it."""
    fire_ms = F.try_multiply(F.try_add(F.col("ts"), F.lit(delay_s)), F.lit(1000))
    return readings.select(key, fire_ms.alias("fire_ms")).distinct()


def limit_alerts(readings: DataFrame, settings: DataFrame, name: str = "alarm_high", default: float = 30.0) -> DataFrame:
    """Readings above their sensor's own limit as the settings log had it when they arrived: seq, arrived_at, id, temperature, limit.

    Of the changes of setting ``name`` up to a reading's arrival, the one with the highest seq decides.  Removed, null
    and missing limits are ``default``.  Both tables are put in one order of time, changes first, and scanned once.
    """
    put = F.when(F.col("op") == "put", F.col("value"))
    changes = settings.filter((F.col("name") == name) & F.col("op").isin("put", "remove") & F.col("set_at").isNotNull()
                              & F.col("id").isNotNull())
    changes = changes.select("id", (2 * F.unix_micros("set_at")).alias("_at"), F.struct("seq", put.alias("value")).alias("_change"))
    timed = readings.select("id", (2 * F.unix_micros("arrived_at") + 1).alias("_at"), "seq", "arrived_at", "temperature")
    both = timed.unionByName(changes, allowMissingColumns=True)
    scanned = ordered_scan(both, ["id"], "_at", prefix={"_newest": Prefix("max", "_change")})
    limit = F.coalesce("_newest.value", F.lit(default))
    above = ~F.isnan("temperature") & ~F.isnan("limit") & (F.col("temperature") > F.col("limit"))
    return scanned.filter("_change is null").select("seq", "arrived_at", "id", "temperature", limit.alias("limit")).filter(above)


def incidents(alerts: DataFrame, gap_s: int = 60, chunking: Chunks | None = None) -> DataFrame:
    """Alerts of a sensor that follow each other within ``gap_s`` seconds, as one incident.

    ``alerts`` has id, ``at`` (epoch microseconds) and kind: jump, limit or rising.  Returns id, started_at, ended_at and the
    number of alerts of each kind.  ``chunking`` follows ``at``.
    """
    def apart(before: Column, at: Column) -> Column:
        return at - before > gap_s * 1_000_000

    grouped = segment_scan(alerts, "id", "at", "at", apart, chunking or chunks(alerts, "at", "id")).groupBy("id", "segment").agg(
        F.timestamp_micros(F.min("at")).alias("started_at"), F.timestamp_micros(F.max("at")).alias("ended_at"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_alerts") for kind in ("jump", "limit", "rising")])
    return grouped.drop("segment")
