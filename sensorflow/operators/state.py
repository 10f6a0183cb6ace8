"""Keyed running state expressed as batch operators.

Each function returns, for every input row, the value the keyed state would
hold after that row.  They are the batch forms (and test oracles) of the
stateful streaming operators in ``sensorflow.streaming.stateful``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import History, Prefix, chunks, ordered_scan, segment_scan


def keyed_running_count(readings: DataFrame, key: str = "id", order: str = "seq", chunking=None) -> DataFrame:
    """seq, id and n = 1, 2, 3, ... per key in arrival order."""
    return ordered_scan(readings, [key], order, prefix={"n": Prefix("count")}, chunking=chunking).select(
        order, key, "n")


def default_bucket(buckets: int) -> Callable[[Column], Column]:
    """A fixed bucket function of seq: a hash of seq modulo ``buckets``."""
    if buckets == 1:
        return lambda seq: F.lit(0)
    return lambda seq: F.pmod(F.xxhash64(seq), F.lit(buckets)).cast("int")


def bucket_running_count(readings: DataFrame, buckets: int = 1, bucket_of: Callable[[Column], Column] | None = None,
                         order: str = "seq", chunking=None) -> DataFrame:
    """Running count of rows per bucket, whatever their key.

    With one bucket this is the running count of the whole stream.  Returns
    seq, bucket, n; the greatest n per bucket sums to the row count.
    """
    bucket_of = bucket_of or default_bucket(buckets)
    tagged = readings.select(order, bucket_of(F.col(order)).cast("int").alias("bucket"))
    return ordered_scan(tagged, ["bucket"], order, prefix={"n": Prefix("count")}, chunking=chunking).select(
        order, "bucket", "n")


def keyed_history(readings: DataFrame, k: int = 10, key: str = "id", order: str = "seq",
                  value: str = "temperature", chunking=None) -> DataFrame:
    """seq, id and ``history``: the values of the key's previous ``k`` rows, oldest first."""
    return ordered_scan(readings, [key], order, history={"history": History(value, k)}, chunking=chunking).select(
        order, key, "history")


def keyed_map_state(log: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Apply each key's log of ``put`` / ``remove`` changes in order; return
    its final map (id, settings).

    Only the last valid change of every (key, name) matters, so this is two
    partially aggregated ``groupBy`` steps, not a replay: a put leaves the
    value (null included), a remove or no change leaves nothing.  Other op
    values are ignored; names compare exactly.  Keys whose log holds no live
    entry get an empty map.
    """
    valid = F.col("op").isin("put", "remove")
    last = log.groupBy(key, "name").agg(F.max(F.struct(
        F.when(valid, F.col(order)).alias("o"), F.col("op").alias("op"), F.col("value").alias("value"))).alias("_l"))
    live = F.when((F.col("_l.o").isNotNull()) & (F.col("_l.op") == "put"), F.struct(
        F.col("name").alias("key"), F.col("_l.value").alias("value")))
    per_key = last.groupBy(key).agg(F.collect_list(live).alias("_e"))
    return per_key.select(key, F.map_from_entries(
        F.col("_e").cast("array<struct<key:string,value:double>>")).alias("settings"))


def setting_history(log: DataFrame) -> DataFrame:
    """The periods in which each setting (id, name) kept one value, from the log of changes in order of seq.

    A put of the same value (nulls and NaN alike), a remove of what is not set and other op values change nothing.
    Returns seq of the put that began the period, id, name, value, valid_from, and valid_to, null while it lasts.
    """
    changes = Window.partitionBy("id", "name").orderBy("seq")
    state = F.when(F.col("op") == "put", F.struct(F.col("value").alias("value")))
    valid = log.filter(F.col("op").isin("put", "remove")).withColumn("_state", state)
    changed = valid.withColumn("_before", F.lag("_state").over(changes)).filter(~F.col("_state").eqNullSafe(F.col("_before")))
    ended = changed.withColumn("valid_to", F.lead("set_at").over(changes))
    return ended.filter("op = 'put'").select("seq", "id", "name", "value", F.col("set_at").alias("valid_from"), "valid_to")


def keyed_reduce_reset(readings: DataFrame, gap: int = 60, key: str = "id", order: str = "seq",
                       chunking=None) -> DataFrame:
    """Running maximum temperature per key that starts afresh at every new segment.

    A reading starts a segment when it is the key's first or its ts differs
    from the previous reading's by more than ``gap`` seconds either way.
    Returns seq, id, segment (1, 2, ...) and seg_max.
    """
    def apart(before: Column, ts: Column) -> Column:
        # a difference beyond 64 bits is null
        return F.coalesce(~F.try_subtract(ts, before).between(-gap, gap), F.lit(True))

    cut = chunking or chunks(readings, order, key)
    return segment_scan(readings, key, order, "ts", apart, cut, best="temperature").select(
        order, key, "segment", F.col("segment_best").alias("seg_max"))
