"""Simulated readings as a distributed, reproducible table.

Every sensor starts near 60 degrees (normal, standard deviation 20) and
takes one standard-normal step per tick (one second).  Randomness is a hash
of (seed, sensor, tick) turned into normals by the Box-Muller transform, so
the same parameters always give the same rows, on any number of tasks.  The
walk is a running sum per sensor over ticks, computed by the chunked
ordered scan, so a long walk never sits in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordered import Chunks, Prefix, ordered_scan

TWO_POW_53 = float(2 ** 53)
# ticks of one sensor generated by one task
TICKS_PER_RANGE = 1_000_000


def _uniform(seed: int, key: Column, tick: Column, stream: int) -> Column:
    """A uniform number in (0, 1) from 53 bits of a hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, tick, F.lit(stream)), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)


def hashed_normal(seed: int, key: Column, tick: Column) -> Column:
    """A standard normal number determined by (seed, key, tick)."""
    u1 = _uniform(seed, key, tick, 1)
    u2 = _uniform(seed, key, tick, 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_readings(sensors: DataFrame, ticks: int, t0_ms: int, seed: int = 0, id_col: str = "id",
                      start_mean: float = 60.0, start_sd: float = 20.0) -> DataFrame:
    """One row per distinct sensor id of ``sensors`` and tick 1..``ticks``:
    id, tick, ts = t0_ms + (tick - 1) * 1000, temperature."""
    ids = sensors.select(F.col(id_col).alias("id")).distinct()
    width = min(ticks, TICKS_PER_RANGE)
    n_ranges = max(1, -(-ticks // width))
    ranges = ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(n_ranges - 1))).alias("_r"))
    ranges = ranges.repartition("id", "_r")
    lo = F.col("_r") * width + 1
    hi = F.least(F.lit(ticks), (F.col("_r") + 1) * width)
    rows = ranges.select("id", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("tick"))
    steps = rows.withColumn("_step", hashed_normal(seed, F.col("id"), F.col("tick")))
    chunk = Chunks(F.floor((F.col("tick") - 1) / width).cast("long"))
    walked = ordered_scan(steps, ["id"], "tick", prefix={"_walk": Prefix("sum", "_step")}, chunking=chunk)
    start = F.lit(start_mean) + F.lit(start_sd) * hashed_normal(seed, F.col("id"), F.lit(0).cast("long"))
    return walked.select("id", "tick", (F.lit(t0_ms) + (F.col("tick") - 1) * 1000).alias("ts"),
                         (start + F.col("_walk")).alias("temperature"))
