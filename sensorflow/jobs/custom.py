"""Jobs that plug caller code into per-sensor processing, and the reading generator.

The example functions here are the ones the jobs run by default; callers
pass their own to the operators in ``sensorflow.operators.custom``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..operators import custom
from ..operators.windows import processing_window
from ..sources.generator import generate_readings as generate
from ..sources.tables import load
from .common import reading_table, seq_chunking, with_readings

_PT_START = "make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 15000000))"


def _with_window(readings: DataFrame) -> DataFrame:
    return readings.withColumn("window_start", processing_window("arrived_at", "15 seconds")["start"])


def custom_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 15 s processing-time window, the (count, mean temperature)
    of a caller-style accumulator."""
    r = _with_window(reading_table(spark, base)).select("id", "window_start", "temperature")
    return custom.aggregate_with(r, ["id", "window_start"], custom.MeanAccumulator("temperature"),
                                 "count long, avg_temp double")


CUSTOM_AGGREGATE_SQL = with_readings(f"""
SELECT id, {_PT_START} AS window_start, count(*) AS count, avg(temperature) AS avg_temp
FROM readings GROUP BY id, window_start""")


def spread(key: tuple, rows: pd.DataFrame) -> list[tuple]:
    """Example window function: one row per window with its first and last
    seq and the spread between its highest and lowest temperature."""
    temps = rows["temperature"].to_numpy()
    seqs = rows["seq"].to_numpy()
    return [(key[0], key[1], int(seqs[0]), int(seqs[-1]), float(temps.max() - temps.min()))]


def custom_window_function(spark: SparkSession, base: str) -> DataFrame:
    """All readings of each sensor and 15 s processing-time window handed to a
    window function (``spread``)."""
    r = _with_window(reading_table(spark, base)).select("id", "window_start", "seq", "temperature")
    return custom.apply_to_windows(r, ["id", "window_start"], spread,
                                   "id string, window_start timestamp, first_seq long, last_seq long, spread double")


def custom_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor in arrival order, a caller fold (newest ts, highest
    temperature) emitted after every reading: seq, id, ts, temperature."""
    r = reading_table(spark, base)
    return custom.reduce_with(r, "id", "seq", ["ts", "temperature"], custom.max_temperature_newest_ts,
                              associative=True, chunking=seq_chunking(spark, base))


CUSTOM_REDUCE_SQL = with_readings("""
SELECT seq, id, ts, max(temperature) OVER (
  PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM readings""")


def custom_keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, a process function with keyed state and one-second
    processing-time timers (``DeadlineEcho``): id, kind, at, value."""
    r = reading_table(spark, base).select("seq", "id", "arrived_at")
    return custom.run_keyed_process(r, "id", "seq", "arrived_at", custom.DeadlineEcho,
                                    "id string, kind string, at timestamp, value long")


def generate_readings(spark: SparkSession, base: str, ticks: int = 600, t0_ms: int = 1_777_852_800_000,
                      seed: int = 42) -> DataFrame:
    """Simulated readings for every sensor of table sensor_temp: id, tick, ts, temperature."""
    return generate(load(spark, base, "sensor_temp"), ticks, t0_ms, seed)
