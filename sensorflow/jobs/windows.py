"""Windowed per-sensor jobs: event-time, processing-time, count, sliding and session windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import windows
from .common import reading_table, seq_chunking, with_readings


def coldest_per_event_window(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's coldest reading in every 15 s event-time window."""
    return windows.coldest_per_window(reading_table(spark, base), 15)


COLDEST_PER_EVENT_WINDOW_SQL = with_readings("""
SELECT id, ws AS window_start, ws + 15 AS window_end, c.seq AS seq, c.ts AS ts, c.t AS temperature FROM (
  SELECT id, ts - ((ts % 15) + 15) % 15 AS ws, min({'t': temperature, 'seq': seq, 'ts': ts}) AS c
  FROM readings GROUP BY id, ws
) AS g""")

# 15 s processing-time windows of arrived_at, as epoch microseconds
_PT_START = "make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 15000000))"


def window_count_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor and 15 s processing-time window."""
    return windows.window_counts(reading_table(spark, base), "15 seconds")


WINDOW_COUNT_AGGREGATE_SQL = with_readings(f"""
SELECT id, ws AS window_start, ws + INTERVAL 15 SECOND AS window_end, count(*) AS count
FROM (SELECT id, {_PT_START} AS ws FROM readings) AS w GROUP BY id, ws""")


def window_end_count(spark: SparkSession, base: str) -> DataFrame:
    """id, window end in epoch ms and count per sensor and 15 s processing-time window."""
    return windows.window_end_counts(reading_table(spark, base), "15 seconds")


WINDOW_END_COUNT_SQL = with_readings(f"""
SELECT id, epoch_ms(ws) + 15000 AS window_end_ms, CAST(count(*) AS INTEGER) AS count
FROM (SELECT id, {_PT_START} AS ws FROM readings) AS w GROUP BY id, ws""")


def window_sum_with_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 15 s processing-time window: the temperature sum with
    seq and ts of the window's first reading."""
    return windows.window_sum_first(reading_table(spark, base), "15 seconds")


WINDOW_SUM_WITH_LATENESS_SQL = with_readings(f"""
SELECT id, ws AS window_start, f.seq AS seq, f.ts AS ts, s AS temperature FROM (
  SELECT id, ws, min({{'seq': seq, 'ts': ts}}) AS f, sum(temperature) AS s
  FROM (SELECT *, {_PT_START} AS ws FROM readings) AS w GROUP BY id, ws
) AS g""")


def count_window_average(spark: SparkSession, base: str) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten readings."""
    return windows.count_window_average(reading_table(spark, base), 10, 2, chunking=seq_chunking(spark, base))


COUNT_WINDOW_AVERAGE_SQL = with_readings("""
SELECT id, n, seq, avg_temp FROM (
  SELECT id, seq, row_number() OVER w AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq)
) AS x WHERE n % 2 = 0""")


def count_window_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature of each complete group of ten consecutive readings of a sensor."""
    return windows.count_window_tumbling(reading_table(spark, base), 10, chunking=seq_chunking(spark, base))


COUNT_WINDOW_TUMBLING_SQL = with_readings("""
SELECT id, g, min(seq) AS first_seq, max(seq) AS last_seq, avg(temperature) AS avg_temp FROM (
  SELECT id, seq, temperature, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 AS g FROM readings
) AS x GROUP BY id, g HAVING count(*) = 10""")


def sliding_window_avg(spark: SparkSession, base: str) -> DataFrame:
    """Count and mean temperature per sensor in 15 s windows sliding by 5 s."""
    return windows.sliding_window_avg(reading_table(spark, base), 15, 5)


SLIDING_WINDOW_AVG_SQL = with_readings("""
SELECT id, ws AS window_start, ws + 15 AS window_end, count(*) AS count, avg(temperature) AS avg_temp FROM (
  SELECT id, temperature, unnest([b - 10, b - 5, b]) AS ws
  FROM (SELECT id, temperature, ts - ((ts % 5) + 5) % 5 AS b FROM readings) AS r
) AS e GROUP BY id, ws""")


def session_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, sessions of readings closed by a gap of more than 60 s."""
    return windows.session_window_count(reading_table(spark, base), 60, chunking=seq_chunking(spark, base, "ts"))


SESSION_WINDOW_COUNT_SQL = with_readings("""
WITH o AS (
  SELECT id, ts, seq, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                        OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 60 THEN 1 ELSE 0 END AS s
  FROM readings
), g AS (
  SELECT id, ts, sum(s) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM o
)
SELECT id, min(ts) AS session_start, max(ts) + 60 AS session_end, count(*) AS count FROM g GROUP BY id, k""")
