"""Running per-sensor values in arrival order: counts, maxima, histories,
segments, settings maps and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates, state
from ..sources.tables import load
from .common import reading_table, seq_chunking, with_readings

_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def rolling_max_reading(spark: SparkSession, base: str) -> DataFrame:
    """Per reading, the reading with its sensor's highest temperature so far:
    seq, id, max_seq, max_ts, max_temperature."""
    return aggregates.rolling_max_reading(reading_table(spark, base), chunking=seq_chunking(spark, base))


ROLLING_MAX_READING_SQL = with_readings(f"""
SELECT seq, id, m.s AS max_seq, m.ts AS max_ts, m.t AS max_temperature FROM (
  SELECT seq, id, max({{'t': temperature, 'n': -seq, 's': seq, 'ts': ts}}) OVER ({_RUN}) AS m FROM readings
) AS x""")


def rolling_reduce_reading(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: seq, id, its own ts and the sensor's highest temperature so far."""
    return aggregates.rolling_reduce_reading(reading_table(spark, base), chunking=seq_chunking(spark, base))


ROLLING_REDUCE_READING_SQL = with_readings(
    f"SELECT seq, id, ts, max(temperature) OVER ({_RUN}) AS max_temperature FROM readings")


def keyed_running_count(spark: SparkSession, base: str) -> DataFrame:
    """seq, id and n, the reading's 1-based number within its sensor."""
    return state.keyed_running_count(reading_table(spark, base), chunking=seq_chunking(spark, base))


KEYED_RUNNING_COUNT_SQL = with_readings(
    "SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings")


def bucket_running_count(spark: SparkSession, base: str, buckets: int = 1) -> DataFrame:
    """seq, bucket and n, the running count of readings in the bucket (one
    bucket by default, so n counts the whole stream)."""
    return state.bucket_running_count(reading_table(spark, base), buckets, chunking=seq_chunking(spark, base))


BUCKET_RUNNING_COUNT_SQL = with_readings(
    "SELECT seq, 0 AS bucket, row_number() OVER (ORDER BY seq) AS n FROM readings")


def keyed_history(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """seq, id and the temperatures of the sensor's previous k readings, oldest first."""
    return state.keyed_history(reading_table(spark, base), k, chunking=seq_chunking(spark, base))


KEYED_HISTORY_SQL = with_readings("""
SELECT seq, id, coalesce(list(temperature ORDER BY seq) OVER (
  PARTITION BY id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []::DOUBLE[]) AS history
FROM readings""")


def keyed_map_state(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the final settings map after its put/remove log."""
    return state.keyed_map_state(load(spark, base, "sensor_settings"))


KEYED_MAP_STATE_SQL = """
WITH last AS (
  SELECT id, name, arg_max({'op': op, 'v': value}, seq) FILTER (WHERE op IN ('put', 'remove')) AS l
  FROM sensor_settings GROUP BY id, name
)
SELECT id, map_from_entries(coalesce(
  list({'k': name, 'v': l.v}) FILTER (WHERE l.op = 'put'), []::STRUCT(k VARCHAR, v DOUBLE)[])) AS settings
FROM last GROUP BY id
"""


def setting_history(spark: SparkSession, base: str) -> DataFrame:
    """Which value each sensor's setting had at any time: seq, id, name, value, valid_from, valid_to."""
    return state.setting_history(load(spark, base, "sensor_settings"))


SETTING_HISTORY_SQL = """
WITH c AS (
  SELECT *, CASE WHEN op = 'put' THEN {'v': value} END AS now, lag(CASE WHEN op = 'put' THEN {'v': value} END) OVER w AS before
  FROM sensor_settings WHERE op IN ('put', 'remove') WINDOW w AS (PARTITION BY id, name ORDER BY seq)
), changed AS (
  SELECT *, lead(set_at) OVER (PARTITION BY id, name ORDER BY seq) AS valid_to FROM c
  WHERE (now IS NULL) <> (before IS NULL) OR now.v IS DISTINCT FROM before.v
)
SELECT seq, id, name, value, set_at AS valid_from, valid_to FROM changed WHERE op = 'put'"""


def keyed_reduce_reset(spark: SparkSession, base: str, gap: int = 60) -> DataFrame:
    """seq, id, segment and seg_max: running maximum temperature that starts
    again after a pause of more than ``gap`` seconds."""
    return state.keyed_reduce_reset(reading_table(spark, base), gap, chunking=seq_chunking(spark, base))


KEYED_REDUCE_RESET_SQL = with_readings(f"""
WITH f AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY seq) IS NULL
                   OR abs(ts - lag(ts) OVER (PARTITION BY id ORDER BY seq)) > 60 THEN 1 ELSE 0 END AS r
  FROM readings
), s AS (SELECT *, sum(r) OVER ({_RUN}) AS segment FROM f)
SELECT seq, id, CAST(segment AS BIGINT) AS segment,
       max(temperature) OVER (PARTITION BY id, segment ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg_max
FROM s""")


def count_avg_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The per-sensor (cnt, avgTemp) as a retract/add changelog:
    seq, is_add, id, cnt, avgTemp."""
    return aggregates.count_avg_changelog(reading_table(spark, base), chunking=seq_chunking(spark, base))


COUNT_AVG_CHANGELOG_SQL = with_readings(f"""
WITH r AS (
  SELECT seq, id, count(*) OVER ({_RUN}) AS cnt, sum(temperature) OVER ({_RUN}) AS s,
         sum(temperature) OVER (PARTITION BY id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s_before
  FROM readings
)
SELECT seq, true AS is_add, id, cnt, s / cnt AS avgTemp FROM r
UNION ALL
SELECT seq, false AS is_add, id, cnt - 1 AS cnt, s_before / (cnt - 1) AS avgTemp FROM r WHERE cnt > 1
""")
