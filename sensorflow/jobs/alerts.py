"""Alert and timer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts
from ..sources.tables import load
from .common import READINGS_SQL, reading_table, seq_chunking, topic_table, with_readings, with_topic_readings


def temperature_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    """seq, id, last_temp, temp of every reading 10 degrees or more away from
    its sensor's previous one."""
    return alerts.jump_alerts(reading_table(spark, base), 10.0, chunking=seq_chunking(spark, base))


TEMPERATURE_JUMP_ALERT_SQL = with_readings("""
SELECT seq, id, last_temp, temperature AS temp FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temp FROM readings
) AS l
WHERE last_temp IS NOT NULL AND NOT isnan(temperature - last_temp) AND abs(temperature - last_temp) >= 10.0""")


def resumable_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    """The jump alerts produced by the restartable streaming job (checkpointed
    per-sensor state, exactly-once file output), read back once the stream
    has consumed its input."""
    from ..streaming.jobs import run_resumable_jump_alert
    return run_resumable_jump_alert(spark, base)


RESUMABLE_JUMP_ALERT_SQL = TEMPERATURE_JUMP_ALERT_SQL


def topic_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    """Jump alerts over the topic, each sensor's messages ordered by
    (kafka_ts, partition, offset): partition, offset, id, last_temp, temp."""
    msgs = topic_table(spark, base)
    return alerts.jump_alerts(msgs, 10.0, order=["kafka_ts", "partition", "offset"],
                              keep=("partition", "offset"), chunk_on=F.unix_micros("kafka_ts"))


TOPIC_JUMP_ALERT_SQL = with_topic_readings("""
SELECT "partition", "offset", id, last_temp, temperature AS temp FROM (
  SELECT "partition", "offset", id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY kafka_ts, "partition", "offset") AS last_temp
  FROM messages
) AS l
WHERE last_temp IS NOT NULL AND NOT isnan(temperature - last_temp) AND abs(temperature - last_temp) >= 10.0""")


def rising_temperature_alert(spark: SparkSession, base: str) -> DataFrame:
    """id, alert_time, interval_s: a rise not followed by a fall within 10 s of arrival time."""
    return alerts.rising_alerts(reading_table(spark, base), 10, chunking=seq_chunking(spark, base))


# deadlines chain inside each run between falls: a recursive walk from the
# run's first rise to the first rise after each deadline
RISING_TEMPERATURE_ALERT_SQL = f"WITH RECURSIVE readings AS ({READINGS_SQL})" + """
, f AS (
  SELECT id, seq, arrived_at, temperature AS t,
         coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 5e-324::DOUBLE) AS prev
  FROM readings
), r AS (
  SELECT *, (t > prev AND NOT isnan(t) AND NOT isnan(prev)) AS rise,
            (t < prev AND NOT isnan(t) AND NOT isnan(prev)) AS fall,
            sum(CASE WHEN t < prev AND NOT isnan(t) AND NOT isnan(prev) THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
), rises AS (
  SELECT id, run, arrived_at, row_number() OVER (PARTITION BY id, run ORDER BY seq) AS k FROM r WHERE rise
), nexts AS (
  SELECT a.id, a.run, a.arrived_at AS t, min(b.arrived_at) AS nxt
  FROM rises a LEFT JOIN rises b
    ON a.id = b.id AND a.run = b.run AND b.arrived_at > a.arrived_at + INTERVAL 10 SECOND
  GROUP BY a.id, a.run, a.arrived_at
), chain AS (
  SELECT id, run, arrived_at AS t FROM rises WHERE k = 1
  UNION ALL
  SELECT n.id, n.run, n.nxt FROM chain c JOIN nexts n ON n.id = c.id AND n.run = c.run AND n.t = c.t
  WHERE n.nxt IS NOT NULL
), stops AS (
  SELECT id, run - 1 AS run, arrived_at AS stop FROM r WHERE fall
), last AS (
  SELECT id, run, max(t) AS t FROM chain GROUP BY id, run
)
SELECT c.id, c.t + INTERVAL 10 SECOND AS alert_time, 10 AS interval_s
FROM chain c
LEFT JOIN last l ON l.id = c.id AND l.run = c.run AND l.t = c.t
LEFT JOIN stops s ON s.id = c.id AND s.run = c.run
WHERE l.t IS NULL OR s.stop IS NULL OR c.t + INTERVAL 10 SECOND < s.stop"""


def processing_timer(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct (id, fire_time) of one-second processing-time timers."""
    return alerts.processing_timers(reading_table(spark, base), 1000)


PROCESSING_TIMER_SQL = with_readings("""
SELECT DISTINCT id, make_timestamp((epoch_us(arrived_at) // 1000) * 1000 + 1000000) AS fire_time FROM readings""")


def event_timer(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct (id, fire_ms) of event-time timers ten seconds after each reading."""
    return alerts.event_timers(reading_table(spark, base), 10)


EVENT_TIMER_SQL = with_readings("SELECT DISTINCT id, (ts + 10) * 1000 AS fire_ms FROM readings")


def alarm_limit_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every reading above the alarm limit that its sensor had when it arrived: seq, id, temperature, limit."""
    return alerts.limit_alerts(reading_table(spark, base), load(spark, base, "sensor_settings")).drop("arrived_at")


ALARM_LIMIT_ALERTS_SQL = with_readings("""
SELECT * FROM (
  SELECT seq, id, temperature, coalesce((
    SELECT arg_max({'v': CASE WHEN s.op = 'put' THEN s.value END}, s.seq) FROM sensor_settings s
    WHERE s.id = r.id AND s.name = 'alarm_high' AND s.op IN ('put', 'remove') AND s.set_at <= r.arrived_at).v, 30.0) AS "limit"
  FROM readings r) AS l
WHERE NOT isnan(temperature) AND NOT isnan("limit") AND temperature > "limit" """)


def sensor_incidents(spark: SparkSession, base: str) -> DataFrame:
    """All alerts of a sensor that belong together, as one notice: id, started_at, ended_at, jump_alerts, limit_alerts, rising_alerts."""
    r, cut = reading_table(spark, base), seq_chunking(spark, base)
    jumps = alerts.jump_alerts(r, 10.0, keep=("arrived_at",), chunking=cut).select("id", F.col("arrived_at").alias("at"), F.lit("jump").alias("kind"))
    limits = alerts.limit_alerts(r, load(spark, base, "sensor_settings")).select("id", "arrived_at", F.lit("limit"))
    rising = alerts.rising_alerts(r, 10, chunking=cut).select("id", "alert_time", F.lit("rising"))
    every = jumps.union(limits).union(rising).withColumn("at", F.unix_micros("at"))
    return alerts.incidents(every, 60, seq_chunking(spark, base, "at"))


SENSOR_INCIDENTS_SQL = f"""
WITH alerts AS (
  SELECT j.id, l.arrived_at AS t, 'jump' AS kind FROM ({TEMPERATURE_JUMP_ALERT_SQL}) j JOIN reading_lines l USING (seq)
  UNION ALL SELECT a.id, l.arrived_at, 'limit' FROM ({ALARM_LIMIT_ALERTS_SQL}) a JOIN reading_lines l USING (seq)
  UNION ALL SELECT id, alert_time, 'rising' FROM ({RISING_TEMPERATURE_ALERT_SQL}) r
), begun AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY id ORDER BY t) + INTERVAL 60 SECOND, true) AS b FROM alerts
), numbered AS (SELECT *, count(*) FILTER (WHERE b) OVER (PARTITION BY id ORDER BY t, b DESC ROWS UNBOUNDED PRECEDING) AS n FROM begun)
SELECT id, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (WHERE kind = 'jump') AS jump_alerts,
       count(*) FILTER (WHERE kind = 'limit') AS limit_alerts, count(*) FILTER (WHERE kind = 'rising') AS rising_alerts
FROM numbered GROUP BY id, n"""
