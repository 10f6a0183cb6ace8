"""Ingestion: raw lines and topic messages into typed readings, and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.collection import number_in_order
from ..sources.readings import quarantine, topic_quarantine as bad_messages
from ..sources.tables import load
from .common import (READINGS_SQL, TOPIC_READINGS_SQL, lines, reading_table, seq_chunking, topic_table,
                     with_readings, with_topic_readings)


def ingest_reading_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings (seq, arrived_at, id, ts, temperature) of every line that
    parses; the others are quarantined by the ingestion job."""
    return reading_table(spark, base)


INGEST_READING_LINES_SQL = with_readings("SELECT seq, arrived_at, id, ts, temperature FROM readings")


def ingest_sensor_topic(spark: SparkSession, base: str) -> DataFrame:
    """Parsed messages of topic sensor: partition, offset, kafka_ts, id, ts, temperature."""
    return topic_table(spark, base)


INGEST_SENSOR_TOPIC_SQL = with_topic_readings(
    'SELECT "partition", "offset", kafka_ts, id, ts, temperature FROM messages')


def source_collection(spark: SparkSession, base: str) -> DataFrame:
    """The readings as an ordered collection: seq is the 1-based position in
    arrival order, then id, ts, temperature."""
    r = reading_table(spark, base).select("seq", "id", "ts", "temperature")
    return number_in_order(r, "seq", chunking=seq_chunking(spark, base))


SOURCE_COLLECTION_SQL = with_readings(
    "SELECT row_number() OVER (ORDER BY seq) AS seq, id, ts, temperature FROM readings")


def reading_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The raw lines that break the reading rule, unchanged: the quarantine of ingestion."""
    return quarantine(lines(spark, base))


READING_QUARANTINE_SQL = f"""
SELECT seq, arrived_at, line FROM reading_lines
WHERE seq NOT IN (SELECT seq FROM ({READINGS_SQL}) AS r)"""


def topic_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages of topic sensor whose value breaks the reading rule: partition, offset, value."""
    return bad_messages(load(spark, base, "sensor_messages"))


TOPIC_QUARANTINE_SQL = f"""
SELECT "partition", "offset", value FROM sensor_messages m
WHERE topic = 'sensor' AND NOT EXISTS (
  SELECT 1 FROM ({TOPIC_READINGS_SQL}) AS r WHERE r."partition" = m."partition" AND r."offset" = m."offset")"""


def archive(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct reading (id, ts, temperature) of both feeds once, with the number of its deliveries."""
    columns = ["id", "ts", "temperature"]
    return readings.select(columns).unionByName(messages.select(columns)).groupBy(columns).agg(F.count(F.lit(1)).alias("deliveries"))


def reading_archive(spark: SparkSession, base: str) -> DataFrame:
    """One typed table of all readings from the line feed and the topic, however often each was delivered."""
    path = new_run_dir(spark, "reading_archive")
    archive(reading_table(spark, base), topic_table(spark, base)).write.parquet(path)
    return spark.read.schema("id string, ts long, temperature double, deliveries long").parquet(path)


READING_ARCHIVE_SQL = f"""
SELECT id, ts, temperature + 0.0 AS temperature, count(*) AS deliveries
FROM (SELECT id, ts, temperature FROM ({READINGS_SQL}) AS r
      UNION ALL SELECT id, ts, temperature FROM ({TOPIC_READINGS_SQL}) AS m) AS u
GROUP BY id, ts, temperature + 0.0"""
