"""Jobs whose result goes to an external store: CSV folders, topics, hashes,
search indexes and database tables.  Each query returns exactly the rows the
store receives (or, for upserts, the table after the write)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import java_double_text
from ..operators import aggregates, transforms
from ..plans.tables import as_sensor_table
from ..session import new_run_dir
from ..sinks.files import read_csv_lines, write_csv_lines
from ..sinks.jdbc import upserted_table
from ..sources.readings import topic_readings
from ..sources.tables import load, read_stream_table, table_path
from ..streaming import jobs
from .common import java_double_sql, reading_table, topic_table, with_readings, with_topic_readings


def sensor_6_rows(readings: DataFrame) -> DataFrame:
    """id and temperature of sensor_6's readings, seen through the (id, timestamp, temp) table."""
    table = as_sensor_table(readings)
    return table.where(F.col("id") == "sensor_6").select("id", F.col("temp").alias("temperature"))


def export_sensor_6_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write sensor_6's (id, temperature) as headerless CSV into ``out`` (a
    fresh folder under the shared folder by default) and read the lines back.

    The readings are a stream that ends with its input, so a result that
    changes rows it already gave is refused.  A later run into the same folder
    adds only what is new.
    """
    out = out or new_run_dir(spark, "export_sensor_6_csv")
    rows = sensor_6_rows(jobs.reading_stream(spark, table_path(base, "reading_lines")))
    write_csv_lines(rows, out, ["id", "temperature"], doubles=("temperature",), checkpoint=f"{out}-checkpoint",
                    available_now=True).awaitTermination()
    return read_csv_lines(spark, out, "id string, temperature double")


EXPORT_SENSOR_6_CSV_SQL = with_readings("SELECT id, temperature FROM readings WHERE id = 'sensor_6'")


def latest_temp_entries(readings: DataFrame) -> DataFrame:
    """(field, value) hash entries: per id, the temperature text of its last arrival."""
    latest = aggregates.latest_per_key(readings, "id", "temperature", ["seq"])
    return latest.select(F.col("id").alias("field"), java_double_text("temperature").alias("value"))


def latest_temp_hash(spark: SparkSession, base: str) -> DataFrame:
    """Entries of hash sensor_temp: field = id, value = text of the last arrived temperature."""
    return latest_temp_entries(reading_table(spark, base))


LATEST_TEMP_HASH_SQL = with_readings(
    f"SELECT id AS field, {java_double_sql('arg_max(temperature, seq)')} AS value FROM readings GROUP BY id")


def documents(readings: DataFrame) -> DataFrame:
    """One document per reading, every field as text; doc_id is the seq."""
    return readings.select(F.col("seq").cast("string").alias("doc_id"), "id",
                           java_double_text("temperature").alias("temp"), F.col("ts").cast("string").alias("ts"))


def reading_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of index sensor: doc_id, id, temp, ts as strings."""
    return documents(reading_table(spark, base))


READING_DOCUMENTS_SQL = with_readings(
    f"SELECT CAST(seq AS VARCHAR) AS doc_id, id, {java_double_sql('temperature')} AS temp, "
    f"CAST(ts AS VARCHAR) AS ts FROM readings")


def upsert_sensor_temp(spark: SparkSession, base: str) -> DataFrame:
    """Table sensor_temp after upserting each sensor's last arrived temperature."""
    latest = aggregates.latest_per_key(reading_table(spark, base), "id", "temperature", ["seq"])
    return upserted_table(load(spark, base, "sensor_temp"), latest.withColumnRenamed("temperature", "temp"))


_UPSERT_TAIL = """
SELECT t.id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE t.temp END AS temp
FROM sensor_temp t LEFT JOIN latest l ON l.id = t.id
UNION ALL
SELECT l.id, l.t AS temp FROM latest l WHERE NOT EXISTS (SELECT 1 FROM sensor_temp t WHERE t.id = l.id)"""

UPSERT_SENSOR_TEMP_SQL = with_readings(
    ", latest AS (SELECT id, arg_max(temperature, seq) AS t FROM readings GROUP BY id)" + _UPSERT_TAIL)


def kafka_latest_temp_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Table sensor_temp after upserting each sensor's latest topic reading
    (greatest kafka_ts, then partition, then offset)."""
    latest = aggregates.latest_per_key(topic_table(spark, base), "id", "temperature",
                                       ["kafka_ts", "partition", "offset"])
    return upserted_table(load(spark, base, "sensor_temp"), latest.withColumnRenamed("temperature", "temp"))


KAFKA_LATEST_TEMP_UPSERT_SQL = with_topic_readings(
    ", latest AS (SELECT id, arg_max(temperature, {'k': kafka_ts, 'p': \"partition\", 'o': \"offset\"}) AS t "
    "FROM messages GROUP BY id)" + _UPSERT_TAIL)


def relay_readings_text(spark: SparkSession, base: str) -> DataFrame:
    """Messages for topic sinktest: partition, offset and the reading's text form."""
    return transforms.format_readings(topic_table(spark, base), keep=("partition", "offset"))


RELAY_READINGS_TEXT_SQL = with_topic_readings(
    "SELECT \"partition\", \"offset\", 'SensorReading{id=''' || id || ''', timestamp=' || CAST(ts AS VARCHAR) || "
    f"', temperature=' || {java_double_sql('temperature')} || '}}' AS value FROM messages")


def relay_sensor_6_csv(spark: SparkSession, base: str) -> DataFrame:
    """Messages for topic sinktest: partition, offset and 'id,temp' of sensor_6's readings."""
    table = topic_table(spark, base).select("partition", "offset", "id", F.col("temperature").alias("temp"))
    kept = table.where(F.col("id") == "sensor_6")
    return kept.select("partition", "offset", F.concat_ws(",", "id", java_double_text("temp")).alias("value"))


RELAY_SENSOR_6_CSV_SQL = with_topic_readings(
    f"SELECT \"partition\", \"offset\", id || ',' || {java_double_sql('temperature')} AS value FROM messages "
    "WHERE id = 'sensor_6'")


def topic_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, count and avgTemp of its parsed topic messages, kept up to date by a stream that ran to the end of the topic."""
    run = new_run_dir(spark, "topic_count_avg")
    messages = topic_readings(read_stream_table(spark, table_path(base, "sensor_messages"), "sensor_messages"))
    jobs.start_count_avg(spark, messages, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.latest_counts(spark, f"{run}/out")


TOPIC_COUNT_AVG_SQL = with_topic_readings(
    "SELECT id, count(*) AS count, avg(temperature) AS avgTemp FROM messages GROUP BY id")
