"""Readings through the table and SQL interfaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import tables
from .common import reading_table, with_readings


def table_select_where(spark: SparkSession, base: str) -> DataFrame:
    """seq, id and temperature of sensor_1's readings through the DataFrame API."""
    return tables.select_where(reading_table(spark, base), "sensor_1")


TABLE_SELECT_WHERE_SQL = with_readings("SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'")


def sql_select_where(spark: SparkSession, base: str) -> DataFrame:
    """The same selection as SQL over the readings registered as view sensor."""
    return tables.sql_select_where(spark, reading_table(spark, base), "sensor_1", "sensor")


SQL_SELECT_WHERE_SQL = TABLE_SELECT_WHERE_SQL


def stream_view_append(spark: SparkSession, base: str) -> DataFrame:
    """The SQL selection of sensor_1 run over the reading stream registered as
    a view; the appended rows once the stream has been read."""
    from ..streaming.jobs import run_view_append_stream
    return run_view_append_stream(spark, base)


STREAM_VIEW_APPEND_SQL = TABLE_SELECT_WHERE_SQL


def table_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: count and avgTemp through the DataFrame API."""
    return tables.table_count_avg(reading_table(spark, base))


TABLE_COUNT_AVG_SQL = with_readings(
    "SELECT id, count(id) AS count, avg(temperature) AS avgTemp FROM readings GROUP BY id")


def sql_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: cnt and avgTemp with SQL over the (id, timestamp, temp) view."""
    return tables.sql_count_avg(spark, reading_table(spark, base), "sensor")


SQL_COUNT_AVG_SQL = with_readings(
    "SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp FROM readings GROUP BY id")


def stream_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor count and avgTemp kept up to date over the reading stream;
    the result table once the stream has been read."""
    from ..streaming.jobs import run_count_avg_stream
    return run_count_avg_stream(spark, base)


STREAM_COUNT_AVG_SQL = TABLE_COUNT_AVG_SQL


def table_rowtime(spark: SparkSession, base: str) -> DataFrame:
    """seq, id, ts, temp and rt, the event time of ts, with a 2 s watermark."""
    return tables.table_rowtime(reading_table(spark, base))


TABLE_ROWTIME_SQL = with_readings("""
SELECT seq, id, ts, temperature AS temp,
       CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000) END AS rt
FROM readings""")


def table_proctime(spark: SparkSession, base: str) -> DataFrame:
    """seq, id, ts, temp and pt, the processing time."""
    return tables.table_proctime(reading_table(spark, base))
