"""Jobs that route, merge and repartition readings."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from ..operators import custom, routing
from .common import reading_table, with_readings

log = logging.getLogger(__name__)

_HIGH = "(temperature > 30 AND NOT isnan(temperature))"


def split_high_low(spark: SparkSession, base: str) -> DataFrame:
    """Every reading under its class label ('high' above 30 degrees, else
    'low') and again under 'all': label, seq, id, ts, temperature."""
    return routing.split_high_low(reading_table(spark, base))


SPLIT_HIGH_LOW_SQL = with_readings(f"""
SELECT CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS label, seq, id, ts, temperature FROM readings
UNION ALL
SELECT 'all' AS label, seq, id, ts, temperature FROM readings
""")


def high_temp_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Readings with branch 'main' above 30 degrees, else 'lowTemp'."""
    return routing.side_output(reading_table(spark, base))


HIGH_TEMP_SIDE_OUTPUT_SQL = with_readings(
    f"SELECT seq, id, ts, temperature, CASE WHEN {_HIGH} THEN 'main' ELSE 'lowTemp' END AS branch FROM readings")


def connect_warnings(spark: SparkSession, base: str) -> DataFrame:
    """High readings as warnings, low ones as normal notices: seq, id, temperature, status."""
    return routing.connect_warnings(reading_table(spark, base))


CONNECT_WARNINGS_SQL = with_readings(f"""
SELECT seq, id, CASE WHEN {_HIGH} THEN temperature END AS temperature,
       CASE WHEN {_HIGH} THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings""")


def union_high_low(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of the high, low and all selections: every reading twice."""
    return routing.union_high_low(reading_table(spark, base))


UNION_HIGH_LOW_SQL = with_readings(f"""
SELECT seq, id, ts, temperature FROM readings WHERE {_HIGH}
UNION ALL SELECT seq, id, ts, temperature FROM readings WHERE NOT {_HIGH}
UNION ALL SELECT seq, id, ts, temperature FROM readings""")


def _reading_cols(spark, base):
    return reading_table(spark, base).select("seq", "id", "ts", "temperature")


def _task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_random(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Readings spread evenly over n tasks, by default as many as the session shuffles to; part is the task index."""
    return routing.repartition_random(_reading_cols(spark, base), n or _task_count(spark))


def repartition_by_key(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Readings hash-partitioned by id over n tasks, by default as many as the session shuffles to; part is the task index."""
    return routing.repartition_by_key(_reading_cols(spark, base), n or _task_count(spark))


def repartition_single(spark: SparkSession, base: str) -> DataFrame:
    """Readings gathered in one task (part 0)."""
    return routing.repartition_single(_reading_cols(spark, base))


REPARTITION_SINGLE_SQL = with_readings("SELECT seq, id, ts, temperature, 0 AS part FROM readings")


def _start_clock(task: int) -> float:
    return time.monotonic()


def _log_duration(started: float, task: int) -> None:
    log.info("Task %d mapped its readings in %.1f s.", task, time.monotonic() - started)


def rich_map_task_index(spark: SparkSession, base: str) -> DataFrame:
    """seq, id and the index of the task that mapped each reading."""
    return custom.task_index_map(reading_table(spark, base), _start_clock, _log_duration)
