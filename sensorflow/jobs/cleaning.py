"""Cleaned readings and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from .common import reading_table, seq_chunking, with_readings


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    """One spelling per sensor, every reading once, single false temperatures replaced: seq, id, ts, raw_temperature, temperature."""
    return cleaning.clean_readings(reading_table(spark, base), chunking=seq_chunking(spark, base, "ts"))


_BLANKS = " || ".join(f"chr({ord(c)})" for c in cleaning.BLANKS)

CLEAN_READINGS_SQL = with_readings(f"""
WITH once AS (
  SELECT translate(trim(id, {_BLANKS}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id, ts, temperature AS t, min(seq) AS seq
  FROM readings GROUP BY ALL HAVING isfinite(max(temperature))
), five AS (
  SELECT *, CASE WHEN lag(seq, 2) OVER w IS NOT NULL AND lead(seq, 2) OVER w IS NOT NULL THEN
    list_sort([lag(t, 2) OVER w, lag(t) OVER w, t, lead(t) OVER w, lead(t, 2) OVER w])[3] END AS median
  FROM once WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
)
SELECT seq, id, ts, t AS raw_temperature, CASE WHEN abs(t - median) >= 10.0 THEN median ELSE t END AS temperature FROM five""")


def alarm_limit_proposals(spark: SparkSession, base: str) -> DataFrame:
    """A low and a high alarm limit per sensor that 1% of its cleaned readings reach: id, readings, alarm_low, alarm_high."""
    return cleaning.alarm_limits(clean_readings(spark, base))
