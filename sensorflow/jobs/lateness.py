"""Event-time lateness jobs: watermarks, classes, late re-firing and side output.

Parameters follow the classic setup: 15 s windows, a watermark 2 s behind
the greatest event time seen, and 60 s of allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lateness
from .common import READINGS_SQL, reading_table, seq_chunking, with_readings

# readings classed by lateness: window_start, wm (the watermark before the
# reading, in ms) and class
_CLASSED_CTES = """
w AS (
  SELECT *, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         ts - ((ts % 15) + 15) % 15 AS window_start
  FROM readings
), classed AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < (window_start + 15) * 1000 - 1 THEN 'on_time'
                 WHEN wm < (window_start + 15) * 1000 - 1 + 60000 THEN 'late'
                 ELSE 'too_late' END AS class
  FROM w
)"""


def _classed_query(sql: str) -> str:
    return f"WITH readings AS ({READINGS_SQL}),{_CLASSED_CTES}\n{sql}"


def lateness_classes(spark: SparkSession, base: str) -> DataFrame:
    """seq, id, ts, window_start and class (on_time, late, too_late) of every reading."""
    return lateness.lateness_classes(reading_table(spark, base), chunking=seq_chunking(spark, base))


LATENESS_CLASSES_SQL = _classed_query("SELECT seq, id, ts, window_start, class FROM classed")


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """The readings that come too late for their window, unchanged."""
    return lateness.late_rows(reading_table(spark, base), chunking=seq_chunking(spark, base))


LATE_ROWS_SIDE_OUTPUT_SQL = _classed_query(
    "SELECT seq, arrived_at, id, ts, temperature FROM classed WHERE class = 'too_late'")


def coldest_window_with_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Every emission of the coldest reading per sensor and window: the
    on-time result (emission 0) and one update per late reading."""
    return lateness.coldest_with_lateness(reading_table(spark, base), chunking=seq_chunking(spark, base))


COLDEST_WINDOW_WITH_LATENESS_SQL = _classed_query("""
, on_time AS (
  SELECT id, window_start, min({'t': temperature, 'seq': seq, 'ts': ts}) AS c FROM classed
  WHERE class = 'on_time' GROUP BY id, window_start
), late AS (
  SELECT id, window_start,
         row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS emission,
         min({'t': temperature, 'seq': seq, 'ts': ts}) OVER (
           PARTITION BY id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM classed WHERE class = 'late'
), emitted AS (
  SELECT id, window_start, 0 AS emission, c FROM on_time
  UNION ALL
  SELECT l.id, l.window_start, l.emission,
         CASE WHEN o.c IS NULL OR l.r < o.c THEN l.r ELSE o.c END AS c
  FROM late l LEFT JOIN on_time o ON o.id = l.id AND o.window_start = l.window_start
)
SELECT id, window_start, window_start + 15 AS window_end, CAST(emission AS INTEGER) AS emission,
       c.seq AS seq, c.ts AS ts, c.t AS temperature
FROM emitted""")


def coldest_window_final(spark: SparkSession, base: str) -> DataFrame:
    """The final coldest reading per sensor and window, too-late readings left out."""
    return lateness.coldest_final(reading_table(spark, base), chunking=seq_chunking(spark, base))


COLDEST_WINDOW_FINAL_SQL = _classed_query("""
SELECT id, window_start, window_start + 15 AS window_end, c.seq AS seq, c.ts AS ts, c.t AS temperature FROM (
  SELECT id, window_start, min({'t': temperature, 'seq': seq, 'ts': ts}) AS c FROM classed
  WHERE class <> 'too_late' GROUP BY id, window_start
) AS g""")


def watermark_ascending(spark: SparkSession, base: str) -> DataFrame:
    """seq, id, wm_ms (greatest earlier event time minus 1 ms) and behind."""
    return lateness.watermark_ascending(reading_table(spark, base), chunking=seq_chunking(spark, base))


WATERMARK_ASCENDING_SQL = with_readings("""
SELECT seq, id, wm_ms, (wm_ms IS NOT NULL AND ts * 1000 <= wm_ms) AS behind FROM (
  SELECT seq, id, ts,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_ms
  FROM readings
) AS w""")


def watermark_delays(spark: SparkSession, base: str) -> DataFrame:
    """How many readings each watermark delay would keep on time or lose: delay_s, readings, on_time, too_late."""
    return lateness.watermark_delays(reading_table(spark, base), chunking=seq_chunking(spark, base))


WATERMARK_DELAYS_SQL = f"WITH readings AS ({READINGS_SQL})" + """
, needs AS (
  SELECT greatest(0, coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                              - (ts + 15 - ((ts % 15) + 15) % 15) + 1, 0)) AS d FROM readings
), delays AS (SELECT d, count(*) AS readings FROM needs GROUP BY d)
SELECT d AS delay_s, readings, (SELECT sum(readings) FROM delays o WHERE o.d <= x.d) AS on_time,
       coalesce((SELECT sum(readings) FROM delays o WHERE o.d > x.d + 60), 0) AS too_late
FROM delays x"""
