"""Jobs that run a stream to the end of its input and return what it wrote.

Each runs with a checkpoint in a fresh folder under the shared folder, as it would for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, new_run_dir
from ..sources.readings import topic_readings
from ..sources.tables import read_stream_table, table_path
from ..streaming import event_time, jobs
from .alerts import RISING_TEMPERATURE_ALERT_SQL
from .common import with_readings, with_topic_readings
from .lateness import LATE_ROWS_SIDE_OUTPUT_SQL, _classed_query
from .windows import COUNT_WINDOW_AVERAGE_SQL


def _readings(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return jobs.reading_stream(spark, table_path(base, "reading_lines"))


def late_rows_stream(spark: SparkSession, base: str) -> DataFrame:
    """The readings that came too late for their event-time window, unchanged."""
    run = new_run_dir(spark, "late_rows")
    event_time.start_late_rows(_readings(spark, base), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return event_time.late_rows(spark, f"{run}/out").drop("window_start")


LATE_ROWS_STREAM_SQL = LATE_ROWS_SIDE_OUTPUT_SQL


def coldest_window_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's coldest reading per event-time window (output minTemp), and the readings too late for theirs (late)."""
    run = new_run_dir(spark, "coldest_windows")
    event_time.start_coldest_windows(_readings(spark, base), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    columns = ["seq", "id", "window_start", "ts", "temperature"]
    coldest = event_time.final_windows(spark, f"{run}/out").select(F.lit("minTemp").alias("output"), *columns)
    return coldest.unionByName(event_time.late_rows(spark, f"{run}/out").select(F.lit("late").alias("output"), *columns))


COLDEST_WINDOW_STREAM_SQL = _classed_query("""
SELECT 'minTemp' AS output, c.seq AS seq, id, window_start, c.ts AS ts, c.t AS temperature FROM (
  SELECT id, window_start, min({'t': temperature, 'seq': seq, 'ts': ts}) AS c FROM classed
  WHERE class <> 'too_late' GROUP BY id, window_start) AS w
UNION ALL
SELECT 'late', seq, id, window_start, ts, temperature FROM classed WHERE class = 'too_late'""")


def count_window_average_stream(spark: SparkSession, base: str) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten temperatures."""
    run = new_run_dir(spark, "count_window_average")
    averages = jobs.count_window_average_stream(_readings(spark, base))
    averages.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True) \
        .start(f"{run}/out").awaitTermination()
    return spark.read.schema("id string, n long, seq long, avg_temp double").parquet(f"{run}/out")


COUNT_WINDOW_AVERAGE_STREAM_SQL = COUNT_WINDOW_AVERAGE_SQL


def rising_temperature_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """A rise that no fall followed within 10 s of arrival time; pending deadlines fire at the end of the input."""
    return jobs.run_to_close(spark, "rising_alerts", _readings(spark, base), jobs.rising_alert_stream,
                             "id string, alert_time timestamp, interval_s int")


RISING_TEMPERATURE_ALERT_STREAM_SQL = RISING_TEMPERATURE_ALERT_SQL


def window_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Count and sum of each sensor's readings per 15 s of arrival time, one lasting row per window."""
    return jobs.run_to_close(spark, "window_totals", _readings(spark, base), jobs.window_totals_stream,
                             "id string, window_end_ms long, count long, temperature double")


WINDOW_TOTALS_STREAM_SQL = with_readings("""
SELECT id, (epoch_us(arrived_at) // 15000000 + 1) * 15000 AS window_end_ms, count(*) AS count, sum(temperature) AS temperature
FROM readings GROUP BY ALL""")


def topic_sensor_status(spark: SparkSession, base: str) -> DataFrame:
    """Message count, mean temperature and latest reading of each sensor on the topic."""
    configure(spark)
    run = new_run_dir(spark, "sensor_status")
    messages = topic_readings(read_stream_table(spark, table_path(base, "sensor_messages"), "sensor_messages"))
    jobs.start_sensor_status(messages, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.current_status(spark, f"{run}/out")


TOPIC_SENSOR_STATUS_SQL = with_topic_readings("""
SELECT id, count, avgTemp, r.ts AS last_ts, r.t AS last_temp FROM (
  SELECT id, count(*) AS count, avg(temperature) AS avgTemp,
         arg_max({'ts': ts, 't': temperature}, {'k': kafka_ts, 'p': "partition", 'o': "offset"}) AS r
  FROM messages GROUP BY id) AS s""")
