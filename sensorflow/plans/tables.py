"""Readings as tables: selections and aggregates through the DataFrame API
and through SQL over a named view, plus time attributes.

The table and SQL forms compile to the same Catalyst plan; the SQL form
takes its parameters as named arguments rather than string formatting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Instants of year 1 and of the end of year 9999, in epoch seconds: the range
# a timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# The selection of one sensor's readings over a named view.
SELECT_WHERE_SQL = "SELECT seq, id, temperature FROM IDENTIFIER(:view) WHERE id = :id"

# Count and mean temperature per sensor over a named (id, timestamp, temp) view.
COUNT_AVG_SQL = "SELECT id, count(id) AS cnt, avg(temp) AS avgTemp FROM IDENTIFIER(:view) GROUP BY id"


def as_sensor_table(readings: DataFrame) -> DataFrame:
    """The connector-style table (seq, id, timestamp, temp) of readings."""
    return readings.select("seq", "id", F.col("ts").alias("timestamp"), F.col("temperature").alias("temp"))


def register_view(df: DataFrame, name: str = "sensor") -> str:
    """Register ``df`` (batch or streaming) as temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return name


def select_where(readings: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """seq, id and temperature of the readings whose id equals ``sensor_id`` exactly."""
    return readings.select("seq", "id", "temperature").where(F.col("id") == F.lit(sensor_id))


def sql_select_where(spark: SparkSession, readings: DataFrame, sensor_id: str = "sensor_1",
                     view: str = "sensor") -> DataFrame:
    """The same selection as SQL over ``readings`` registered as ``view``."""
    register_view(readings, view)
    return spark.sql(SELECT_WHERE_SQL, args={"view": view, "id": sensor_id})


def table_count_avg(readings: DataFrame) -> DataFrame:
    """Per id: count and avgTemp through the DataFrame API."""
    return readings.groupBy("id").agg(F.count("id").alias("count"), F.avg("temperature").alias("avgTemp"))


def sql_count_avg(spark: SparkSession, readings: DataFrame, view: str = "sensor") -> DataFrame:
    """Per id: cnt and avgTemp with SQL over the (id, timestamp, temp) view."""
    register_view(as_sensor_table(readings), view)
    return spark.sql(COUNT_AVG_SQL, args={"view": view})


def event_time(ts_seconds) -> F.Column:
    """Timestamp ``ts_seconds`` after the epoch; null outside years 1 to 9999."""
    ts = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.when(ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(ts))


def table_rowtime(readings: DataFrame, delay: str = "2 seconds", print_schema: bool = True) -> DataFrame:
    """seq, id, ts, temp and ``rt``, the event-time attribute taken from ts,
    with a watermark ``delay`` behind the greatest rt seen.  Prints the
    schema first."""
    table = readings.select("seq", "id", "ts", F.col("temperature").alias("temp"), event_time("ts").alias("rt"))
    table = table.withWatermark("rt", delay)
    if print_schema:
        table.printSchema()
    return table


def table_proctime(readings: DataFrame) -> DataFrame:
    """seq, id, ts, temp and ``pt``, the processing time of the row."""
    return readings.select("seq", "id", "ts", F.col("temperature").alias("temp"), F.current_timestamp().alias("pt"))
