"""Declared schemas of the inputs and of the typed readings.

Inputs are always read with these schemas, never inferred from the data.
"""

from pyspark.sql import types as T

READING_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SENSOR_TEMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SENSOR_SETTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("set_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# A parsed reading: the sensor id, its own timestamp in epoch seconds and the
# temperature, plus the arrival order and arrival time of its line.
READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

# A parsed topic message.
TOPIC_READINGS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

# The reading schema of literal collections (id, timestamp in seconds, temperature).
SENSOR_READING = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("ts", T.LongType(), False),
    T.StructField("temperature", T.DoubleType(), False),
])

TABLES = {
    "reading_lines": READING_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "text_lines": TEXT_LINES,
    "sensor_temp": SENSOR_TEMP,
    "sensor_settings": SENSOR_SETTINGS,
}
