"""Typed readings from raw sensor lines, with a quarantine for bad lines.

``tag_lines`` parses every line once; ``readings`` keeps the lines that
follow the rule and ``quarantine`` keeps the others unchanged, so readings
plus quarantined lines always equal the input.  Both work on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_lines, reading_struct

PARSED = "_reading"


def tag_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed struct (null for a bad line) as column ``_reading``."""
    return lines.withColumn(PARSED, reading_struct(line_col))


def readings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "arrived_at")) -> DataFrame:
    """Lines that parse, as (``keep`` columns..., id, ts, temperature)."""
    return parse_lines(lines, line_col, list(keep))


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not parse, unchanged."""
    return parse_lines(lines, line_col, list(lines.columns), bad=True)


def split_tagged(tagged: DataFrame, raw_columns: list[str], keep: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """From a tagged frame return (readings, quarantined lines)."""
    good = tagged.filter(F.col(PARSED).isNotNull()).select(
        *keep, f"{PARSED}.id", f"{PARSED}.ts", f"{PARSED}.temperature")
    bad = tagged.filter(F.col(PARSED).isNull()).select(*raw_columns)
    return good, bad


def topic_readings(messages: DataFrame, topic: str | None = "sensor") -> DataFrame:
    """Parse message values of ``topic`` (UTF-8 text) into readings.

    Returns partition, offset, kafka_ts (the message timestamp), id, ts,
    temperature.  The message key is ignored.  The input has the columns of
    a message stream (topic, partition, offset, timestamp, key, value).
    """
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    msgs = messages.select("partition", "offset", F.col("timestamp").alias("kafka_ts"),
                           F.col("value").cast("string").alias("_text"))
    return parse_lines(msgs, "_text", ["partition", "offset", "kafka_ts"])


def topic_quarantine(messages: DataFrame, topic: str | None = "sensor") -> DataFrame:
    """Messages whose value does not parse: partition, offset and raw value."""
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    msgs = messages.select("partition", "offset", "value", F.col("value").cast("string").alias("_text"))
    return parse_lines(msgs, "_text", ["partition", "offset", "value"], bad=True)


def topic_csv_table(messages: DataFrame, schema: str = "id string, timestamp long, temp double",
                    topic: str | None = "sensor") -> DataFrame:
    """Message values of ``topic`` read as one CSV row each with ``schema``
    (the connector-style table view of a topic), plus partition and offset."""
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    row = F.from_csv(F.col("value").cast("string"), schema)
    return messages.select("partition", "offset", row.alias("_row")).select("partition", "offset", "_row.*")
