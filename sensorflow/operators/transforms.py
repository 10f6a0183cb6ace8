"""Per-row projections and filters over lines and readings.

All are single-pass native expressions: they add no shuffle and stay inside
whole-stage code generation, so filters and column choices reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import java_double_text, split_dropping_trailing, utf16_length


def line_lengths(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """seq and the length of every line in UTF-16 code units."""
    return lines.select("seq", utf16_length(line_col).alias("length"))


def split_fields(lines: DataFrame, line_col: str = "line", delimiter: str = ",") -> DataFrame:
    """One row per comma-separated field of every line: seq, pos (1-based), field.

    Empty fields at the end are dropped, an empty line gives one empty field
    and a line of only commas gives none.
    """
    parts = split_dropping_trailing(line_col, delimiter)
    return lines.select("seq", F.posexplode(parts).alias("pos", "field")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "field")


def filter_prefix(lines: DataFrame, prefix: str = "sensor_1", line_col: str = "line") -> DataFrame:
    """Rows whose raw line starts with ``prefix`` (case-sensitive, no trimming).

    A prefix test, so ``sensor_10`` passes the default too.
    """
    return lines.filter(F.col(line_col).startswith(prefix))


def id_length(readings: DataFrame) -> DataFrame:
    """seq, id and the id's length in UTF-16 code units."""
    return readings.select("seq", "id", utf16_length("id").alias("id_length"))


def project_pair(readings: DataFrame) -> DataFrame:
    """The (id, temperature) pair of every reading."""
    return readings.select("id", "temperature")


def reading_text(id_col="id", ts_col="ts", temp_col="temperature"):
    """The text form of a reading:
    ``SensorReading{id='<id>', timestamp=<ts>, temperature=<t>}``."""
    return F.concat(
        F.lit("SensorReading{id='"), F.col(id_col), F.lit("', timestamp="),
        F.col(ts_col).cast("string"), F.lit(", temperature="), java_double_text(temp_col), F.lit("}"))


def format_readings(readings: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The ``keep`` columns and ``value``, the text form of each reading."""
    return readings.select(*keep, reading_text().alias("value"))
