"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BROADCAST = 1_000_000  # rows of a few numbers; larger tables are joined by a shuffle
SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` in folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body (or a lambda in it) uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of ``text`` between ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sized(small: DataFrame) -> DataFrame:
    """``small``, marked for broadcast if it has few enough rows; they are counted first."""
    return F.broadcast(small) if small.count() <= MOST_BROADCAST else small
