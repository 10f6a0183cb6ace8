"""Routing readings to named outputs, merging streams and repartitioning.

Branches are tag columns rather than separate scans: one pass over the input
tags every row, and a writer partitioned by the tag writes all branches at
once.  Comparisons guard against NaN, which Spark orders above every number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_COLS = ("seq", "id", "ts", "temperature")


def is_high(threshold: float = 30.0, temp_col: str = "temperature") -> Column:
    """True when the temperature is strictly above ``threshold``; NaN is never high."""
    t = F.col(temp_col)
    return (t > F.lit(threshold)) & ~F.isnan(t)


def tag_high_low(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Add ``tag``: 'high' above the threshold, else 'low'."""
    return readings.withColumn("tag", F.when(is_high(threshold), F.lit("high")).otherwise(F.lit("low")))


def split_high_low(readings: DataFrame, threshold: float = 30.0, cols=READING_COLS) -> DataFrame:
    """Every reading once under its class label ('high' or 'low') and once
    under 'all', in one pass: ``label`` plus the reading columns."""
    label = F.when(is_high(threshold), F.lit("high")).otherwise(F.lit("low"))
    return readings.select(F.explode(F.array(label, F.lit("all"))).alias("label"), *cols)


def select_labels(split: DataFrame, *labels: str) -> DataFrame:
    """Rows of the chosen labels from ``split_high_low``."""
    return split.filter(F.col("label").isin(list(labels)))


def side_output(readings: DataFrame, threshold: float = 30.0, main: str = "main",
                side: str = "lowTemp") -> DataFrame:
    """Tag readings with ``branch``: ``main`` above the threshold, ``side`` otherwise.

    The branches partition the input; a writer partitioned by ``branch``
    writes both from a single read.
    """
    return readings.select(*READING_COLS, F.when(is_high(threshold), F.lit(main)).otherwise(F.lit(side))
                           .alias("branch"))


def connect_warnings(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """High readings as warnings (id, temperature, 'high temp warning') and
    low ones as notices (id, null, 'normal'), in one output."""
    high = is_high(threshold)
    return readings.select(
        "seq", "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal")).alias("status"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union of any number of frames with the same columns; keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_high_low(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """The bag union of the high, low and all selections: every reading twice.

    Built from the single-pass split, so the input is read once rather than
    once per selection.
    """
    return split_high_low(readings, threshold).drop("label")


def repartition_random(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` tasks (round robin); adds ``part``."""
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def repartition_by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Bring all rows of a key into one of ``n`` tasks (hash); adds ``part``."""
    return df.repartition(n, F.col(key)).withColumn("part", F.spark_partition_id())


def repartition_single(df: DataFrame) -> DataFrame:
    """Send every row to one task; adds ``part`` (always 0).

    Meant for small final results: a single task handles all rows.
    """
    return df.repartition(1).withColumn("part", F.spark_partition_id())
