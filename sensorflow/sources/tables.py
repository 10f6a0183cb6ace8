"""Readers for the raw input tables, batch and streaming.

Every reader passes a declared schema, so nothing is inferred from the data,
and returns only the columns the caller asks for, so Parquet scans prune.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLES


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (one Parquet file or folder per table)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table at ``path`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Read an input table as a stream of files with its declared schema.

    ``path`` is a folder of files (or one local file).  New files in the
    folder become new micro-batches; the
    checkpoint of the query records which files were done, so a restart
    neither loses nor repeats a file.
    """
    reader = spark.readStream.schema(TABLES[name])
    if "://" not in path and os.path.isfile(path):
        # a single local file: watch its folder for files of that name
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return read_table(spark, table_path(base, name), name)


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Plain text read one record per line: a ``value`` column."""
    return spark.read.text(path)


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of text lines from files arriving in ``folder``: a ``value`` column.

    A replayable, parallel stand-in for a socket feed; downstream operators
    take any stream with a line column.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_csv_table(spark: SparkSession, path: str, schema: str = "id string, timestamp long, temp double",
                   view: str | None = None, stream: bool = False) -> DataFrame:
    """A typed, headerless CSV table (batch or stream), optionally registered as ``view``."""
    reader = (spark.readStream if stream else spark.read).schema(schema).option("header", "false")
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
