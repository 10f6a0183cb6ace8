"""Structured Streaming jobs.

``start_*`` functions start a query over the input tables read as streams
of files and return the ``StreamingQuery``; every one of them needs a
checkpoint location, which records consumed files, per-key state and the
sink's commits, so a stopped query restarts without losing or repeating
input.  ``run_*`` functions run one job to the end of the currently
available input (trigger ``availableNow``) into a fresh folder under the
session's shared folder and return the output read back as a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.aggregates import tokenize_words
from ..plans.tables import SELECT_WHERE_SQL, register_view
from ..session import configure, new_run_dir
from ..sources.readings import readings, tag_lines, split_tagged
from ..sources.tables import read_stream_table, table_path
from .stateful import (PIECES, RISES, CountAvgChangelog, CountWindowAverage, JumpAlert, KeyedHistory, NumberRanges, RisingAlert,
                       RunningCount, counted_words, jump_pieces, rising_pieces)

JUMP_ALERT_SCHEMA = "seq long, id string, last_temp double, temp double"


def _require(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required: it holds the progress and state that a restart resumes")
    return checkpoint


def _run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def reading_stream(spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings parsed from a stream of reading-line files."""
    return readings(read_stream_table(spark, lines_path, "reading_lines", max_files_per_trigger))


def sensor_ranges(stream: DataFrame) -> DataFrame:
    """``stream`` with most sensors whole in one task each, and a hot one in ranges of its arrival order over several.

    A task can so sum up what it holds of a sensor, and few rows per sensor reach the state.
    """
    return stream.repartitionByRange("id", "seq")


# --------------------------------------------------------------------------
# ingestion with quarantine


def start_ingest_lines(spark: SparkSession, lines_path: str, readings_out: str, quarantine_out: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse reading lines into a typed readings table and a quarantine of bad lines.

    Every micro-batch is tagged once and written to both tables under a
    ``batch=<id>`` folder replaced as a whole, so a retried batch rewrites the
    same files: readings plus quarantined lines always equal the input.
    """
    configure(spark)
    lines = read_stream_table(spark, lines_path, "reading_lines", max_files_per_trigger)
    tagged = tag_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_tagged(batch, ["seq", "arrived_at", "line"], ("seq", "arrived_at"))
            good.write.mode("overwrite").parquet(os.path.join(readings_out, f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(quarantine_out, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", _require(checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --------------------------------------------------------------------------
# word counts


def word_count_stream(lines: DataFrame) -> DataFrame:
    """(word, n) for every word occurrence of a text-line stream, n the
    running count of the word.

    Tasks count the words they read before anything is shuffled; each count then gets a range of numbers after
    the word's total so far, which is written out elsewhere.  No task holds the occurrences of a word.
    """
    counted = tokenize_words(lines).select("word").mapInArrow(counted_words, "word string, k long")
    ranges = counted.groupBy("word").transformWithState(NumberRanges(), "word string, first long, last long", "Append", "None")
    return ranges.repartition("word", "first").select("word", F.explode(F.sequence("first", "last")).alias("n"))


def start_word_count(spark: SparkSession, text_path: str, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    configure(spark)
    stream = word_count_stream(read_stream_table(spark, text_path, "text_lines"))
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation",
                                                                               _require(checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def run_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the running word count over text_lines to the end; return its rows."""
    run = new_run_dir(spark, "stream_word_count")
    _run_to_end(start_word_count(spark, table_path(base, "text_lines"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema("word string, n long").parquet(f"{run}/out")


# --------------------------------------------------------------------------
# SQL over a stream registered as a view


def start_view_append(spark: SparkSession, lines_path: str, out: str, checkpoint: str, sensor_id: str = "sensor_1",
                      view: str = "sensor", available_now: bool = True) -> StreamingQuery:
    """Register the reading stream as ``view``, select one sensor with SQL and
    append the rows to Parquet files in ``out``."""
    configure(spark)
    register_view(reading_stream(spark, lines_path), view)
    selected = spark.sql(SELECT_WHERE_SQL, args={"view": view, "id": sensor_id})
    writer = selected.writeStream.format("parquet").outputMode("append").option("checkpointLocation",
                                                                                 _require(checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def run_view_append_stream(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_view_append")
    _run_to_end(start_view_append(spark, table_path(base, "reading_lines"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema("seq long, id string, temperature double").parquet(f"{run}/out")


# --------------------------------------------------------------------------
# per-key count and mean kept up to date


def start_count_avg(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Per-id count and mean temperature in update mode.  Each micro-batch's
    updated rows are written under ``batch=<id>`` (replaced as a whole, so a
    retry is harmless); ``latest_counts`` reads the current table."""
    configure(spark)
    agg = stream.groupBy("id").agg(F.count("id").alias("count"), F.avg("temperature").alias("avgTemp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation",
                                                                            _require(checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current per-id table from the update batches: each id's row of its latest batch."""
    batches = spark.read.schema("id string, count long, avgTemp double, batch long").parquet(out)
    latest = batches.groupBy("id").agg(F.max_by(F.struct("count", "avgTemp"), "batch").alias("r"))
    return latest.select("id", "r.count", "r.avgTemp")


def run_count_avg_stream(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_count_avg")
    stream = reading_stream(spark, table_path(base, "reading_lines"))
    _run_to_end(start_count_avg(spark, stream, f"{run}/out", f"{run}/checkpoint"))
    return latest_counts(spark, f"{run}/out")


# --------------------------------------------------------------------------
# restartable jump alerts


def start_resumable_jump_alert(spark: SparkSession, lines_path: str, out: str, checkpoint: str,
                               threshold: float = 10.0, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Jump alerts over a reading-line stream with checkpointed per-id state
    and exactly-once Parquet output.  Refuses to start without a checkpoint."""
    _require(checkpoint)
    configure(spark)
    stream = reading_stream(spark, lines_path, max_files_per_trigger).select("seq", "id", "temperature")
    pieces = sensor_ranges(stream).mapInArrow(jump_pieces(threshold), PIECES)
    alerts = pieces.groupBy("id").transformWithState(JumpAlert(threshold), JUMP_ALERT_SCHEMA, "Append", "None")
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def run_resumable_jump_alert(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "resumable_jump_alert")
    _run_to_end(start_resumable_jump_alert(spark, table_path(base, "reading_lines"), f"{run}/out",
                                           f"{run}/checkpoint"))
    return spark.read.schema(JUMP_ALERT_SCHEMA).parquet(f"{run}/out")


# --------------------------------------------------------------------------
# other keyed streams


def keyed_running_count_stream(stream: DataFrame, key: str = "id") -> DataFrame:
    """(seq, id, n) per reading of a stream; the count per key survives restarts."""
    proc = RunningCount(key, ["seq", key], order=["seq"])
    return stream.select("seq", key).groupBy(key).transformWithStateInPandas(
        proc, f"seq long, {key} string, n long", "Append", "None")


def bucket_running_count_stream(stream: DataFrame, buckets: int = 1) -> DataFrame:
    """(seq, bucket, n) per reading of a stream, counting per bucket of seq."""
    from ..operators.state import default_bucket
    tagged = stream.select("seq", default_bucket(buckets)(F.col("seq")).cast("int").alias("bucket"))
    proc = RunningCount("bucket", ["seq", "bucket"], order=["seq"])
    return tagged.groupBy("bucket").transformWithStateInPandas(proc, "seq long, bucket int, n long", "Append", "None")


def count_avg_changelog_stream(stream: DataFrame) -> DataFrame:
    """The retract/add changelog of per-id (cnt, avgTemp) over a reading stream."""
    return stream.select("seq", "id", "temperature").groupBy("id").transformWithState(
        CountAvgChangelog(), "seq long, is_add boolean, id string, cnt long, avgTemp double", "Append", "None")


def keyed_history_stream(stream: DataFrame, k: int = 10) -> DataFrame:
    """(seq, id, history) per reading of a stream: the previous k temperatures."""
    return stream.select("seq", "id", "temperature").groupBy("id").transformWithState(
        KeyedHistory(k), "seq long, id string, history array<double>", "Append", "None")


def count_window_average_stream(stream: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """(id, n, seq, avg_temp) on every ``slide``-th reading of a key, over its last ``size``."""
    return stream.select("seq", "id", "temperature").groupBy("id").transformWithState(
        CountWindowAverage(size, slide), "id string, n long, seq long, avg_temp double", "Append", "None")


def rising_alert_stream(stream: DataFrame, interval_s: int = 10) -> DataFrame:
    """(id, alert_time, interval_s) of rising-temperature alerts over a reading
    stream, with event-time timers on the arrival clock.  Arrival order must
    follow the arrival clock (as ``seq`` does)."""
    timed = stream.withWatermark("arrived_at", "0 seconds").select("seq", "id", F.unix_micros("arrived_at").alias("at"), "temperature")
    pieces = sensor_ranges(timed).mapInArrow(rising_pieces(interval_s * 1_000_000), RISES)
    fired = pieces.groupBy("id").transformWithState(RisingAlert(interval_s), "id string, fired array<long>", "Append", "EventTime")
    return fired.select("id", F.explode("fired").alias("at")).select(
        "id", F.timestamp_micros("at").alias("alert_time"), F.lit(interval_s).alias("interval_s"))


def keyed_process_stream(stream: DataFrame, key: str, order: str, clock: str, make_process, schema: str) -> DataFrame:
    """Run a caller's keyed process function with state and timers over a
    stream; timers are event-time timers on ``clock`` (watermark without delay)."""
    from pyspark.sql.types import _parse_datatype_string

    from .stateful import KeyedProcessRunner

    names = _parse_datatype_string(schema).fieldNames()
    return stream.withWatermark(clock, "0 seconds").groupBy(key).transformWithState(
        KeyedProcessRunner(make_process, key, order, clock, names), schema, "Append", "EventTime")


def settings_map_stream(log: DataFrame) -> DataFrame:
    """(id, seq, settings) after every micro-batch of a settings log stream;
    the row with the greatest seq per id is its current map."""
    from .stateful import SettingsMap

    return log.select("seq", "id", "op", "name", "value").groupBy("id").transformWithState(
        SettingsMap(), "id string, seq long, settings map<string,double>", "Append", "None")


# --------------------------------------------------------------------------
# streams whose last results wait for the clock


END_MARK = datetime(2200, 1, 1, tzinfo=timezone.utc)
READING = "seq long, arrived_at timestamp, id string, ts long, temperature double"


def run_to_close(spark: SparkSession, name: str, stream: DataFrame, build: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Append ``build(stream)`` to a table until the input ends, then close what still waits for the arrival clock.

    A stop only pauses such a stream.  The end of the input is a reading without an id, far in the future, that
    arrives by a source of its own: it moves the clock past every open window and pending deadline.
    """
    run = new_run_dir(spark, name)
    marks = f"{run}/marks"
    spark.createDataFrame([], READING).write.parquet(marks)
    both = stream.select("seq", "arrived_at", "id", "ts", "temperature").unionByName(spark.readStream.schema(READING).parquet(marks))
    for ended in (False, True):
        if ended:
            mark = spark.createDataFrame([(None, END_MARK, None, None, float("nan"))], READING)
            mark.coalesce(1).write.mode("append").parquet(marks)
        _run_to_end(build(both).writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out"))
    return spark.read.schema(schema).parquet(f"{run}/out").filter("id is not null")


def window_totals_stream(stream: DataFrame, size: str = "15 seconds") -> DataFrame:
    """(id, window_end_ms, count, temperature): readings and their sum per window of the arrival clock, once it is over."""
    timed = stream.withWatermark("arrived_at", "0 seconds")
    totals = timed.groupBy("id", F.window("arrived_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("temperature").alias("temperature"))
    return totals.select("id", F.unix_millis("w.end").alias("window_end_ms"), "count", "temperature")


STATUS = "id string, count long, avgTemp double, last_ts long, last_temp double"


def start_sensor_status(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count, mean and latest reading per sensor of parsed topic messages; every micro-batch writes the rows it changed."""
    latest = F.max_by(F.struct("ts", "temperature"), F.struct("kafka_ts", "partition", "offset"))
    status = messages.groupBy("id").agg(F.count(F.lit(1)).alias("count"), F.avg("temperature").alias("avgTemp"), latest.alias("r"))
    rows = status.select("id", "count", "avgTemp", F.col("r.ts").alias("last_ts"), F.col("r.temperature").alias("last_temp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", _require(checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_status(spark: SparkSession, out: str) -> DataFrame:
    """Each sensor's row of the last micro-batch that changed it."""
    changes = spark.read.schema(f"{STATUS}, batch long").parquet(out)
    return changes.groupBy("id").agg(F.max_by(F.struct("count", "avgTemp", "last_ts", "last_temp"), "batch").alias("r")).select("id", "r.*")
