"""Jobs that write their results (and side outputs) to storage or services.

Every function takes input paths, output paths, topics and connection
options from the caller.  Multi-output jobs write all outputs from a single
read: a tag column and a writer partitioned by it, or a persisted
micro-batch in ``foreachBatch``.
"""

from __future__ import annotations

import importlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import java_double_text
from ..operators import aggregates, lateness, routing, windows
from ..operators.transforms import reading_text
from ..sinks.files import write_csv_lines
from ..sinks.jdbc import stage_jdbc, start_upserts, upsert_jdbc
from ..sinks.stores import write_documents, write_hash
from ..sinks.topic import read_topic, write_topic
from ..sources.readings import readings, topic_readings, topic_quarantine
from ..sources.tables import read_stream_table, read_table
from . import sinks


def load_callable(spec: str) -> Callable:
    """``module:function`` to the function, for client and connection factories."""
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _readings(spark: SparkSession, lines_path: str) -> DataFrame:
    return readings(read_table(spark, lines_path, "reading_lines"))


def write_branches(spark: SparkSession, lines_path: str, out: str, threshold: float = 30.0) -> None:
    """Readings above ``threshold`` to ``out/branch=main``, the others to
    ``out/branch=lowTemp``, from one read."""
    routing.side_output(_readings(spark, lines_path), threshold).write.mode("overwrite") \
        .partitionBy("branch").parquet(out)


def write_labels(spark: SparkSession, lines_path: str, out: str, threshold: float = 30.0) -> None:
    """Each label's rows (high, low, all) to ``out/label=<label>``, from one read."""
    routing.split_high_low(_readings(spark, lines_path), threshold).write.mode("overwrite") \
        .partitionBy("label").parquet(out)


def write_coldest_with_lateness(spark: SparkSession, lines_path: str, out: str, side_out: str) -> None:
    """Coldest-reading emissions per sensor and window to ``out`` and the
    too-late readings, unchanged, to ``side_out``."""
    r = _readings(spark, lines_path)
    classed = lateness.classify_lateness(r)
    lateness.coldest_with_lateness(r, classed=classed).write.mode("overwrite").parquet(out)
    classed.filter(F.col("class") == lateness.TOO_LATE).select(*r.columns).write.mode("overwrite").parquet(side_out)


def write_window_sums(spark: SparkSession, lines_path: str, out: str, late_out: str) -> None:
    """Per sensor and 15 s processing-time window, the temperature sum, and
    the late side output, which is empty in processing time."""
    r = _readings(spark, lines_path)
    windows.window_sum_first(r).write.mode("overwrite").parquet(out)
    r.limit(0).write.mode("overwrite").parquet(late_out)


def export_csv(spark: SparkSession, lines_path: str, out: str, sensor_id: str = "sensor_6") -> None:
    """Headerless CSV lines id,temperature of one sensor's readings."""
    rows = sinks.sensor_6_rows(_readings(spark, lines_path)) if sensor_id == "sensor_6" else \
        _readings(spark, lines_path).where(F.col("id") == sensor_id).select("id", "temperature")
    write_csv_lines(rows, out, ["id", "temperature"], doubles=("temperature",), mode="overwrite")


def write_latest_hash(spark: SparkSession, lines_path: str, client_factory: str, name: str = "sensor_temp") -> None:
    """HSET name id temperature-text of every sensor's last arrival."""
    write_hash(sinks.latest_temp_entries(_readings(spark, lines_path)), name, load_callable(client_factory))


def index_documents(spark: SparkSession, lines_path: str, client_factory: str, index: str = "sensor",
                    doc_type: str = "readingdata") -> None:
    """One document per reading into ``index``; retries overwrite by document id."""
    write_documents(sinks.documents(_readings(spark, lines_path)), index, doc_type, load_callable(client_factory))


def upsert_latest(spark: SparkSession, lines_path: str, url: str, executor: str, table: str = "sensor_temp",
                  staging: str = "sensor_temp_staging", properties: dict | None = None) -> None:
    """Upsert each sensor's last arrived temperature into ``table`` over JDBC."""
    latest = aggregates.latest_per_key(_readings(spark, lines_path), "id", "temperature", ["seq"])
    upsert_jdbc(latest.withColumnRenamed("temperature", "temp"), url, table, staging, load_callable(executor),
                properties)


def relay_text(spark: SparkSession, servers: str, checkpoint: str, source: str = "sensor", sink: str = "sinktest",
               starting_offsets: str = "latest"):
    """Stream topic ``source``, parse each value and send its text form to ``sink``."""
    msgs = topic_readings(read_topic(spark, servers, source, starting_offsets), source)
    payload = msgs.select(reading_text().alias("value"))
    return write_topic(payload, servers, sink, checkpoint)


def relay_csv(spark: SparkSession, servers: str, checkpoint: str, sensor_id: str = "sensor_6",
              source: str = "sensor", sink: str = "sinktest", starting_offsets: str = "latest"):
    """Stream topic ``source`` and send 'id,temp' of one sensor's readings to ``sink``."""
    msgs = topic_readings(read_topic(spark, servers, source, starting_offsets), source)
    kept = msgs.where(F.col("id") == sensor_id)
    payload = kept.select(F.concat_ws(",", "id", java_double_text("temperature")).alias("value"))
    return write_topic(payload, servers, sink, checkpoint)


def ingest_topic(spark: SparkSession, servers: str, out: str, quarantine_out: str, checkpoint: str,
                 topic: str = "sensor", starting_offsets: str = "latest"):
    """Stream topic ``topic`` into a readings table and a quarantine, per
    micro-batch, each batch written as a whole under ``batch=<id>``."""
    raw = read_topic(spark, servers, topic, starting_offsets)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            topic_readings(batch, topic).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
            topic_quarantine(batch, topic).write.mode("overwrite").parquet(
                os.path.join(quarantine_out, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def upsert_stream(spark: SparkSession, lines_path: str, url: str, executor: str, checkpoint: str, table: str = "sensor_temp",
                  staging: str = "sensor_temp_staging", ledger: str = "applied_batches", properties: dict | None = None,
                  available_now: bool = True):
    """Stream reading lines into database table ``table``: each sensor's last arrived temperature, every micro-batch applied once."""
    arrived = readings(read_stream_table(spark, lines_path, "reading_lines"))
    latest = arrived.groupBy("id").agg(F.max_by("temperature", "seq").alias("temp"))
    return start_upserts(latest, stage_jdbc(url, properties), load_callable(executor), checkpoint, "reading_lines", table, staging,
                         ledger, available_now)


def topic_upsert(spark: SparkSession, servers: str, url: str, executor: str, checkpoint: str,
                 table: str = "sensor_temp", staging: str = "sensor_temp_staging", topic: str = "sensor",
                 properties: dict | None = None, ledger: str = "applied_batches", starting_offsets: str = "latest"):
    """Stream topic ``topic`` into database table ``table``.

    A streaming aggregate keeps, per sensor, the temperature of the message
    with the greatest (kafka_ts, partition, offset) seen so far, so late-arriving older messages never overwrite newer
    values.  Every micro-batch is applied once.
    """
    msgs = topic_readings(read_topic(spark, servers, topic, starting_offsets), topic)
    latest = msgs.groupBy("id").agg(F.max_by("temperature", F.struct("kafka_ts", "partition", "offset")).alias("temp"))
    return start_upserts(latest, stage_jdbc(url, properties), load_callable(executor), checkpoint, f"topic {topic}", table, staging, ledger)
