"""Message-topic output: payload shaping and the Kafka writer.

The payload frames (``value`` text, no key) are plain DataFrames and carry
the source partition and offset so deliveries can be traced.  The writer
uses Spark's ``kafka`` format, which needs the Kafka connector on the
classpath; delivery is at least once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from .files import UpdatingResultError, is_update, require_insert_only


def write_topic(payload: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None,
                options: dict | None = None):
    """Send the ``value`` column (and ``key`` if present) of ``payload`` to ``topic``.

    Batch frames are written at once; streaming frames in append mode.  An
    updating result, streaming or not, is rejected with ``UpdatingResultError``.
    """
    cols = ["value"] + (["key"] if "key" in payload.columns else [])
    out = payload.select(*cols)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(options or {})}
    if not payload.isStreaming:
        require_insert_only(payload)
        out.write.format("kafka").options(**opts).save()
        return None
    if checkpoint is None:
        raise ValueError("a streaming topic sink needs a checkpoint location")
    try:
        return out.writeStream.format("kafka").outputMode("append").options(**opts) \
            .option("checkpointLocation", checkpoint).start()
    except AnalysisException as err:
        if not is_update(err):
            raise
        raise UpdatingResultError(f"a topic accepts only append-only results: {err}") from err


def read_topic(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
               options: dict | None = None):
    """Subscribe to ``topic`` as a stream (columns of the Kafka source).

    A new query begins with messages sent from then on, or with ``earliest`` at the first one kept; a restarted one goes on where it stopped.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
