"""Event-time windows over a reading stream, with a watermark that moves after every reading.

Structured Streaming moves its own watermark once per micro-batch, so what comes too late there depends on how
the input was cut.  Here each micro-batch runs the batch operators of ``operators.lateness``, and carries on from
what the ones before wrote: the greatest event time so far, and the coldest reading of every window that is still open.

Open windows are kept as changes: a micro-batch writes those it touched, and every ``SNAPSHOT_EVERY``-th one writes all
that are open, after which the older changes are removed.  Whether a window has fired or is over follows from
the watermark, so one that gets no readings is not written again.  Each micro-batch replaces its own
folders as a whole, so a retried one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.lateness import ON_TIME, TOO_LATE, classify_lateness, coldest_with_lateness, to_ms

SNAPSHOT_EVERY = 20
OPEN = "id string, window_start long, seq long, ts long, temperature double, n_late int"
LATE = "seq long, arrived_at timestamp, id string, ts long, temperature double, window_start long"
EMISSIONS = "id string, window_start long, emission int, seq long, ts long, temperature double"


def _snapshot(batch_id: int) -> int:
    """The last micro-batch up to ``batch_id`` that wrote all open windows."""
    return batch_id - batch_id % SNAPSHOT_EVERY


def _start(stream: DataFrame, out: str, checkpoint: str, step: Callable[[DataFrame, int, int | None, int], None],
           available_now: bool, state: tuple[str, ...] = ("clock",)) -> StreamingQuery:
    """Call ``step`` with each micro-batch, its id, and the greatest event time before and after it.

    ``state`` names the folders below ``out`` that only later micro-batches read.
    """
    made: dict[str, int] = {}  # folders of state that this run wrote, and their micro-batch

    def clean(spark: SparkSession, batch_id: int) -> None:
        """Remove what no micro-batch from ``batch_id`` on reads, of what this run wrote."""
        needed = {"clock": batch_id - 1, "open": _snapshot(batch_id - 1)}
        for folder, written in list(made.items()):
            if written < needed[folder.rsplit("/", 2)[1]]:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
                del made[folder]

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            clean(spark, batch_id)
            before = spark.read.schema("ts long").parquet(f"{out}/clock/batch={batch_id - 1}").first()["ts"] if batch_id else None
            after = max((t for t in (before, batch.agg(F.max("ts")).first()[0]) if t is not None), default=None)
            step(batch, batch_id, before, after)
            spark.createDataFrame([(after,)], "ts long").coalesce(1).write.mode("overwrite").parquet(f"{out}/clock/batch={batch_id}")
            made.update({f"{out}/{kind}/batch={batch_id}": batch_id for kind in state})
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _write_late(classed: DataFrame, out: str, batch_id: int) -> None:
    late = classed.filter(F.col("class") == TOO_LATE)
    late.select("seq", "arrived_at", "id", "ts", "temperature", "window_start").write.mode("overwrite").parquet(
        f"{out}/late/batch={batch_id}")


def start_late_rows(stream: DataFrame, out: str, checkpoint: str, size: int = 15, delay_ms: int = 2000, lateness_ms: int = 60000,
                    available_now: bool = True) -> StreamingQuery:
    """Write the readings that come too late for their window below ``out``; ``late_rows`` reads them."""

    def step(batch: DataFrame, batch_id: int, before: int | None, after: int | None) -> None:
        _write_late(classify_lateness(batch, size, delay_ms, lateness_ms, earlier=before), out, batch_id)

    return _start(stream, out, checkpoint, step, available_now)


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The too-late readings that a stream wrote below ``out``, with the start of the window they missed."""
    return spark.read.schema(LATE).parquet(f"{out}/late").select("seq", "arrived_at", "id", "ts", "temperature", "window_start")


def _newest(changes: DataFrame, by: str) -> DataFrame:
    """Each window's row with the greatest ``by``."""
    last = changes.groupBy("id", "window_start").agg(F.max_by(F.struct("seq", "ts", "temperature", "n_late"), by).alias("r"))
    return last.select("id", "window_start", "r.*")


def _written_open(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The coldest reading of each window that was open at some time since the last snapshot, as of ``batch_id``."""
    if batch_id < 0:
        return spark.createDataFrame([], OPEN)
    folders = [f"{out}/open/batch={b}" for b in range(_snapshot(batch_id), batch_id + 1)]
    return _newest(spark.read.schema(f"{OPEN}, batch long").option("basePath", f"{out}/open").parquet(*folders), "batch")


def start_coldest_windows(stream: DataFrame, out: str, checkpoint: str, size: int = 15, delay_ms: int = 2000,
                          lateness_ms: int = 60000, available_now: bool = True) -> StreamingQuery:
    """Each sensor's coldest reading per window, once when the watermark passes the window and again for every late
    reading; too-late readings go to an output of their own.  ``emissions``, ``final_windows`` and ``late_rows`` read ``out``."""
    last = to_ms("window_start") + (size * 1000 - 1)

    def passed(greatest: int | None, end: Column) -> Column:
        """Whether the watermark after event time ``greatest`` has reached ``end``."""
        return F.coalesce(to_ms(F.lit(greatest).cast("long")) - delay_ms >= end, F.lit(False))

    def step(batch: DataFrame, batch_id: int, before: int | None, after: int | None) -> None:
        classed = classify_lateness(batch, size, delay_ms, lateness_ms, earlier=before).persist()
        carried = _written_open(batch.sparkSession, out, batch_id - 1).filter(~passed(before, last + lateness_ms)).persist()
        try:
            _write_late(classed, out, batch_id)
            # windows that get readings or whose time has come; what they held before takes part as one more reading that was on time
            columns = ["id", "window_start", "seq", "ts", "temperature"]
            touched = classed.filter(F.col("class") != TOO_LATE).select("id", F.col("window_start").alias("_start")).distinct()
            due = passed(after, last) & ~passed(before, last)
            known = carried.join(touched.withColumnRenamed("id", "_id"), (F.col("id") == F.col("_id"))
                                 & F.col("window_start").eqNullSafe(F.col("_start")), "left").filter(F.col("_id").isNotNull() | due)
            both = classed.select(*columns, "class").unionByName(known.select(*columns, F.lit(ON_TIME).alias("class")))
            now = coldest_with_lateness(batch, size, delay_ms, lateness_ms, classed=both)
            earlier = known.select(F.col("id").alias("_id"), F.col("window_start").alias("_start"), F.col("n_late").alias("_n"))
            joined = now.join(earlier, (F.col("id") == F.col("_id")) & F.col("window_start").eqNullSafe(F.col("_start")), "left")
            steps = joined.withColumn("n_late", F.coalesce("_n", F.lit(0)) + F.col("emission")).persist()
            fires = steps.filter((F.col("emission") > 0) | due)
            fires.select("id", "window_start", F.when(F.col("emission") > 0, F.col("n_late")).otherwise(0).alias("emission"),
                         "seq", "ts", "temperature").write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")
            changed = _newest(steps, "emission")
            if _snapshot(batch_id) == batch_id:
                versions = carried.withColumn("v", F.lit(0)).unionByName(changed.withColumn("v", F.lit(1)))
                changed = _newest(versions, "v")
            changed.filter(~passed(after, last + lateness_ms)).write.mode("overwrite").parquet(f"{out}/open/batch={batch_id}")
            steps.unpersist()
        finally:
            classed.unpersist()
            carried.unpersist()

    return _start(stream, out, checkpoint, step, available_now, ("clock", "open"))


def emissions(spark: SparkSession, out: str) -> DataFrame:
    """What the windows gave so far: emission 0 on time, then one for each late reading."""
    return spark.read.schema(EMISSIONS).parquet(f"{out}/windows").select("id", "window_start", "emission", "seq", "ts", "temperature")


def final_windows(spark: SparkSession, out: str) -> DataFrame:
    """The last result of every window once the input has ended, which closes the windows still open."""
    newest = spark.read.schema("ts long, batch long").parquet(f"{out}/clock").agg(F.max("batch")).first()[0]
    waiting = _written_open(spark, out, newest).withColumn("emission", F.lit(-1))
    given = emissions(spark, out).unionByName(waiting.drop("n_late"))
    last = given.groupBy("id", "window_start").agg(F.max_by(F.struct("seq", "ts", "temperature"), "emission").alias("r"))
    return last.select("id", "window_start", "r.*")
