"""Headerless CSV text output that accepts only append (insert-only) results."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import java_double_text


class UpdatingResultError(ValueError):
    """Raised when an updating (non append-only) result is sent to an append-only sink."""


def is_update(err: AnalysisException) -> bool:
    """Whether Spark refused a stream because its result changes rows it already gave."""
    return (err.getCondition() or "").startswith("STREAMING_OUTPUT_MODE")


def _nodes(plan) -> Iterator:
    """``plan`` and all plans below it."""
    yield plan
    below = plan.children()
    for i in range(below.size()):
        yield from _nodes(below.apply(i))


def require_insert_only(df: DataFrame) -> None:
    """Raise ``UpdatingResultError`` if ``df``, a batch frame, holds totals that further rows would change.

    Those are all aggregates but the ones per time window, which is over at some time.
    """
    for node in _nodes(df._jdf.queryExecution().analyzed()):
        if node.nodeName() == "Aggregate":
            groups = node.groupingExpressions()
            kinds = [groups.apply(i).dataType().catalogString() for i in range(groups.size())]
            if "struct<start:timestamp,end:timestamp>" not in kinds:
                raise UpdatingResultError("this sink accepts only append-only results, and further rows would change this aggregate")


def csv_line(columns: list[str], doubles: tuple[str, ...] = ()) -> F.Column:
    """One CSV text line of ``columns``; ``doubles`` are printed as the JVM prints doubles."""
    parts = [java_double_text(c) if c in doubles else F.col(c).cast("string") for c in columns]
    return F.concat_ws(",", *parts)


def write_csv_lines(df: DataFrame, path: str, columns: list[str], doubles: tuple[str, ...] = (),
                    checkpoint: str | None = None, mode: str = "append", available_now: bool = False) -> StreamingQuery | None:
    """Write ``columns`` of ``df`` as headerless CSV text files into folder ``path``.

    A batch frame is written at once, and must be insert-only as well.  A streaming frame is written in
    append mode (exactly once, through the file sink's log); a streaming
    aggregate without a watermark is an updating result and is rejected with
    ``UpdatingResultError``; with ``available_now`` it ends once it has written
    what there is.  Returns the started streaming query, if any.
    """
    lines = df.select(csv_line(columns, doubles).alias("value"))
    if not df.isStreaming:
        require_insert_only(df)
        lines.write.mode(mode).text(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming CSV sink needs a checkpoint location")
    try:
        writer = lines.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start(path)
    except AnalysisException as err:
        if not is_update(err):
            raise
        raise UpdatingResultError(f"this sink accepts only append-only results: {err}") from err


def read_csv_lines(spark, path: str, schema: str) -> DataFrame:
    """Read headerless CSV lines written by ``write_csv_lines`` back as typed columns.

    Fields are split at commas without quote handling, as they were written.
    """
    fields = [f.strip().split(" ") for f in schema.split(",")]
    parts = F.split(F.col("value"), ",", -1)
    cols = [F.get(parts, i).cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    return spark.read.text(path).select(*cols)
